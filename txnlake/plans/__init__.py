"""Batch jobs that combine sources and operators. Every job is safe to rerun."""
