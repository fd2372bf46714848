"""Tests for the txnlake library."""
