"""Readers and writers for external data: tables, files, REST APIs and the message topic."""
