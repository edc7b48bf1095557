"""Readers for tables, captured feed payloads, landed capture files and CSV exports."""
