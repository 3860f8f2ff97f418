"""Readers: project tables, archive files, index pages and forecast payloads."""
