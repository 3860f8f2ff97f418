"""Structured Streaming jobs: archive ingest, line quarantine, running flag
counts and continuous merging of staged readings.

Sources are folders that files land in (Parquet with the archive-line or
staged-reading schema). Every job keeps its progress in a checkpoint folder
so that a restart neither repeats nor loses work.
"""
