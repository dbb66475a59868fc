"""Readers and writers: input tables, raw CSV and NDJSON text, exports."""
