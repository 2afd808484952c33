"""Readers of the exported sheets, the four ingest jobs and table sinks."""
