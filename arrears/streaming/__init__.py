"""Incremental ingest: typed payments appended as new export files arrive."""
