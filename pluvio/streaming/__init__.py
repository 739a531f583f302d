"""Incremental jobs that keep summaries current as observations arrive."""
