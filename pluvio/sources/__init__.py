"""Readers of the typed tables and the raw line feeds, and file writers."""
