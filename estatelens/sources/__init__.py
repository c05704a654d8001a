"""Readers and writers: CSV exports, clean-table round trips and model bundles."""
