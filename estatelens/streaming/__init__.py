"""Structured Streaming jobs: listings and requests processed as they land.

Each job reads a folder of arriving Parquet files as a stream, keeps its progress in a
checkpoint folder, and writes every micro-batch idempotently (a re-run batch replaces
its own output), so a restart at any point neither loses nor doubles rows.
"""
