"""Structured Streaming jobs.

Each job reads a folder of Parquet files as they arrive, keeps its progress
in a checkpoint folder, and writes each micro-batch's output to its own
sub-folder (``batch=<id>``) with overwrite semantics: a batch replayed after a
failure replaces its own output, so restarts neither lose nor repeat rows.
"""
