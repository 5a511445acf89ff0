"""Incremental processing: update persisted results or resume interrupted runs without a full rebuild."""
