"""Structured Streaming versions of the incremental jobs, resumable from checkpoints."""
