"""Structured Streaming sources, message parsing and restartable micro-batch handlers."""
