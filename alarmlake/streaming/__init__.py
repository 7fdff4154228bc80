"""Structured Streaming runners: file or topic sources, checkpoints, idempotent sinks."""
