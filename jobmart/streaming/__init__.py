"""Structured Streaming jobs. Each processes the available data, checkpoints its progress and stops."""
