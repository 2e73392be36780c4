"""Batch jobs that take directory paths, compose operators and write the results."""
