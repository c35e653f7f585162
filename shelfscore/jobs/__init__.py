"""Runnable batch jobs: each takes input and output paths and returns a ``JobResult``."""
