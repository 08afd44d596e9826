"""Batch jobs. Each takes input and output paths, refuses to overwrite, and writes its output atomically."""
