"""Structured Streaming jobs.

Each job has its own directory for its checkpoint and stored data. When restarted with the same
directory, it resumes from the checkpoint, and each message takes effect exactly once. No job uses
a watermark, because messages can arrive days late and must still be processed.
"""
