"""Structured Streaming jobs. Each resumes from its output directory with exactly-once semantics."""
