"""Structured Streaming jobs. Each resumes from its checkpoint, processes available data and stops."""
