"""Triggered streams: each run resumes from its checkpoint, processes available data and stops."""
