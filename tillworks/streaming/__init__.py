"""Structured Streaming jobs on the record log. Each resumes from its checkpoint."""
