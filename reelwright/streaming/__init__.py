"""Structured Streaming jobs. Each job resumes from its output directory on restart."""
