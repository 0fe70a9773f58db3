"""Structured Streaming jobs; each resumes from its output directory on restart."""
