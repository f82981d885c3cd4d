"""Structured Streaming jobs. Each commits a micro-batch exactly once and resumes from its checkpoint."""
