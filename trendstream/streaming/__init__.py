"""Structured Streaming jobs. Each job resumes from its checkpoint and skips replayed batches."""
