"""Structured Streaming jobs. Each processes all available data and resumes from its checkpoint on the next run."""
