"""Structured Streaming jobs. Each accepts arbitrarily late data and resumes after a restart."""
