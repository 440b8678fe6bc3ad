"""Named, resumable Structured Streaming jobs."""
