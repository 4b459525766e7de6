"""Structured Streaming jobs. Each can process a backlog or run live, and resumes on restart."""
