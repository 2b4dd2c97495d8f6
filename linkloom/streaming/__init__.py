"""Structured Streaming jobs over file sources. Each resumes from its own state folder."""
