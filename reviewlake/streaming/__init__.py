"""Structured Streaming versions of the curation and vote-tracking jobs."""
