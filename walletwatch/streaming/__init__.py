"""Structured Streaming jobs: scoring the topic, and live views of the stored rows."""
