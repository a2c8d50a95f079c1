"""Structured Streaming jobs: draining the topic, publishing profiles and ingesting landed files."""
