"""Structured Streaming jobs: scoring the topic into the store and live monitors."""
