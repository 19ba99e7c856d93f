"""Structured Streaming jobs over the registration request feed."""
