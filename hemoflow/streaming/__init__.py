"""Structured Streaming versions of the continuous jobs over the call feed."""
