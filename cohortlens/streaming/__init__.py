"""Structured Streaming jobs that keep ticket state and follow-up figures current."""
