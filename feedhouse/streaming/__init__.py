"""Structured Streaming drivers of the warehouse jobs: one micro-batch per arriving load."""
