"""Structured Streaming form of the daily jobs: landing files as a file stream."""
