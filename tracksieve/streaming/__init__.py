"""Structured Streaming jobs for the track update feed and handoff files."""
