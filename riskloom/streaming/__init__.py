"""Streaming jobs that incrementally update features, decisions and outcome counts."""
