"""Structured Streaming jobs: file, line and topic sources, exactly-once batch output, stored offsets."""
