"""Structured Streaming jobs. None uses a watermark, so late records are never dropped."""
