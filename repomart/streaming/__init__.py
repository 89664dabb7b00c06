"""Structured Streaming jobs that keep stored tables up to date. None uses a watermark, so late data is never dropped."""
