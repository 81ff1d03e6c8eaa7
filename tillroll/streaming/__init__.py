"""Structured Streaming jobs over the feed as it arrives, drop file by drop file."""
