"""Readers: stored posts, crawl files as lines, and the small lookup tables."""
