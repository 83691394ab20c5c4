"""Structured Streaming jobs that incrementally update stored results.

No job drops late data or depends on micro-batch boundaries.
"""
