"""Structured Streaming jobs that process a run incrementally as its downloads arrive.

Downloads can arrive weeks late and out of order, and none may be dropped, so no watermarks are set.
Each job stores its checkpoint next to its output and can be stopped and restarted at any point.
"""
