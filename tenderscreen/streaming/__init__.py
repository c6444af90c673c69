"""Streaming jobs that update a warehouse incrementally and resume cleanly after a restart."""
