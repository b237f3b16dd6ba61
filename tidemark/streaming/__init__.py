"""Structured Streaming jobs that keep the replica, history and marts current."""
