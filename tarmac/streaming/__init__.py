"""Structured Streaming jobs: the insert feed and the weather feed read as
unbounded streams, with state and progress kept in checkpoints."""
