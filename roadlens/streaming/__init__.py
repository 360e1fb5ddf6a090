"""Checkpointed Structured Streaming jobs and the runner that starts them."""
