"""Checkpointed Structured Streaming jobs over the raw topic and the outbox."""
