"""Structured Streaming jobs with checkpointed progress and idempotent, restart-safe sinks."""
