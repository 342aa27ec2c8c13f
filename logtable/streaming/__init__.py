"""Structured Streaming jobs: checkpointed state, idempotent sinks, restarts."""
