"""Structured Streaming jobs: checkpointed, restartable, exactly-once outputs."""
