"""Structured Streaming jobs: incremental versions of batch jobs with checkpointed progress."""
