"""Structured Streaming forms of the jobs, with checkpointed, replay-safe sinks."""
