"""Streaming forms of the jobs: file-source topics, checkpointed, replay-safe sinks."""
