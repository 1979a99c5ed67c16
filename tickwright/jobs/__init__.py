"""Batch jobs and applications that use caller-provided sources and sinks."""
