"""Structured Streaming jobs: the batch analyses kept current as reviews arrive."""
