"""Readers and writers: input tables, raw JSON lines and saved results."""
