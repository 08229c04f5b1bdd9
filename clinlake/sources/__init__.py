"""Readers and writers: staging tables, CSV records from text lines, file listings and sinks."""
