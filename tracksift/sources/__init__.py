"""Readers and writers: input tables, date-partitioned datasets, sinks."""
