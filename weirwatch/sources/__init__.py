"""Readers and writers: input tables, capture files, scoring calls, models and output tables."""
