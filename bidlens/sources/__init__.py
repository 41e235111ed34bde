"""Readers and writers: input tables, raw JSON, processed CSV, reports and stored tables."""
