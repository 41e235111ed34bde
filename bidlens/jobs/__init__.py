"""Batch jobs that read inputs, write outputs and print run summaries."""
