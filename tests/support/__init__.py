"""Test table builders and brute-force reference implementations for validating Spark output."""
