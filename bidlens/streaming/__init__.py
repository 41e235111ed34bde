"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Rows can arrive weeks late and must not be dropped, so no job sets a watermark.
"""
