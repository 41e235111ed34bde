"""Predefined queries. Each takes (spark, tables), where `tables` is the Parquet landing directory.

Queries that write data also take an `output` directory. Rerunning with the same directory
overwrites the previous output, except for merges, streams and the full run, which resume from it.
If `output` is omitted, the query writes to a new directory under the session's checkpoint directory.
"""
