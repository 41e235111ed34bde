"""Skew-resistant joins, rankings, ordered scans, medians and graph algorithms.

A single bid, buyer, vendor or run may account for a third of all rows. A plain window, an exact
`median` or a self-join would send all of those rows to one task; these operations avoid that.
"""
