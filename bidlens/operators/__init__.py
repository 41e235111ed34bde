"""DataFrame-to-DataFrame operators, from captured pages to market and collusion analytics."""
