"""Statistical models over the current bids: predictions, segments, markets and audit scores."""
