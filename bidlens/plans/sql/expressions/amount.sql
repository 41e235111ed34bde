list_filter([{price:$1}], lambda p: isfinite(p) AND p > 0)[1]
