list_filter([{folded:$1}], lambda t: t NOT IN ('', '-', 'n/a', 'na', 'nil', 'none', 'null'))[1]
