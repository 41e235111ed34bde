round_even(coalesce($1, 0)::DOUBLE * 100, 0) / 100
