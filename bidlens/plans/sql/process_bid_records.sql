WITH to_flag AS (SELECT * FROM cleaned_values)
SELECT * FROM {flagged:bid_id}
