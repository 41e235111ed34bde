CASE WHEN json_exists($1) THEN TRY_CAST(json_extract_string($1) AS INTEGER) ELSE 0 END
