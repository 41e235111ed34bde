CASE WHEN json_exists($1) THEN json_extract_string($1) ELSE '' END
