list_transform(
    [{stripped:translate($1, '०१२३४५६७८९₹,' || chr(160), '0123456789')}],
    lambda t: CASE
        WHEN regexp_full_match(lower(t),
            '[+-]?((\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)(e[+-]?\d+(_\d+)*)?'
            || '|inf|infinity|nan)')
        THEN CAST(replace(t, '_', '') AS DOUBLE)
        ELSE coalesce(TRY_CAST(regexp_extract(t, '\d+\.?\d*') AS DOUBLE), 0) END)[1]
