replace(array_to_string(list_transform(
    regexp_extract_all({folded:coalesce($1, 'none')}, '[\pL\pN_]+|[^\pL\pN_]+'),
    lambda word: CASE word
        WHEN 'pvt' THEN 'private' WHEN 'ltd' THEN 'limited' WHEN 'corp' THEN 'corporation'
        WHEN 'inc' THEN 'incorporated' WHEN 'co' THEN 'company' ELSE word END), ''), '.', '')
