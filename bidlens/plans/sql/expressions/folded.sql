trim(regexp_replace(lower($1), '[\s\v\x1c-\x1f\x85\pZ]+', ' ', 'g'))
