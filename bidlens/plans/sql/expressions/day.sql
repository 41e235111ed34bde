list_filter(
    [try_strptime(
        regexp_extract({stripped:$1}, '^(\d\d-\d\d-\d{4}|\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d)'),
        ['%d-%m-%Y', '%d/%m/%Y', '%Y-%m-%d'])::DATE],
    lambda d: year(d) BETWEEN 1900 AND 2099)[1]
