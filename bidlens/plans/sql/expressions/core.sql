regexp_replace(regexp_replace(trim(regexp_replace($1, ' +', ' ', 'g')), '^m/s ', ''),
    '( (private|limited|privatelimited|pvt|corporation|incorporated|company))+$', '')
