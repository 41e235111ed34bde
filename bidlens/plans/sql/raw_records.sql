-- Every element of every raw file that is a JSON array.
SELECT file_id, written_at, generate_subscripts(records, 1)::INTEGER AS record_no,
       coalesce(unnest(records), 'null') AS record
FROM (SELECT *, CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END AS records
      FROM raw_files)
