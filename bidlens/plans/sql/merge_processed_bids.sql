WITH newest AS (
    SELECT file_id, record_no
    FROM flatten_raw_records JOIN raw_files USING (file_id)
    WHERE bid_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY bid_id ORDER BY written_at DESC, file_id DESC, record_no DESC) = 1),
to_flag AS (SELECT * FROM cleaned_values SEMI JOIN newest USING (file_id, record_no))
SELECT * FROM {flagged:bid_id}
