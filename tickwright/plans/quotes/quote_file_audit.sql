SELECT file_id, file_name,
       CASE WHEN regexp_full_match(coalesce(file_text, ''), '[[:space:]]*') OR len(records) = 0 THEN 'empty'
            WHEN records IS NOT NULL THEN 'ok'
            ELSE 'corrupt' END AS file_state,
       coalesce(len(records), 0) AS record_count,
       coalesce(len(list_filter(records, lambda r: list_count(
           r ->> ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume', 'company']) < 8)), 0) AS incomplete_count,
       CASE WHEN len(records) > 0 THEN nullif(min(file_id) OVER (PARTITION BY file_text), file_id) END AS copy_of
FROM quote_files LEFT JOIN quote_file_records USING (file_id)
