SELECT response_id, coin, page_no, http_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error' ELSE 'bad_body' END AS reason,
       (SELECT min(s.response_id) FROM answers s
        WHERE s.is_success AND s.coin = f.coin AND s.page_no IS NOT DISTINCT FROM f.page_no
          AND s.response_id > f.response_id) AS recovered_by
FROM answers f
WHERE NOT is_success
