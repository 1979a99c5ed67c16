SELECT w.coin, w.page_no, concat('http://prices.invalid/', w.coin, w.page_no) AS url,
       count(r.response_id) AS attempt_count,
       CASE WHEN attempt_count = 0 THEN 'new'
            WHEN arg_max_null(r.http_status, r.response_id) = 200 THEN 'done'
            ELSE 'retry' END AS fetch_state
FROM (SELECT coin, unnest([NULL, 1, 2, 3, 4, 5, 6, 7, 8, 9]) AS page_no FROM watched_coins) w
LEFT JOIN api_responses r ON r.coin = w.coin AND r.page_no IS NOT DISTINCT FROM w.page_no
GROUP BY w.coin, w.page_no
