WITH undone AS (
    SELECT w.coin, w.page_no, if(count(r.response_id) = 0, 'new', 'retry') AS fetch_state
    FROM (SELECT coin, unnest([NULL, 1, 2, 3, 4, 5, 6, 7, 8, 9]) AS page_no FROM watched_coins) w
    LEFT JOIN api_responses r ON r.coin = w.coin AND r.page_no IS NOT DISTINCT FROM w.page_no
    GROUP BY w.coin, w.page_no
    HAVING arg_max_null(r.http_status, r.response_id) IS DISTINCT FROM 200
), newest AS (
    SELECT coin, page_no, http_status, CASE WHEN http_status = 200 THEN TRY_CAST(body AS JSON) END AS document
    FROM resumed_responses
    QUALIFY row_number() OVER (PARTITION BY coin, page_no ORDER BY response_id DESC) = 1
), resumed AS (
    SELECT *, list_transform(CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]' END, lambda r: CASE
        WHEN regexp_full_match(r ->> 'Date', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
             AND (r ->> 'Date') >= '0001'
        THEN TRY_CAST(split_part(r ->> 'Date', 'T', 1) AS DATE)::VARCHAR END) AS days
    FROM newest
)
SELECT u.*, http_status, if(days IS NULL, 'open', 'published') AS outcome,
       if(u.page_no IS NULL, 'coin', 'realtime') AS topic, len(days)::INTEGER AS record_count,
       list_count(days)::INTEGER AS dated_count, list_max(days) AS last_date
FROM undone u LEFT JOIN resumed r ON r.coin = u.coin AND r.page_no IS NOT DISTINCT FROM u.page_no
