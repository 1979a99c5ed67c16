WITH loads AS (
    SELECT company, quote_date, quote_id, loaded_at, if(isfinite(close_price), close_price, NULL) AS close_price, volume
    FROM typed_quotes
    WHERE company IS NOT NULL AND quote_date IS NOT NULL
), marked AS (
    SELECT *, row_number() OVER w = 1 OR close_price IS DISTINCT FROM lag(close_price) OVER w
              OR volume IS DISTINCT FROM lag(volume) OVER w AS starts_version
    FROM loads
    WINDOW w AS (PARTITION BY company, quote_date ORDER BY quote_id)
), numbered AS (
    SELECT *, (sum(starts_version::INTEGER) OVER (PARTITION BY company, quote_date ORDER BY quote_id))::INTEGER AS version_no
    FROM marked
)
SELECT company, quote_date, version_no, close_price, volume, arg_min(loaded_at, quote_id) AS valid_from,
       lead(valid_from) OVER (PARTITION BY company, quote_date ORDER BY version_no) AS valid_to, count(*) AS load_count
FROM numbered
GROUP BY company, quote_date, version_no, close_price, volume
