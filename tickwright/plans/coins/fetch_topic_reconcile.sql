WITH fetched AS (
    SELECT q.symbol, q.quote_date::DATE AS quote_date, q.close_price
    FROM (SELECT response_id, unnest(quotes) AS q, generate_subscripts(quotes, 1) AS record_no FROM answers WHERE page_no IS NULL)
    WHERE q.symbol IS NOT NULL AND q.quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY q.symbol, q.quote_date ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT coalesce(f.symbol, p.symbol) AS symbol,
       count(*) FILTER (p.symbol IS NULL) AS fetched_only,
       count(*) FILTER (f.symbol IS NULL) AS published_only,
       count(*) FILTER (f.symbol = p.symbol AND f.close_price IS NOT DISTINCT FROM p.close_price) AS same_close,
       count(*) FILTER (f.symbol = p.symbol AND f.close_price IS DISTINCT FROM p.close_price) AS changed_close
FROM fetched f FULL JOIN current_coin_quotes p ON p.symbol = f.symbol AND p.quote_date = f.quote_date
GROUP BY 1
