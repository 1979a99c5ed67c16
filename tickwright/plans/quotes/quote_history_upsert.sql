SELECT company, quote_date, open_price, high_price, low_price, close_price, adj_close, volume,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(*) OVER (PARTITION BY company, quote_date) = 2 THEN 'replaced'
            ELSE 'inserted' END AS origin
FROM (SELECT * FROM current_quotes UNION ALL SELECT * FROM current_deliveries)
QUALIFY row_number() OVER (PARTITION BY company, quote_date ORDER BY file_id NULLS LAST) = 1
