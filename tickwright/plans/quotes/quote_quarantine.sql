SELECT quote_id, raw.company, raw.quote_date,
       CASE WHEN coalesce(trim(raw.company, ' '), '') = '' THEN 'no_company'
            WHEN t.quote_date IS NULL THEN 'bad_date'
            WHEN len(list_filter([t.open_price, t.high_price, t.low_price, t.close_price, t.adj_close],
                                 lambda p: p > 0 AND isfinite(p))) < 5 THEN 'bad_price'
            WHEN (t.volume >= 0) IS NOT TRUE THEN 'bad_volume'
            WHEN least(t.open_price, t.close_price) < t.low_price
                 OR greatest(t.open_price, t.close_price) > t.high_price THEN 'bad_range'
       END AS reason
FROM stock_quotes raw JOIN typed_quotes t USING (quote_id)
WHERE reason IS NOT NULL
