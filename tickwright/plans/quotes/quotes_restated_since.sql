WITH known AS (
    SELECT * FROM typed_quotes
    WHERE loaded_at <= TIMESTAMP '2023-12-14 00:00:00'
    QUALIFY row_number() OVER (PARTITION BY company, quote_date ORDER BY quote_id DESC) = 1
)
SELECT company, quote_date,
       if(isfinite(k.close_price), k.close_price, NULL) AS known_close,
       if(isfinite(c.close_price), c.close_price, NULL) AS current_close,
       k.volume AS known_volume, c.volume AS current_volume
FROM known k JOIN current_quotes c USING (company, quote_date)
WHERE known_close IS DISTINCT FROM current_close OR known_volume IS DISTINCT FROM current_volume
