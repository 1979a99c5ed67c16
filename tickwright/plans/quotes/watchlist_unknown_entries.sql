WITH known AS (
    SELECT 'stock' AS asset_kind, ticker AS symbol FROM companies
    UNION SELECT 'stock', company FROM stock_quotes
    UNION SELECT 'stock', ticker FROM stock_ticks
    UNION SELECT 'stock', ticker FROM minute_bars
    UNION SELECT 'coin', coin FROM api_responses WHERE http_status = 200
)
SELECT asset_kind, symbol, count(DISTINCT list_id) AS list_count,
       (SELECT CASE WHEN count(*) = 1 THEN min(k.symbol) END
        FROM known k
        WHERE k.asset_kind = w.asset_kind
          AND upper(regexp_replace(k.symbol, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
            = upper(regexp_replace(w.symbol, '^[[:space:]]+|[[:space:]]+$', '', 'g'))) AS suggestion
FROM watchlists w ANTI JOIN known USING (asset_kind, symbol)
GROUP BY asset_kind, symbol
