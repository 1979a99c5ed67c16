WITH ranked AS (
    SELECT quote_date, symbol, market_cap,
           market_cap / sum(market_cap) OVER (PARTITION BY quote_date) * 100 AS share_percent,
           (rank() OVER (PARTITION BY quote_date ORDER BY market_cap DESC))::INTEGER AS cap_rank
    FROM current_coin_quotes
    WHERE market_cap > 0 AND isfinite(market_cap)
)
SELECT today.*, day_before.cap_rank - today.cap_rank AS rank_change
FROM ranked today
LEFT JOIN ranked day_before ON day_before.symbol = today.symbol AND day_before.quote_date = today.quote_date - 1
