SELECT ticker, trade_date, coalesce(investor_type, 'unknown') AS investor_type, count(*) AS tick_count,
       sum(if(order_type = 'Buy', volume, 0))::BIGINT AS buy_volume,
       sum(if(order_type = 'Sell', volume, 0))::BIGINT AS sell_volume,
       sum(if(order_type IN ('Buy', 'Sell'), 0, volume))::BIGINT AS other_volume,
       buy_volume - sell_volume AS net_volume, sum(average_price * volume) AS turnover,
       turnover / sum(turnover) OVER (PARTITION BY ticker, trade_date) AS turnover_share
FROM trades
GROUP BY 1, 2, 3
