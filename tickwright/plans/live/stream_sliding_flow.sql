SELECT coalesce(company_type, 'unknown') AS company_type,
       time_bucket(INTERVAL 5 MINUTES, traded_at) - to_minutes(back) AS window_start, count(*) AS tick_count,
       sum(if(order_type = 'Buy', volume, 0))::BIGINT AS buy_volume,
       sum(if(order_type = 'Sell', volume, 0))::BIGINT AS sell_volume
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM live_trades) LEFT JOIN companies USING (ticker)
GROUP BY 1, 2
