WITH sessions AS (
    SELECT ticker, trade_date, list(tick_id ORDER BY tick_time, tick_id) AS tick_ids,
           list([{'bar_no': 1, 'fill': volume}] ORDER BY tick_time, tick_id) AS steps
    FROM trades
    GROUP BY ticker, trade_date
), numbered AS (
    SELECT unnest(tick_ids) AS tick_id,
           unnest(list_reduce(steps, lambda done, step: list_append(done,
               CASE WHEN done[-1].fill >= 50000 THEN {'bar_no': done[-1].bar_no + 1, 'fill': step[1].fill}
                    ELSE {'bar_no': done[-1].bar_no, 'fill': done[-1].fill + step[1].fill} END))) AS place
    FROM sessions
)
SELECT ticker, trade_date, place.bar_no AS bar_no, min(tick_time) AS first_time, max(tick_time) AS last_time,
       first(average_price ORDER BY tick_time, tick_id) AS open_price,
       max(average_price) AS high_price, min(average_price) AS low_price,
       last(average_price ORDER BY tick_time, tick_id) AS close_price,
       sum(t.volume)::BIGINT AS volume, count(*) AS tick_count, sum(t.volume) >= 50000 AS is_full
FROM trades t JOIN numbered USING (tick_id)
GROUP BY 1, 2, 3
