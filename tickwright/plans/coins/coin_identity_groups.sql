WITH RECURSIVE pairs AS (
    SELECT r ->> 'Name' AS name, r ->> 'Symbol' AS symbol, count(*) AS record_count
    FROM (SELECT unnest(records) AS r FROM messages WHERE topic IN ('coin', 'realtime'))
    WHERE json_type(r, 'Name') = 'VARCHAR' AND json_type(r, 'Symbol') = 'VARCHAR' AND name <> '' AND symbol <> ''
    GROUP BY ALL
), reached(symbol, other) AS (
    SELECT symbol, symbol FROM pairs
    UNION
    SELECT reached.symbol, b.symbol
    FROM reached JOIN pairs a ON a.symbol = reached.other JOIN pairs b ON b.name = a.name
)
SELECT name, symbol, record_count, group_symbol, count(*) OVER (PARTITION BY group_symbol) AS group_size
FROM pairs JOIN (SELECT symbol, min(other) AS group_symbol FROM reached GROUP BY symbol) USING (symbol)
