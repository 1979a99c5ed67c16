-- The cleaning rules of each feed in DuckDB SQL, shared by the statements beside the plans.
WITH
quote_file_records AS (
    SELECT file_id, records
    FROM (
        SELECT file_id,
               CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS records
        FROM (SELECT file_id, TRY_CAST(file_text AS JSON) AS document FROM quote_files)
    )
    WHERE len(list_filter(records, lambda r: json_type(r) NOT IN ('OBJECT', 'NULL'))) = 0
),
text_quotes AS (
    SELECT quote_id, NULL::BIGINT AS file_id, NULL::BIGINT AS record_no, loaded_at, company, quote_date,
           [open_price, high_price, low_price, close_price, adj_close] AS prices, volume
    FROM stock_quotes
    UNION ALL
    SELECT NULL, file_id, record_no, NULL, r ->> 'company', r ->> 'Date',
           [r ->> 'Open', r ->> 'High', r ->> 'Low', r ->> 'Close', r ->> 'Adj Close'], r ->> 'Volume'
    FROM (SELECT file_id, unnest(records) AS r, generate_subscripts(records, 1) AS record_no FROM quote_file_records)
),
all_typed_quotes AS (
    SELECT * EXCLUDE (p), p[1] AS open_price, p[2] AS high_price, p[3] AS low_price, p[4] AS close_price, p[5] AS adj_close,
           (p[4] - p[1]) / nullif(p[1], 0) * 100 AS percentage_change
    FROM (
        SELECT quote_id, file_id, record_no, loaded_at, company,
               CASE WHEN regexp_full_match(quote_date, '\d{4}-\d\d-\d\d') AND quote_date >= '0001'
                    THEN TRY_CAST(quote_date AS DATE) END AS quote_date,
               list_transform(prices, lambda t: TRY_CAST(regexp_extract(
                   t, '^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity))[[:space:]]*$', 1) AS DOUBLE)) AS p,
               CASE WHEN regexp_full_match(volume, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)[[:space:]]*')
                    THEN TRY_CAST(regexp_extract(volume, '[+-]') || '0' || regexp_extract(volume, '^[^0-9.]*(\d*)', 1) AS BIGINT)
               END AS volume
        FROM text_quotes
    )
),
typed_quotes AS (SELECT * FROM all_typed_quotes WHERE quote_id IS NOT NULL),
delivered_quotes AS (SELECT * FROM all_typed_quotes WHERE file_id IS NOT NULL),
current_quotes AS (
    SELECT * FROM typed_quotes
    WHERE company IS NOT NULL AND quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, quote_date ORDER BY quote_id DESC) = 1
),
current_deliveries AS (
    SELECT * FROM delivered_quotes
    WHERE company IS NOT NULL AND quote_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company, quote_date ORDER BY file_id DESC, record_no DESC) = 1
),
daily_changes AS (
    SELECT company, quote_date, percentage_change AS change
    FROM current_quotes
    WHERE open_price > 0 AND isfinite(open_price) AND close_price > 0 AND isfinite(close_price)
),
listed_stocks AS (SELECT DISTINCT list_id, symbol AS company FROM watchlists WHERE asset_kind = 'stock'),
listed_pairs AS (
    SELECT p.company_a, p.company_b, p.list_count, count(*) AS day_count,
           CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
                THEN corr(a.change, b.change) END AS correlation
    FROM (
        SELECT a.company AS company_a, b.company AS company_b, count(*) AS list_count
        FROM listed_stocks a JOIN listed_stocks b ON a.list_id = b.list_id AND a.company < b.company
        GROUP BY ALL
    ) p
    JOIN daily_changes a ON a.company = p.company_a
    JOIN daily_changes b ON b.company = p.company_b AND b.quote_date = a.quote_date
    GROUP BY ALL
),

clocked_ticks AS (
    SELECT *, (hour(traded_at) * 60 + minute(traded_at) - 555)::INTEGER AS total_minutes,
           (epoch_us(received_at) - epoch_us(traded_at)) / 1e6 AS delay_seconds
    FROM (
        SELECT *, CASE WHEN regexp_full_match(tick_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                       THEN trade_date + TRY_CAST(tick_time AS TIME) END AS traded_at
        FROM stock_ticks
    )
),
timed_ticks AS (SELECT DISTINCT * FROM clocked_ticks WHERE ticker IS NOT NULL AND traded_at IS NOT NULL),
trades AS (SELECT * FROM timed_ticks WHERE volume > 0 AND average_price > 0 AND isfinite(average_price)),
live_trades AS (SELECT * FROM trades WHERE abs(delay_seconds) <= 600),
keyed_bars AS (
    SELECT bar_id, ticker, bar_time, received_at, volume,
           CASE WHEN COLUMNS('_price$') > 0 AND isfinite(COLUMNS('_price$')) THEN COLUMNS('_price$') END
    FROM minute_bars
    WHERE ticker IS NOT NULL AND bar_time IS NOT NULL
),
current_bars AS (
    SELECT * FROM keyed_bars QUALIFY row_number() OVER (PARTITION BY ticker, bar_time ORDER BY bar_id DESC) = 1
),

payloads AS (
    SELECT message_id, NULL::BIGINT AS response_id, TRY_CAST(try(decode(msg_value)) AS JSON) AS document FROM topic_messages
    UNION ALL
    SELECT NULL, response_id, TRY_CAST(body AS JSON) FROM api_responses WHERE http_status = 200
),
parsed_payloads AS (
    SELECT message_id, response_id, document, elements,
           len(list_filter(elements, lambda r: json_type(r) NOT IN ('OBJECT', 'NULL'))) = 0 AS holds_records,
           list_transform(elements, lambda r: CASE WHEN json_type(r) = 'OBJECT' THEN {
               'name': r ->> 'Name',
               'symbol': r ->> 'Symbol',
               'quote_date': CASE
                   WHEN message_id IS NOT NULL THEN r ->> 'Date'
                   WHEN regexp_full_match(r ->> 'Date', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}')
                        AND (r ->> 'Date') >= '0001'
                   THEN TRY_CAST(split_part(r ->> 'Date', 'T', 1) AS DATE)::VARCHAR END,
               'open_price': TRY_CAST((r -> 'Open')::VARCHAR AS DOUBLE),
               'high_price': TRY_CAST((r -> 'High')::VARCHAR AS DOUBLE),
               'low_price': TRY_CAST((r -> 'Low')::VARCHAR AS DOUBLE),
               'close_price': TRY_CAST((r -> 'Close')::VARCHAR AS DOUBLE),
               'volume': TRY_CAST((r -> 'Volume')::VARCHAR AS DOUBLE),
               'market_cap': TRY_CAST((r -> 'Market Cap')::VARCHAR AS DOUBLE)
           } END) AS quotes
    FROM (
        SELECT *, CASE WHEN json_type(document) = 'ARRAY' THEN document -> '$[*]'
                       WHEN json_type(document) = 'OBJECT' AND message_id IS NOT NULL THEN [document] END AS elements
        FROM payloads
    )
),
messages AS (
    SELECT m.*, p.document,
           CASE WHEN p.holds_records THEN p.elements END AS records,
           CASE WHEN p.holds_records THEN p.quotes END AS quotes
    FROM topic_messages m JOIN parsed_payloads p USING (message_id)
),
coin_quotes AS (
    SELECT topic, message_id, record_no::INTEGER AS record_no, q.*,
           CASE WHEN regexp_full_match(q.quote_date, '\d{4}-\d\d-\d\d') AND q.quote_date >= '0001'
                THEN TRY_CAST(q.quote_date AS DATE) END AS day
    FROM (SELECT topic, message_id, unnest(quotes) AS q, generate_subscripts(quotes, 1) AS record_no FROM messages)
),
current_coin_quotes AS (
    SELECT * REPLACE (day AS quote_date), count(*) OVER (PARTITION BY symbol, day) AS copy_count
    FROM coin_quotes
    WHERE topic = 'coin' AND symbol IS NOT NULL AND day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY message_id DESC, record_no DESC) = 1
),
answers AS (
    SELECT a.*, p.elements, p.quotes, p.holds_records, p.elements IS NOT NULL AS is_success,
           list_filter(list_transform(p.quotes, lambda q: q.quote_date), lambda d: d IS NOT NULL) AS days
    FROM api_responses a LEFT JOIN parsed_payloads p USING (response_id)
),
watched_coins AS (SELECT DISTINCT symbol AS coin FROM watchlists WHERE asset_kind = 'coin' AND symbol IS NOT NULL),
history_answers AS (
    SELECT * FROM watched_coins LEFT JOIN (
        SELECT * FROM answers WHERE page_no IS NULL
        QUALIFY row_number() OVER (PARTITION BY coin ORDER BY response_id DESC) = 1
    ) USING (coin)
),
page_answers AS (SELECT * FROM answers WHERE page_no BETWEEN 1 AND 9)
