SELECT q.*
FROM (SELECT unnest(quotes) AS q FROM history_answers WHERE holds_records)
