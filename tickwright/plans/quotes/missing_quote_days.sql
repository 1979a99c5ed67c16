WITH expected AS (
    SELECT span.company, calendar.quote_date, q.quote_id,
           count(q.quote_id) OVER (PARTITION BY span.company ORDER BY calendar.quote_date) AS quotes_so_far
    FROM (SELECT company, min(quote_date) AS first_day, max(quote_date) AS last_day FROM current_quotes GROUP BY 1) span
    JOIN (SELECT DISTINCT quote_date FROM current_quotes) calendar ON calendar.quote_date BETWEEN first_day AND last_day
    LEFT JOIN current_quotes q ON q.company = span.company AND q.quote_date = calendar.quote_date
)
SELECT company, min(quote_date) AS gap_start, max(quote_date) AS gap_end, count(*)::INTEGER AS missing_days
FROM expected
WHERE quote_id IS NULL
GROUP BY company, quotes_so_far
