WITH RECURSIVE links AS (
    SELECT unnest([company_a, company_b]) AS company, unnest([company_b, company_a]) AS partner
    FROM listed_pairs
    WHERE day_count >= 30 AND correlation >= 0.6
), reached(company, other) AS (
    SELECT company, company FROM listed_stocks SEMI JOIN daily_changes USING (company)
    UNION
    SELECT reached.company, links.partner FROM reached JOIN links ON links.company = reached.other
)
SELECT company, min(other) AS group_company, count(*) OVER (PARTITION BY group_company) AS group_size
FROM reached
GROUP BY company
