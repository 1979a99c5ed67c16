SELECT company_a, company_b, list_count, day_count, correlation
FROM listed_pairs
WHERE day_count >= 20
