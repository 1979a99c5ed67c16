SELECT quote_date, if(change > 0, 'gainer', 'loser') AS side,
       (row_number() OVER (PARTITION BY quote_date, side ORDER BY abs(change) DESC, company))::INTEGER AS rank_no,
       company, change AS percentage_change
FROM daily_changes
WHERE change <> 0
QUALIFY rank_no <= 10
