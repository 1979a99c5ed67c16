SELECT company, quote_date, file_id, percentage_change
FROM current_deliveries
