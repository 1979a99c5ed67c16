SELECT response_id, coin, page_no, quotes AS json_data
FROM page_answers
WHERE holds_records
