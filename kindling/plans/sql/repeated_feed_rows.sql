SELECT fetch_id, page_no, row_in_page, CAST(count(*) AS BIGINT) AS copies
FROM incident_feed
GROUP BY fetch_id, page_no, row_in_page
HAVING count(*) > 1
