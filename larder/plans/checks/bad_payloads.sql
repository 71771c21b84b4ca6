-- Outbox events with invalid JSON; API responses that failed or are invalid JSON.
SELECT 'bonus_outbox' AS source, id AS row_id, 'bad_json' AS reason FROM bonus_outbox WHERE NOT json_valid(event_value)
UNION ALL
SELECT 'api_pages', page_id, CASE WHEN http_status <> 200 THEN 'http_error' ELSE 'bad_json' END
FROM api_pages WHERE http_status <> 200 OR NOT json_valid(body)
