-- Winning record per delivery id among repeated fetches.
SELECT delivery_id, page_id, CAST(position AS INTEGER) AS position, CAST(copies AS BIGINT) AS copies FROM (
  SELECT json_extract_string(rec, '$.delivery_id') AS delivery_id, page_id, position,
         count(*) OVER (PARTITION BY json_extract_string(rec, '$.delivery_id')) AS copies,
         row_number() OVER (PARTITION BY json_extract_string(rec, '$.delivery_id')
                            ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
  FROM page_records WHERE resource = 'deliveries' AND json_type(rec, '$.delivery_id') = 'VARCHAR')
WHERE rn = 1
