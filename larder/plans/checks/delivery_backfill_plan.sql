-- Restaurant-days without a delivery window that was read to its end.
, days AS (
  SELECT restaurant_id, CAST(d AS DATE) AS day
  FROM stg_api_restaurants, unnest(generate_series(TIMESTAMP '2022-09-01', TIMESTAMP '2023-02-28', INTERVAL 1 DAY)) AS t(d)),
chosen AS (
  SELECT * FROM (
    SELECT page_arrays.*, coalesce(json_array_length(arr), 0) AS records,
           row_number() OVER (PARTITION BY restaurant_id, window_from, page_offset ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM page_arrays WHERE resource = 'deliveries') WHERE rn = 1),
ends AS (
  SELECT d.restaurant_id, d.day, min(n.o) AS next_offset
  FROM days d, unnest(range(0, 5000, 50)) AS n(o)
  LEFT JOIN chosen c ON c.restaurant_id = d.restaurant_id AND c.window_from = CAST(d.day AS TIMESTAMP) AND c.page_offset = n.o
  WHERE c.page_id IS NULL GROUP BY ALL),
gaps AS (
  SELECT * FROM ends e WHERE NOT EXISTS (
    SELECT 1 FROM chosen c WHERE c.restaurant_id = e.restaurant_id AND c.window_from = CAST(e.day AS TIMESTAMP)
      AND c.page_offset % 50 = 0 AND c.page_offset < e.next_offset AND (c.records = 0 OR c.records < c.page_limit))),
waiting AS (
  SELECT restaurant_key, CAST(TRY_CAST(
           regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?$', 1) || ' ' ||
           regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?$', 2) AS TIMESTAMP) AS DATE) AS day,
         count(*) AS orders
  FROM order_base WHERE order_status = 'CLOSED'
    AND order_key NOT IN (SELECT json_extract_string(rec, '$.order_id') FROM stg_deliveries WHERE json_extract_string(rec, '$.order_id') IS NOT NULL)
  GROUP BY ALL)
SELECT g.restaurant_id, g.day, CAST(g.next_offset AS INTEGER) AS next_offset, coalesce(w.orders, 0) AS waiting_orders
FROM gaps g LEFT JOIN waiting w ON w.restaurant_key = g.restaurant_id AND w.day = g.day
