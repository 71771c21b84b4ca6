-- Orders, delivery times and ratings of each restaurant and month.
, dated AS (
  SELECT order_key, order_status, restaurant_key,
         TRY_CAST(regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?$', 1) || ' ' ||
                  regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?$', 2) AS TIMESTAMP) AS ts
  FROM order_base WHERE order_status IN ('CLOSED', 'CANCELLED')),
counted AS (
  SELECT r.restaurant_id, r.restaurant_name, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         count(*) FILTER (order_status = 'CLOSED') AS orders_closed, count(*) FILTER (order_status = 'CANCELLED') AS orders_cancelled
  FROM dated JOIN dim_restaurants r ON r.restaurant_id = restaurant_key WHERE ts IS NOT NULL GROUP BY ALL),
times AS (
  SELECT json_extract_string(rec, '$.order_id') AS order_key,
         [CASE WHEN regexp_full_match(json_extract_string(rec, p), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
               THEN epoch_us(TRY_CAST(json_extract_string(rec, p) AS TIMESTAMP)) END FOR p IN ['$.order_ts', '$.delivery_ts']] AS t,
         CASE WHEN json_type(rec, '$.rate') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              THEN CAST(json_extract_string(rec, '$.rate') AS DOUBLE) END AS rate
  FROM stg_deliveries),
served AS (
  SELECT restaurant_key AS restaurant_id, year(ts) AS year, month(ts) AS month, list_sort(list((t[2] - t[1]) // 1000000)
         FILTER (t[2] - t[1] IS NOT NULL)) AS seconds, avg(rate) AS rate_avg
  FROM dated JOIN times USING (order_key) WHERE ts IS NOT NULL AND order_status = 'CLOSED' GROUP BY ALL)
SELECT c.*, seconds[(len(seconds) + 1) // 2] AS median_seconds, seconds[(9 * len(seconds) + 9) // 10] AS p90_seconds, rate_avg
FROM counted c LEFT JOIN served USING (restaurant_id, year, month)
