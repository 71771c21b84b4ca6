-- Each restaurant-day window read in steps of 50, stopping after a missing, empty or short page.
, chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id, window_from, page_offset
                                 ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM page_arrays WHERE resource = 'deliveries') WHERE rn = 1),
valid AS (
  SELECT *, page_offset // 50 AS n, json_array_length(arr) AS cnt FROM chosen
  WHERE page_offset % 50 = 0 AND coalesce(json_array_length(arr), 0) > 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id, window_from ORDER BY n) - 1 AS rn0,
         coalesce(sum(CASE WHEN cnt < page_limit THEN 1 ELSE 0 END) OVER (
           PARTITION BY restaurant_id, window_from ORDER BY n
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier_short
  FROM valid),
read_windows AS (
  SELECT restaurant_id, window_from, page_offset, page_id, fetched_at, i AS position,
         json_extract(arr, '$[' || i || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(cnt AS BIGINT))) AS i FROM ranked WHERE n = rn0 AND earlier_short = 0))
SELECT restaurant_id, window_from, page_offset, CAST(position AS INTEGER) AS position,
       json_extract_string(rec, '$.delivery_id') AS delivery_id
FROM read_windows
