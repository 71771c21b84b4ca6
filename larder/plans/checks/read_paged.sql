-- The courier resource read from offset 0 in steps of 50 until the first missing or empty page.
, chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY page_offset ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM page_arrays WHERE resource = 'couriers') WHERE rn = 1),
valid AS (
  SELECT *, page_offset // 50 AS n FROM chosen
  WHERE page_offset % 50 = 0 AND coalesce(json_array_length(arr), 0) > 0),
stop AS (
  SELECT min(k) AS stop_n FROM (SELECT unnest(range(0, (SELECT count(*) + 1 FROM valid))) AS k)
  WHERE k NOT IN (SELECT n FROM valid))
SELECT CAST(page_offset + i AS BIGINT) AS position,
       json_extract_string(arr, '$[' || i || ']._id') AS _id,
       json_extract_string(arr, '$[' || i || '].name') AS name
FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM valid WHERE n < (SELECT stop_n FROM stop))
