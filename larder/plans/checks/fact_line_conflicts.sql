-- (product, order) pairs paid in several kept lines, and the line that wins.
SELECT product_key, order_key, CAST(lines AS BIGINT) AS lines, CAST(events AS BIGINT) AS events,
       event_id AS winning_event_id, position AS winning_position
FROM (
  SELECT product_key, order_key, event_id, position,
         count(*) OVER (PARTITION BY product_key, order_key) AS lines,
         row_number() OVER (PARTITION BY product_key, order_key ORDER BY event_id DESC, position DESC) AS rn,
         count(DISTINCT event_id) OVER (PARTITION BY product_key, order_key) AS events
  FROM line_checks WHERE reason IS NULL)
WHERE rn = 1 AND lines > 1
