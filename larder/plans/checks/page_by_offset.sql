-- First page (offset 0, limit 50) of couriers in courier-id order.
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY courier_id) - 1 AS BIGINT) AS position, courier_id, courier_name
  FROM dim_couriers)
WHERE position >= 0 AND position < 50
