-- Closed orders whose document, sales lines and delivery do not all give the same amount.
, sales AS (SELECT order_key, CAST(sum(total_sum) AS DECIMAL(14, 2)) AS sales_sum FROM fact_product_sales GROUP BY order_key)
SELECT * FROM (
  SELECT o.order_key, o.restaurant_key, o.order_ts,
         CAST(CAST(s.cost AS VARCHAR) AS DECIMAL(14, 2)) AS document_sum, sales.sales_sum, d.order_sum AS delivery_sum
  FROM dim_orders o JOIN stg_orders s ON s._id = o.order_key
  LEFT JOIN sales ON sales.order_key = o.order_key
  LEFT JOIN courier_resolution c ON c.order_key = o.order_key
  LEFT JOIN dim_deliveries d ON d.delivery_id = c.delivery_id
  WHERE o.order_status = 'CLOSED')
WHERE document_sum IS NULL OR sales_sum IS NULL OR delivery_sum IS NULL
   OR document_sum <> sales_sum OR document_sum <> delivery_sum
