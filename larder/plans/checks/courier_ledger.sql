-- Monthly courier payout, each order and delivery counted once in the order's month.
, per_order AS (
  SELECT o.order_key, o.courier_key, year(o.order_ts) AS y, month(o.order_ts) AS m, f.total
  FROM dim_orders o
  JOIN (SELECT order_key, sum(total_sum) AS total FROM fact_product_sales GROUP BY order_key) f USING (order_key)),
deliv AS (
  SELECT order_key, courier_id, sum(order_sum) AS order_sum, sum(courier_tips_sum) AS tips,
         sum(CAST(courier_rate AS DECIMAL(18, 6))) AS rate_sum, count(*) AS n
  FROM dim_deliveries WHERE order_key IS NOT NULL GROUP BY order_key, courier_id),
g AS (
  SELECT p.courier_key AS courier_id, c.courier_name, p.y, p.m, count(*) AS orders_count,
         sum(p.total) AS total, sum(d.order_sum) AS order_sum, sum(d.tips) AS tips,
         sum(d.rate_sum) AS rate_sum, sum(d.n) AS n
  FROM per_order p
  JOIN deliv d ON d.order_key = p.order_key AND d.courier_id = p.courier_key
  JOIN dim_couriers c ON c.courier_id = p.courier_key
  GROUP BY p.courier_key, c.courier_name, p.y, p.m),
tiered AS (
  SELECT *,
    CASE WHEN rate_sum < 4.0 * n THEN 0.05 WHEN rate_sum < 4.5 * n THEN 0.07
         WHEN rate_sum < 4.9 * n THEN 0.08 ELSE 0.10 END AS share,
    CASE WHEN rate_sum < 4.0 * n THEN 100 WHEN rate_sum < 4.5 * n THEN 150
         WHEN rate_sum < 4.9 * n THEN 175 ELSE 200 END AS minimum
  FROM g)
SELECT courier_id, courier_name, CAST(y AS INTEGER) AS settlement_year, CAST(m AS INTEGER) AS settlement_month,
       CAST(orders_count AS BIGINT) AS orders_count, CAST(total AS DECIMAL(14, 2)) AS orders_total_sum,
       CAST(rate_sum AS DOUBLE) / n AS rate_avg,
       CAST(total * 0.25 AS DECIMAL(14, 2)) AS order_processing_fee,
       CAST(greatest(order_sum * share, minimum) AS DECIMAL(14, 2)) AS courier_order_sum,
       CAST(tips AS DECIMAL(14, 2)) AS courier_tips_sum,
       CAST(greatest(order_sum * share, minimum) + tips * 0.95 AS DECIMAL(14, 2)) AS courier_reward_sum
FROM tiered
