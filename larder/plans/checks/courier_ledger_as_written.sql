-- Monthly courier payout as the literal join computes it: month facts times all of a
-- courier's deliveries, matched on the courier alone.
, literal AS (
  SELECT c.courier_id, c.courier_name, year(o.order_ts) AS y, month(o.order_ts) AS m, o.order_key,
         f.total_sum, d.courier_rate, d.order_sum, d.courier_tips_sum
  FROM dim_orders o
  JOIN fact_product_sales f ON f.order_key = o.order_key
  JOIN dim_couriers c ON c.courier_id = o.courier_key
  JOIN dim_deliveries d ON d.courier_id = c.courier_id),
g AS (
  SELECT courier_id, courier_name, y, m, count(DISTINCT order_key) AS orders_count,
         sum(total_sum) AS total, sum(order_sum) AS order_sum, sum(courier_tips_sum) AS tips,
         sum(CAST(courier_rate AS DECIMAL(18, 6))) AS rate_sum, count(*) AS n
  FROM literal GROUP BY courier_id, courier_name, y, m),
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
