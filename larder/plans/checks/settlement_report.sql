-- Daily restaurant settlement from CLOSED orders with fact rows.
SELECT r.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE) AS settlement_date,
       CAST(count(DISTINCT o.order_key) AS BIGINT) AS orders_count,
       CAST(sum(f.total_sum) AS DECIMAL(14, 2)) AS orders_total_sum,
       CAST(sum(f.bonus_payment) AS DECIMAL(14, 2)) AS orders_bonus_payment_sum,
       CAST(sum(f.bonus_grant) AS DECIMAL(14, 2)) AS orders_bonus_granted_sum,
       CAST(sum(f.total_sum) * 0.25 AS DECIMAL(14, 2)) AS order_processing_fee,
       CAST(sum(f.total_sum) - sum(f.total_sum) * 0.25 - sum(f.bonus_payment) AS DECIMAL(14, 2)) AS restaurant_reward_sum
FROM {orders} o
JOIN dim_restaurants r ON o.restaurant_key = r.restaurant_id
JOIN fact_product_sales f ON f.order_key = o.order_key
WHERE o.order_status = 'CLOSED'
GROUP BY r.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE)
