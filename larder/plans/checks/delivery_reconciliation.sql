-- Deliveries that do not reconcile with staged orders, couriers or loaded orders.
SELECT delivery_id, order_key, courier_id, problem FROM (
  SELECT d.delivery_id, d.order_key, d.courier_id,
    CASE WHEN d.order_key IS NULL OR d.order_key NOT IN (SELECT _id FROM stg_orders) THEN 'unknown_order'
         WHEN d.courier_id NOT IN (SELECT courier_id FROM dim_couriers) THEN 'unknown_courier'
         WHEN o.order_key IS NULL THEN 'order_not_loaded'
         WHEN o.courier_key IS DISTINCT FROM d.courier_id THEN 'other_courier'
    END AS problem
  FROM dim_deliveries d LEFT JOIN dim_orders o ON o.order_key = d.order_key)
WHERE problem IS NOT NULL
