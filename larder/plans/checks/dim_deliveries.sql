-- Typed delivery rows.
SELECT delivery_id, courier_id, order_sum, courier_tips_sum, courier_rate, order_key, order_ts FROM dim_deliveries
