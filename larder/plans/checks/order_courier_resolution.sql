-- Courier of each order: the one of its greatest delivery id.
SELECT order_key, delivery_id, courier_key, CAST(deliveries AS BIGINT) AS deliveries FROM courier_resolution
