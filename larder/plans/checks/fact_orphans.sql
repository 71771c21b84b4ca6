-- Payment lines the sales fact drops, with the first reason.
SELECT event_id, position, order_key, product_key, reason FROM line_checks WHERE reason IS NOT NULL
