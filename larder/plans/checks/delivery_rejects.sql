-- Staged deliveries that cannot be typed, with the first failing check.
SELECT delivery_id, reason FROM delivery_checks WHERE reason IS NOT NULL
