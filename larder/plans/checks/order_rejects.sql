-- Staged orders the order dimension skips, per first failing check.
SELECT r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS orders
FROM (VALUES ('no_status', 1), ('no_restaurant', 2), ('no_timestamp', 3), ('no_user', 4), ('no_courier', 5)) r(reason, k)
LEFT JOIN (SELECT reason, count(*) AS n FROM order_reasons WHERE reason IS NOT NULL GROUP BY reason) c USING (reason)
ORDER BY r.k
