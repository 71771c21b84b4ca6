-- Products of closed orders charged at another price than the restaurant's menu had at that time.
, menus AS (
  SELECT DISTINCT _id, update_ts, menu FROM restaurant_docs
  WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00' AND len(menu) > 0),
sold AS (
  SELECT f.product_key, f.order_key, o.restaurant_key, o.order_ts, f.count, f.price AS charged_price,
         (SELECT max(m.update_ts) FROM menus m WHERE m._id = o.restaurant_key AND m.update_ts <= o.order_ts) AS menu_ts
  FROM fact_product_sales f JOIN dim_orders o ON o.order_key = f.order_key WHERE o.order_status = 'CLOSED'),
priced AS (
  SELECT s.* EXCLUDE (menu_ts),
         CAST(CAST(list_last(list_filter(m.menu, lambda i: coalesce(i._id, '') = s.product_key)).price AS VARCHAR)
              AS DECIMAL(14, 2)) AS menu_price
  FROM sold s LEFT JOIN menus m ON m._id = s.restaurant_key AND m.update_ts = s.menu_ts)
SELECT *, CAST((charged_price - menu_price) * count AS DECIMAL(14, 2)) AS overcharge
FROM priced WHERE menu_price IS NULL OR charged_price <> menu_price
