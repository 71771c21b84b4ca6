-- Product ids on two or more current menus, and the restaurant that keeps each.
SELECT product_id, CAST(count(DISTINCT restaurant) AS BIGINT) AS restaurants, max(restaurant) AS kept_restaurant
FROM (SELECT coalesce(item._id, '') AS product_id, restaurant
      FROM (SELECT _id AS restaurant, unnest(menu) AS item FROM stg_restaurants))
GROUP BY product_id HAVING count(DISTINCT restaurant) >= 2
