-- Staged and detail tables computed straight from the raw feeds (DuckDB).
-- Used as the common prefix of the reference statements that check the jobs.
WITH
stg_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
    FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1),
stg_users AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
    FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1),
stg_restaurants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY _id ORDER BY update_ts DESC) AS rn
    FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1),
ok_pages AS (
  SELECT page_id, resource, restaurant_id, window_from, page_offset, page_limit, fetched_at,
         CAST(body AS JSON) AS j
  FROM api_pages WHERE http_status = 200 AND json_valid(body)),
page_arrays AS (
  SELECT * EXCLUDE (j),
    CASE WHEN json_type(j) = 'ARRAY' THEN j
         WHEN json_type(j) = 'OBJECT' AND json_extract(j, '$.data') IS NOT NULL
           THEN CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_extract(j, '$.data') END
         WHEN json_type(j) = 'OBJECT' AND json_extract(j, '$.result') IS NOT NULL
           THEN CASE WHEN json_type(j, '$.result') = 'ARRAY' THEN json_extract(j, '$.result') END
    END AS arr
  FROM ok_pages),
page_records AS (
  SELECT * EXCLUDE (arr), json_extract(arr, '$[' || position || ']') AS rec
  FROM (SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS position
        FROM page_arrays WHERE arr IS NOT NULL)),
stg_couriers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT json_extract_string(rec, '$._id') AS courier_id, rec, fetched_at, page_id, position,
           row_number() OVER (PARTITION BY json_extract_string(rec, '$._id')
                              ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
    FROM page_records WHERE resource = 'couriers' AND json_type(rec, '$._id') = 'VARCHAR') WHERE rn = 1),
stg_api_restaurants AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT json_extract_string(rec, '$._id') AS restaurant_id, rec, fetched_at,
           row_number() OVER (PARTITION BY json_extract_string(rec, '$._id')
                              ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
    FROM page_records WHERE resource = 'restaurants' AND json_type(rec, '$._id') = 'VARCHAR') WHERE rn = 1),
stg_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT json_extract_string(rec, '$.delivery_id') AS delivery_id, rec, fetched_at, page_id, position,
           row_number() OVER (PARTITION BY json_extract_string(rec, '$.delivery_id')
                              ORDER BY fetched_at DESC, page_id DESC, position DESC) AS rn
    FROM page_records WHERE resource = 'deliveries' AND json_type(rec, '$.delivery_id') = 'VARCHAR')
  WHERE rn = 1),
dim_couriers AS (
  SELECT courier_id, coalesce(json_extract_string(rec, '$.name'), '') AS courier_name FROM stg_couriers),
delivery_checks AS (
  SELECT delivery_id, rec,
    CASE WHEN coalesce(json_type(rec, '$.courier_id'), '') <> 'VARCHAR'
              OR json_extract_string(rec, '$.courier_id') = '' THEN 'no_courier'
         WHEN coalesce(json_type(rec, '$.sum'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_sum'
         WHEN coalesce(json_type(rec, '$.tip_sum'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_tip'
         WHEN coalesce(json_type(rec, '$.rate'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'bad_rate'
    END AS reason
  FROM stg_deliveries),
dim_deliveries AS (
  SELECT delivery_id,
    json_extract_string(rec, '$.courier_id') AS courier_id,
    CAST(CAST(json_extract_string(rec, '$.sum') AS DECIMAL(38, 10)) AS DECIMAL(14, 2)) AS order_sum,
    CAST(CAST(json_extract_string(rec, '$.tip_sum') AS DECIMAL(38, 10)) AS DECIMAL(14, 2)) AS courier_tips_sum,
    CAST(json_extract_string(rec, '$.rate') AS DOUBLE) AS courier_rate,
    json_extract_string(rec, '$.order_id') AS order_key,
    CASE WHEN regexp_full_match(json_extract_string(rec, '$.order_ts'),
                                '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN TRY_CAST(json_extract_string(rec, '$.order_ts') AS TIMESTAMP) END AS order_ts
  FROM delivery_checks WHERE reason IS NULL),
dim_users AS (
  SELECT _id AS user_id, coalesce(name, '') AS user_name, coalesce(login, '') AS user_login FROM stg_users),
dim_restaurants AS (
  SELECT _id AS restaurant_id, coalesce(name, '') AS restaurant_name,
         date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM stg_restaurants),
menu_lines AS (
  SELECT _id AS restaurant_key, update_ts, unnest(menu) AS item,
         unnest(range(len(menu))) AS position
  FROM stg_restaurants
  WHERE length(_id) > 0 AND len(menu) > 0 AND _id IN (SELECT restaurant_id FROM dim_restaurants)),
dim_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT restaurant_key, coalesce(item._id, '') AS product_id, coalesce(item.name, '') AS product_name,
           CAST(coalesce(trunc(item.price), 0) AS DECIMAL(14, 2)) AS product_price,
           update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to,
           row_number() OVER (PARTITION BY coalesce(item._id, '')
                              ORDER BY restaurant_key DESC, position DESC) AS rn
    FROM menu_lines) WHERE rn = 1),
order_base AS (
  SELECT _id AS order_key, upper(coalesce(final_status, '')) AS order_status,
         restaurant.id AS restaurant_key, "user".id AS user_key, date,
         CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN TRY_CAST(date AS TIMESTAMP) END AS order_ts
  FROM stg_orders),
iso_dates AS (
  SELECT regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?$', 1) AS d,
         regexp_extract(date, '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)(Z|[+-]\d{2}(:?\d{2}(:?\d{2})?)?)?$', 2) AS t
  FROM order_base WHERE order_status IN ('CLOSED', 'CANCELLED') AND length(date) > 0),
dim_timestamps AS (
  SELECT DISTINCT ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(day(ts) AS INTEGER) AS day,
         CASE WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(ts, '%H:%M:%S')
              ELSE strftime(ts, '%H:%M:%S.%f') END AS time,
         CAST(ts AS DATE) AS date
  FROM (SELECT TRY_CAST(d || ' ' || t AS TIMESTAMP) AS ts FROM iso_dates WHERE d <> '')
  WHERE ts IS NOT NULL),
courier_resolution AS (
  SELECT order_key, max(delivery_id) AS delivery_id, arg_max(courier_id, delivery_id) AS courier_key,
         count(*) AS deliveries
  FROM dim_deliveries WHERE order_key IS NOT NULL GROUP BY order_key),
order_checks AS (
  SELECT b.*, cr.courier_key AS resolved_courier,
    CASE WHEN b.order_status NOT IN ('CLOSED', 'CANCELLED') THEN 'no_status'
         WHEN b.restaurant_key IS NULL OR b.restaurant_key NOT IN (SELECT restaurant_id FROM dim_restaurants) THEN 'no_restaurant'
         WHEN b.order_ts IS NULL OR b.order_ts NOT IN (SELECT ts FROM dim_timestamps) THEN 'no_timestamp'
         WHEN b.user_key IS NULL OR b.user_key NOT IN (SELECT user_id FROM dim_users) THEN 'no_user'
    END AS reason_before_courier,
    cr.courier_key IS NOT NULL AND cr.courier_key IN (SELECT courier_id FROM dim_couriers) AS courier_ok
  FROM order_base b LEFT JOIN courier_resolution cr USING (order_key)),
order_reasons AS (
  SELECT *, coalesce(reason_before_courier, CASE WHEN NOT courier_ok THEN 'no_courier' END) AS reason
  FROM order_checks),
dim_orders AS (
  SELECT order_key, order_status, restaurant_key, order_ts, user_key, resolved_courier AS courier_key
  FROM order_reasons WHERE reason IS NULL),
dim_orders_any_courier AS (
  SELECT order_key, order_status, restaurant_key, order_ts, user_key,
         CASE WHEN courier_ok THEN resolved_courier END AS courier_key
  FROM order_checks WHERE reason_before_courier IS NULL),
payment_events AS (
  SELECT id AS event_id, CAST(event_value AS JSON) AS v FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
payment_lines AS (
  SELECT event_id, json_extract_string(v, '$.order_id') AS order_key, CAST(position AS INTEGER) AS position,
         json_extract(json_extract(v, '$.product_payments'), '$[' || position || ']') AS line
  FROM (SELECT *, unnest(range(CAST(json_array_length(json_extract(v, '$.product_payments')) AS BIGINT))) AS position
        FROM payment_events WHERE json_type(v, '$.product_payments') = 'ARRAY')),
line_checks AS (
  SELECT event_id, position, order_key, json_extract_string(line, '$.product_id') AS product_key, line,
    CASE WHEN json_extract_string(line, '$.product_id') IS NULL
              OR json_extract_string(line, '$.product_id') NOT IN (SELECT product_id FROM dim_products) THEN 'no_product'
         WHEN order_key IS NULL OR order_key NOT IN (SELECT order_key FROM {orders}) THEN 'no_order'
         WHEN coalesce(json_type(line, '$.price'), '') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR coalesce(json_type(line, '$.quantity'), '') NOT IN ('BIGINT', 'UBIGINT') THEN 'bad_value'
    END AS reason
  FROM payment_lines),
fact_product_sales AS (
  SELECT product_key, order_key, event_id, count, price,
         CAST(count * price AS DECIMAL(14, 2)) AS total_sum,
         coalesce(CAST(TRY_CAST(json_extract_string(line, '$.bonus_payment') AS DECIMAL(38, 10)) AS DECIMAL(14, 2)), 0) AS bonus_payment,
         coalesce(CAST(TRY_CAST(json_extract_string(line, '$.bonus_grant') AS DECIMAL(38, 10)) AS DECIMAL(14, 2)), 0) AS bonus_grant
  FROM (
    SELECT *, CAST(json_extract_string(line, '$.quantity') AS INTEGER) AS count,
           CAST(CAST(json_extract_string(line, '$.price') AS DECIMAL(38, 10)) AS DECIMAL(14, 2)) AS price,
           row_number() OVER (PARTITION BY product_key, order_key ORDER BY event_id DESC, position DESC) AS rn
    FROM line_checks WHERE reason IS NULL) WHERE rn = 1)
