-- States by payment, review and map point: an order counts once for each combination of them.
-- Orders are summed up by zip code first, each with the counts of its other children.
WITH payments AS (
    SELECT order_id, count(*) AS number, sum(payment_value) AS total FROM {order_payments} GROUP BY order_id),
reviews AS (
    SELECT order_id, count(*) AS number, sum(review_score) AS score, count(review_score) AS scored
    FROM {order_reviews} GROUP BY order_id),
points AS (
    SELECT geolocation_zip_code_prefix AS zip, count(*) AS number, sum(geolocation_lat) AS lat, sum(geolocation_lng) AS lng,
           count(geolocation_lat) AS lats, count(geolocation_lng) AS lngs
    FROM {geolocation} GROUP BY geolocation_zip_code_prefix),
paid AS (
    SELECT c.customer_state, c.customer_zip_code_prefix AS zip, p.number AS payments, p.total,
           greatest(coalesce(r.number, 0), 1) AS weight, r.score, r.scored, {micros_from_estimate_to_delivery} AS micros
    FROM {orders} o JOIN {customers} c ON c.customer_id = o.customer_id
    JOIN payments p ON p.order_id = o.order_id LEFT JOIN reviews r ON r.order_id = o.order_id
    WHERE o.order_status NOT IN ('canceled', 'unavailable')),
zips AS (
    SELECT customer_state, zip, count(*) AS orders, sum(total * weight) AS gmv, sum(payments * weight) AS number,
           sum(score * payments) AS score, sum(scored * payments) AS scored,
           sum(CAST(micros AS DECIMAL(20, 0)) * payments * weight) AS micros, sum(CASE WHEN micros IS NOT NULL THEN payments * weight END) AS timed
    FROM paid GROUP BY customer_state, zip),
placed AS (
    SELECT z.*, CAST(greatest(coalesce(p.number, 0), 1) AS DECIMAL(10, 0)) AS points, CAST(z.number AS DECIMAL(12, 0)) AS weight,
           p.lat, p.lng, p.lats, p.lngs
    FROM zips z LEFT JOIN points p ON p.zip = z.zip),
states AS (
    SELECT customer_state, sum(orders) AS total_orders,
           CAST(sum(CAST(gmv AS DECIMAL(27, 2)) * points) AS DECIMAL(30, 2)) AS gmv, CAST(sum(number * points) AS DECIMAL(22, 0)) AS number,
           CAST(sum(score * points) AS DECIMAL(30, 0)) AS score, CAST(sum(scored * points) AS DECIMAL(22, 0)) AS scored,
           CAST(sum(CAST(micros AS DECIMAL(27, 0)) * points) AS DECIMAL(30, 0)) AS micros, CAST(sum(timed * points) AS DECIMAL(22, 0)) AS timed,
           sum(lat * weight) AS lat, sum(lats * weight) AS lats, sum(lng * weight) AS lng, sum(lngs * weight) AS lngs
    FROM placed GROUP BY customer_state)
SELECT customer_state, total_orders, CAST(round(gmv, 2) AS DOUBLE) AS total_gmv,
       CAST(round(try_divide(gmv, number), 2) AS DOUBLE) AS avg_order_value,
       CAST(round(try_divide(score, scored), 3) AS DOUBLE) AS avg_review_score,
       CAST(round(try_divide(micros, timed * 86400000000), 1) AS DOUBLE) AS avg_delay_days,
       try_divide(CAST(lat AS DOUBLE), CAST(lats AS DOUBLE)) AS state_lat,
       try_divide(CAST(lng AS DOUBLE), CAST(lngs AS DOUBLE)) AS state_lng
FROM states
