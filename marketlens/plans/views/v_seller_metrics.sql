-- Sellers with five delivered orders or more; a line counts once for each review of its order, once if there is none.
WITH reviews AS (
    SELECT order_id, count(*) AS number, sum(review_score) AS score, count(review_score) AS scored
    FROM {order_reviews} GROUP BY order_id),
delivered AS (
    SELECT o.order_id, c.customer_unique_id, {micros_from_purchase_to_carrier} AS micros
    FROM {orders} o JOIN {customers} c ON c.customer_id = o.customer_id WHERE o.order_status = 'delivered'),
seller_orders AS (
    SELECT i.order_id, i.seller_id, d.customer_unique_id, d.micros, count(*) AS number, sum(i.price) AS price
    FROM {order_items} i JOIN delivered d ON d.order_id = i.order_id
    GROUP BY i.order_id, i.seller_id, d.customer_unique_id, d.micros),
weighted AS (
    SELECT s.*, greatest(coalesce(r.number, 0), 1) AS weight, r.score, r.scored
    FROM seller_orders s LEFT JOIN reviews r ON r.order_id = s.order_id),
totals AS (
    SELECT seller_id, count(*) AS total_orders, count(DISTINCT customer_unique_id) AS unique_customers,
           CAST(sum(price * weight) AS DECIMAL(30, 2)) AS revenue, CAST(sum(number * weight) AS DECIMAL(22, 0)) AS number,
           try_divide(CAST(sum(number * score) AS DECIMAL(38, 18)), CAST(sum(number * scored) AS DECIMAL(20, 0))) AS score,
           CAST(sum(CAST(micros AS DECIMAL(20, 0)) * number * weight) AS DECIMAL(30, 0)) AS micros,
           CAST(sum(CASE WHEN micros IS NOT NULL THEN number * weight END) AS DECIMAL(22, 0)) AS timed
    FROM weighted GROUP BY seller_id HAVING count(*) >= 5),
figures AS (
    SELECT t.*, s.seller_state, s.seller_city FROM totals t JOIN {sellers} s ON s.seller_id = t.seller_id),
-- Quartiles: sellers are numbered within cells of equal value and equal start of the id, after the totals of all cells before.
ranked AS (
    SELECT seller_id, left(seller_id, 3) AS start, tile, value, signum(value) * floor(log2(abs(CAST(value AS DOUBLE)) + 1) * 1024) AS band
    FROM figures LATERAL VIEW inline(array(
        struct('revenue' AS tile, CAST(-revenue AS DECIMAL(38, 18)) AS value),
        struct('quality' AS tile, coalesce(CAST(-score AS DECIMAL(38, 18)), CAST(-9999999999999999999 AS DECIMAL(38, 18))) AS value))) entry AS tile, value),
cells AS (
    SELECT tile, band, value, start, count(*) AS number FROM ranked GROUP BY tile, band, value, start),
bands AS (
    SELECT tile, band, sum(sum(number)) OVER (PARTITION BY tile ORDER BY band) - sum(number) AS before, sum(sum(number)) OVER (PARTITION BY tile) AS total
    FROM cells GROUP BY tile, band),
offsets AS (
    SELECT c.tile, c.value, c.start, b.total,
           b.before + sum(c.number) OVER (PARTITION BY c.tile, c.band ORDER BY c.value, c.start) - c.number AS before
    FROM cells c JOIN bands b ON b.tile = c.tile AND b.band = c.band),
places AS (
    SELECT r.seller_id, r.tile, o.total div 4 AS size, o.total % 4 AS larger,
           o.before + row_number() OVER (PARTITION BY r.tile, r.value, r.start ORDER BY r.seller_id) - 1 AS place
    FROM ranked r JOIN offsets o ON o.tile = r.tile AND o.value = r.value AND o.start = r.start),
tiles AS (
    SELECT seller_id, tile, CAST(1 + CASE WHEN place < larger * (size + 1) THEN place div (size + 1)
                                          ELSE larger + (place - larger * (size + 1)) div greatest(size, 1) END AS INT) AS quartile
    FROM places),
quartiles AS (
    SELECT seller_id AS id, max(quartile) FILTER (WHERE tile = 'revenue') AS revenue_quartile,
           max(quartile) FILTER (WHERE tile = 'quality') AS quality_quartile
    FROM tiles GROUP BY seller_id)
SELECT seller_id, seller_state, seller_city, total_orders, unique_customers,
       CAST(round(revenue, 2) AS DOUBLE) AS gross_revenue,
       CAST(round(try_divide(revenue, number), 2) AS DOUBLE) AS avg_item_price,
       CAST(round(score, 3) AS DOUBLE) AS avg_review_score,
       CAST(round(try_divide(micros, timed * 86400000000), 1) AS DOUBLE) AS avg_fulfillment_days,
       revenue_quartile, quality_quartile
FROM figures LEFT JOIN quartiles ON id = seller_id
