-- Categories by English and original name; a line counts once for each review of its order, once if there is none.
WITH reviews AS (
    SELECT order_id, count(*) AS number, sum(review_score) AS score, count(review_score) AS scored
    FROM {order_reviews} GROUP BY order_id),
lines AS (
    SELECT i.order_id, i.product_id, i.seller_id, count(*) AS number, sum(i.price) AS price, sum(i.freight_value) AS freight
    FROM {order_items} i JOIN {orders} o ON o.order_id = i.order_id
    WHERE o.order_status NOT IN ('canceled', 'unavailable')
    GROUP BY i.order_id, i.product_id, i.seller_id),
weighted AS (
    SELECT l.*, greatest(coalesce(r.number, 0), 1) AS weight, r.score, r.scored
    FROM lines l LEFT JOIN reviews r ON r.order_id = l.order_id),
categories AS (
    SELECT coalesce(t.product_category_name_english, p.product_category_name, 'Unknown') AS category_english,
           p.product_category_name AS category_portuguese,
           count(DISTINCT w.order_id) AS total_orders, count(DISTINCT w.seller_id) AS unique_sellers,
           CAST(sum(w.price * w.weight) AS DECIMAL(30, 2)) AS revenue, CAST(sum(w.freight * w.weight) AS DECIMAL(30, 2)) AS freight,
           CAST(sum(w.number * w.weight) AS DECIMAL(22, 0)) AS number,
           CAST(sum(w.number * w.score) AS DECIMAL(20, 0)) AS score, CAST(sum(w.number * w.scored) AS DECIMAL(20, 0)) AS scored
    FROM weighted w JOIN {products} p ON p.product_id = w.product_id
    LEFT JOIN {category_translation} t ON t.product_category_name = p.product_category_name
    GROUP BY 1, 2)
SELECT category_english, category_portuguese, total_orders, unique_sellers,
       CAST(round(revenue, 2) AS DOUBLE) AS gross_revenue,
       CAST(round(try_divide(revenue, number), 2) AS DOUBLE) AS avg_item_price,
       CAST(round(try_divide(freight, number), 2) AS DOUBLE) AS avg_freight,
       CAST(round(try_divide(score, scored), 3) AS DOUBLE) AS avg_review_score,
       CAST(round(try_divide(CAST(revenue AS DECIMAL(22, 2)) * 100, CAST(sum(revenue) OVER () AS DECIMAL(22, 2))), 2) AS DOUBLE) AS revenue_share_pct
FROM categories ORDER BY revenue DESC
