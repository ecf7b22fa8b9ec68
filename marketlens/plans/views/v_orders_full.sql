-- One wide row per order whose customer is known: calendar parts, customer, payments, items, delivery, reviews.
WITH payments AS (
    SELECT order_id, sum(payment_value) AS total, max(payment_installments) AS installments,
           array_join(array_sort(collect_set(payment_type)), ', ') AS types
    FROM {order_payments} GROUP BY order_id),
lines AS (
    SELECT order_id, count(*) AS number, sum(price) AS price, sum(freight_value) AS freight
    FROM {order_items} GROUP BY order_id),
reviews AS (
    SELECT order_id, try_divide(CAST(sum(review_score) AS DECIMAL(20, 0)), CAST(count(review_score) AS DECIMAL(20, 0))) AS score
    FROM {order_reviews} GROUP BY order_id)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp,
       trunc(to_date(o.order_purchase_timestamp), 'month') AS order_month,
       trunc(to_date(o.order_purchase_timestamp), 'week') AS order_week,
       year(o.order_purchase_timestamp) AS order_year,
       month(o.order_purchase_timestamp) AS order_month_num,
       dayofweek(o.order_purchase_timestamp) - 1 AS order_day_of_week,
       hour(o.order_purchase_timestamp) AS order_hour,
       o.customer_id, c.customer_unique_id, c.customer_city, c.customer_state, c.customer_zip_code_prefix,
       CAST(p.total AS DOUBLE) AS total_payment, p.installments AS payment_installments, p.types AS payment_type,
       l.number AS item_count, CAST(l.price AS DOUBLE) AS total_price, CAST(l.freight AS DOUBLE) AS total_freight,
       CAST(round(try_divide(CAST(l.freight AS DECIMAL(22, 2)) * 100, CAST(l.price AS DECIMAL(22, 2))), 2) AS DOUBLE) AS freight_pct,
       o.order_estimated_delivery_date, o.order_delivered_customer_date,
       {days_from_purchase_to_delivery} AS actual_delivery_days,
       {days_from_purchase_to_estimate} AS promised_delivery_days,
       {days_from_estimate_to_delivery} AS delay_days,
       CASE WHEN o.order_delivered_customer_date <= o.order_estimated_delivery_date THEN 'On Time' ELSE 'Late' END AS delivery_status,
       CAST(r.score AS DOUBLE) AS review_score,
       CASE r.score WHEN 5 THEN 'Very Satisfied' WHEN 4 THEN 'Satisfied' WHEN 3 THEN 'Neutral'
                    WHEN 2 THEN 'Dissatisfied' WHEN 1 THEN 'Very Dissatisfied' END AS review_label
FROM {orders} o
JOIN {customers} c ON c.customer_id = o.customer_id
LEFT JOIN payments p ON p.order_id = o.order_id
LEFT JOIN lines l ON l.order_id = o.order_id
LEFT JOIN reviews r ON r.order_id = o.order_id
