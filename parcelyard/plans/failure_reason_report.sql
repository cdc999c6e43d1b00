-- Failures, affected orders and repeats per reason, and its share of all failures.
WITH bridge AS (
    SELECT order_id, failed_reason_id, count(*) AS failed_attempts, min(attempt_timestamp) AS first_failed_at, max(attempt_timestamp) AS last_failed_at
    FROM (SELECT DISTINCT * FROM delivery_attempts)
    WHERE attempt_status = 'failed' AND failed_reason_id IN ('FR01', 'FR02', 'FR03', 'FR04', 'FR05', 'FR06', 'FR07', 'FR08', 'FR09')
      AND order_id IN (SELECT order_id FROM shop_orders)
    GROUP BY order_id, failed_reason_id
), reasons AS (
    SELECT 'FR0' || k AS failed_reason_id, CASE WHEN k <= 4 THEN 'customer' WHEN k <= 7 THEN 'operations' ELSE 'external' END AS failed_reason_category
    FROM range(1, 10) t(k)
)
SELECT failed_reason_id, failed_reason_category, coalesce(sum(failed_attempts), 0)::BIGINT AS failed_attempts, count(order_id) AS orders_affected,
       count(*) FILTER (failed_attempts > 1) AS repeat_orders,
       coalesce(sum(failed_attempts), 0) / nullif((SELECT sum(failed_attempts) FROM bridge), 0) AS share_of_failures
FROM reasons LEFT JOIN bridge USING (failed_reason_id)
GROUP BY failed_reason_id, failed_reason_category
