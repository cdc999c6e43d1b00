-- Every attempt once, with the rules that it breaks by itself.
WITH attempts AS (
    SELECT DISTINCT * FROM delivery_attempts
), judged AS (
    SELECT attempt_id, order_id, list_filter([
        CASE WHEN driver_id IS NULL THEN 'driver_missing' END,
        CASE WHEN length(zone_id) <> 15 THEN 'zone_length' END,
        CASE WHEN attempt_number < 1 THEN 'attempt_number' END,
        CASE WHEN attempt_status NOT IN ('success', 'failed') THEN 'status' END,
        CASE WHEN (attempt_status = 'failed') <> (failed_reason_id IS NOT NULL) THEN 'reason' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM attempts
)
SELECT attempt_id, order_id, len(failed_rules) = 0 AS accepted, failed_rules FROM judged
