WITH entries AS (
    SELECT
        layer,
        unnest(try_cast(details AS JSON) -> '$.flow_progress.data_quality.expectations[*]') AS entry
    FROM flow_events
    WHERE event_type = 'flow_progress'
        AND layer IN ('bronze', 'silver')
        AND logged_at >= '2024-12-31 06:00:00+00'
), totals AS (
    SELECT
        layer,
        entry ->> 'dataset' AS table_name,
        entry ->> 'name' AS expectation_name,
        sum((entry ->> 'passed_records')::BIGINT)::BIGINT AS total_passed,
        sum((entry ->> 'failed_records')::BIGINT)::BIGINT AS total_failed,
        100 * total_failed / nullif(total_passed + total_failed, 0) AS rate
    FROM entries
    GROUP BY 1, 2, 3
)
SELECT
    * EXCLUDE (rate),
    round(rate::DECIMAL(38, 12), 2)::DOUBLE AS failure_rate_pct,
    if(rate > 5, 'ALERT', 'WARNING') AS status
FROM totals
WHERE total_failed > 0
