WITH hours AS (
    SELECT
        date_trunc('hour', received_at) AS hour_start,
        count(*) AS line_count,
        count(*) FILTER (NOT is_valid) AS rejected_count
    FROM (${judged_lines})
    GROUP BY ALL
),
top AS (
    SELECT date_trunc('hour', received_at) AS hour_start, reason
    FROM (${line_reasons})
    GROUP BY hour_start, reason
    QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY count(*) DESC, reason) = 1
)
SELECT
    hours.*,
    rejected_count / line_count AS reject_rate,
    sum(rejected_count) OVER earlier / sum(line_count) OVER earlier AS baseline_rate,
    coalesce(
        rejected_count >= 3
        AND rejected_count * sum(line_count) OVER earlier
            > 2 * line_count * sum(rejected_count) OVER earlier,
        false
    ) AS spike,
    reason AS top_reason
FROM hours LEFT JOIN top USING (hour_start)
WINDOW earlier AS (
    ORDER BY hour_start RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
)
