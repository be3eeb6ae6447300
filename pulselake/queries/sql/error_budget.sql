WITH days AS (
    SELECT
        service,
        event_ts::DATE AS event_date,
        count(*) AS answered_count,
        count(*) FILTER (status_code >= 500) AS server_errors
    FROM stored_events
    WHERE service IS NOT NULL AND status_code IS NOT NULL
    GROUP BY ALL
)
SELECT
    d.*,
    100 * d.server_errors / d.answered_count AS burn_rate,
    1 - 100 * sum(e.server_errors) / sum(e.answered_count) AS budget_left
FROM days AS d JOIN days AS e
    ON d.service = e.service AND d.event_date - e.event_date BETWEEN 0 AND 27
GROUP BY ALL
