WITH ranked AS (
    SELECT
        *,
        processed_by = 'loader-2.4' AND processed_at::DATE = '2025-03-01' AS is_retracted,
        row_number() OVER (
            PARTITION BY event_id
            ORDER BY event_ts DESC, service DESC NULLS LAST, event_type DESC,
                latency_ms DESC NULLS LAST, status_code DESC NULLS LAST, user_id DESC,
                processed_at DESC, processed_by DESC
        ) AS place
    FROM event_history
),
affected AS (
    SELECT
        event_id,
        count(*) FILTER (is_retracted) AS retracted_rows,
        min(place) FILTER (NOT is_retracted) AS place
    FROM ranked
    GROUP BY event_id
    HAVING retracted_rows > 0
)
SELECT
    event_id,
    if(place IS NULL, 'removed', if(place > 1, 'restored', 'kept')) AS outcome,
    retracted_rows,
    ranked.* EXCLUDE (event_id, is_retracted, place)
FROM affected LEFT JOIN ranked USING (event_id, place)
