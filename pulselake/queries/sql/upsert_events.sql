WITH ranked AS (
    SELECT
        event_id,
        processed_at::DATE AS load_date,
        dense_rank() OVER (
            PARTITION BY event_id
            ORDER BY event_ts, service NULLS FIRST, event_type, latency_ms NULLS FIRST,
                status_code NULLS FIRST, user_id, processed_at, processed_by
        ) AS newness
    FROM event_history
),
loads AS (
    SELECT
        event_id,
        load_date,
        max(newness) > max(max(newness)) OVER (
            PARTITION BY event_id ORDER BY load_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS replaced
    FROM ranked
    GROUP BY event_id, load_date
),
books AS (
    SELECT event_id, min(load_date) AS first_load_date, count(*) FILTER (replaced) AS update_count
    FROM loads
    GROUP BY event_id
)
SELECT * FROM (${deduplicate_events}) JOIN books USING (event_id)
