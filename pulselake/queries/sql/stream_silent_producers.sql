SELECT
    producer,
    received_at AS silent_from,
    lead(received_at) OVER (PARTITION BY producer ORDER BY received_at) AS resumed_at
FROM event_lines
QUALIFY producer IS NOT NULL
    AND coalesce(resumed_at, max(received_at) OVER ()) > received_at + INTERVAL 30 MINUTE
