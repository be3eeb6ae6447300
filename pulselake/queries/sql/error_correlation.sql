WITH rates AS (
    SELECT
        service,
        date_trunc('hour', event_ts) AS hour_start,
        avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS rate
    FROM stored_events
    WHERE service IS NOT NULL
    GROUP BY ALL
),
paired AS (
    SELECT
        a.service AS service_a,
        b.service AS service_b,
        if(a.hour_start = b.hour_start, a.rate, NULL) AS x,
        if(a.hour_start = b.hour_start, b.rate, NULL) AS y
    FROM rates AS a JOIN rates AS b ON a.service < b.service
)
SELECT
    service_a,
    service_b,
    count(x) AS shared_hours,
    if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL)
        AS correlation
FROM paired
GROUP BY service_a, service_b
