WITH winners AS (
    SELECT * FROM events_extended
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY event_ts DESC, service DESC NULLS LAST, event_type DESC,
            latency_ms DESC NULLS LAST, status_code DESC NULLS LAST, user_id DESC,
            processed_at DESC, processed_by DESC,
            region DESC NULLS LAST, client.platform DESC NULLS LAST
    ) = 1
)
SELECT
    breakdown,
    service,
    event_ts::DATE AS event_date,
    if(breakdown IN ('region', 'both'), coalesce(region, 'unknown'), NULL) AS region,
    if(breakdown IN ('platform', 'both'), coalesce(client.platform, 'unknown'), NULL) AS platform,
    count(*) AS request_count,
    avg(coalesce(latency_ms, 0)) AS avg_latency_ms,
    avg(coalesce(status_code NOT BETWEEN 200 AND 299, false)::INT) AS error_rate
FROM (SELECT *, unnest(['none', 'region', 'platform', 'both']) AS breakdown FROM winners)
WHERE service IS NOT NULL
GROUP BY ALL
