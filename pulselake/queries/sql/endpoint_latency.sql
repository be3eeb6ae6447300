SELECT
    endpoint,
    requested_at::DATE AS request_date,
    count(*) AS call_count,
    avg(coalesce(server_error, false)::INT) AS error_rate,
    quantile_cont(response_ms, 0.5) AS p50_ms,
    quantile_cont(response_ms, 0.95) AS p95_ms,
    quantile_cont(response_ms, 0.99) AS p99_ms
FROM (SELECT DISTINCT * FROM api_requests)
GROUP BY ALL
