-- Each call once, with open bounds filled in and whether its service is unknown.
SELECT DISTINCT
    * REPLACE (coalesce(start_ts, '-infinity') AS start_ts, coalesce(end_ts, 'infinity') AS end_ts),
    coalesce(service NOT IN ('auth', 'catalog', 'checkout', 'payments', 'search'), false)
        AS unknown_service
FROM api_requests
