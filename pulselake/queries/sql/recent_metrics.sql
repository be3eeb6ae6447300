SELECT
    service,
    (row_number() OVER (PARTITION BY service ORDER BY bucket_start DESC))::INT AS recency,
    * EXCLUDE (service)
FROM (${export_keyed_metrics})
QUALIFY recency <= 60
