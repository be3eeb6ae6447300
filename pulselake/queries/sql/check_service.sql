SELECT
    line_id,
    if(service_error IS NULL, service, NULL) AS service,
    service_error AS error_code
FROM (${checked_fields})
