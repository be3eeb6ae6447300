-- Each object's typed values and the error code of each field.
WITH fields AS (${object_fields}),
times AS (
    SELECT line_id, 'ts' AS name, ts.bare AS text FROM fields WHERE ts.type = 'string'
    UNION ALL
    SELECT line_id, 'processed_at', processed_at.bare FROM fields WHERE processed_at.type = 'string'
),
parts AS (
    SELECT
        line_id,
        name,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d|\d{8})(?:[T ](\d\d(?::?\d\d)?|\d\d:\d\d:\d\d|\d{6})(?:[.,](\d+))?'
            || '(?:Z|([+-])(\d\d)(?::?([0-5]\d))?)?)?$',
            ['day', 'time', 'fraction', 'sign', 'hours', 'minutes']
        ) AS iso,
        CASE WHEN name = 'ts' AND regexp_full_match(text, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
            THEN text END AS day_first
    FROM times
),
instants AS (
    SELECT
        line_id,
        name,
        timezone('UTC', coalesce(
            try_strptime(day_first, '%d/%m/%Y %H:%M:%S'),
            try_strptime(
                replace(iso.day, '-', '') || rpad(replace(iso.time, ':', ''), 6, '0'),
                '%Y%m%d%H%M%S'
            )
            + to_microseconds(rpad(iso.fraction, 6, '0')::BIGINT)
            - to_minutes(
                (iso.sign || '1')::INT * (('0' || iso.hours)::INT * 60 + ('0' || iso.minutes)::INT)
            )
        )) AS instant
    FROM parts
    WHERE iso.fraction = '' OR length(iso.time) >= 6
),
numbers AS (
    SELECT
        *,
        CASE latency_ms.type
            WHEN 'boolean' THEN (latency_ms.text = 'true')::INT::VARCHAR
            WHEN 'number' THEN regexp_extract(latency_ms.text, '^(-?\d+)(\.0+)?$', 1)
            WHEN 'string' THEN regexp_extract(latency_ms.bare, '^([+-]?\d+)\s*(ms)?$', 1)
        END AS latency_digits,
        CASE status_code.type
            WHEN 'boolean' THEN (status_code.text = 'true')::INT
            WHEN 'number' THEN trunc(status_code.text::DOUBLE)
            WHEN 'string' THEN try_cast(regexp_extract(status_code.bare, '^[+-]?\d+$') AS DOUBLE)
        END AS status_number,
        try_cast(CASE processed_at.type
            WHEN 'number' THEN processed_at.text
            WHEN 'string' THEN regexp_extract(processed_at.bare, '^[+-]?\d+(\.\d+)?$')
        END AS DECIMAL(24, 9)) AS epoch_number,
        round(epoch_number * if(abs(epoch_number) > 20000000000, 1000, 1000000))::BIGINT AS epoch_us
    FROM fields
)
SELECT
    f.line_id,
    f.event_id.text AS event_id,
    CASE
        WHEN f.event_id.text IS NULL THEN 'missing'
        WHEN f.event_id.type <> 'string' THEN 'type'
    END AS event_id_error,
    happened.instant AS event_ts,
    CASE
        WHEN f.ts.text IS NULL THEN 'missing'
        WHEN f.ts.type <> 'string' THEN 'type'
        WHEN happened.instant IS NULL THEN 'format'
    END AS timestamp_error,
    f.service.text AS service,
    CASE WHEN f.service.text NOT IN ('auth', 'catalog', 'checkout', 'payments', 'search')
        THEN 'enum' END AS service_error,
    f.event_type.text AS event_type,
    CASE
        WHEN f.event_type.text IS NULL THEN 'missing'
        WHEN f.event_type.type <> 'string' THEN 'type'
        WHEN f.event_type.text NOT IN ('request_completed', 'request_failed', 'request_started')
            THEN 'enum'
    END AS event_type_error,
    try_cast(latency_digits AS BIGINT) AS latency_ms,
    CASE
        WHEN coalesce(f.latency_ms.bare, '') = '' THEN NULL
        WHEN latency_digits IS NULL THEN 'type'
        WHEN latency_digits = '' THEN 'format'
        WHEN try_cast(latency_digits AS BIGINT) IS NULL THEN 'range'
    END AS latency_ms_error,
    if(status_number BETWEEN 100 AND 599, status_number, NULL)::BIGINT AS status_code,
    CASE
        WHEN f.status_code.text IS NULL THEN NULL
        WHEN f.status_code.type IN ('array', 'object') THEN 'type'
        WHEN status_number IS NULL THEN 'format'
        WHEN status_number NOT BETWEEN 100 AND 599 THEN 'range'
    END AS status_code_error,
    f.user_id.text AS user_id,
    CASE
        WHEN f.user_id.text IS NULL THEN 'missing'
        WHEN f.user_id.type <> 'string' THEN 'type'
    END AS user_id_error,
    coalesce(processed.instant, make_timestamptz(
        if(epoch_us BETWEEN -62135596800000000 AND 253402300799999999, epoch_us, NULL)
    )) AS own_time,
    own_time AS processed_at,
    CASE WHEN f.processed_at.type IS NOT NULL AND own_time IS NULL THEN 'format' END
        AS processed_at_error,
    f.processed_by.text AS processed_by,
    CASE WHEN f.processed_by.type <> 'string' THEN 'type' END AS processed_by_error
FROM numbers AS f
LEFT JOIN (FROM instants WHERE name = 'ts') AS happened USING (line_id)
LEFT JOIN (FROM instants WHERE name = 'processed_at') AS processed USING (line_id)
