"""Allowed values and explicit table schemas. Schemas are never inferred from data.

A schema maps column names to Spark SQL types, in column order, so schemas can be merged with `|`.
"""

Schema = dict[str, str]

# The services that may send events, and the phases of a request that they log.
SERVICES = ("auth", "catalog", "checkout", "payments", "search")
EVENT_TYPES = ("request_completed", "request_failed", "request_started")
FINISHED_TYPES = ("request_completed", "request_failed")

LINEAGE = {"processed_at": "timestamp", "processed_by": "string"}

EVENT_FIELDS = {
    "event_id": "string",
    "event_ts": "timestamp",
    "service": "string",
    "event_type": "string",
    "latency_ms": "bigint",
    "status_code": "bigint",
    "user_id": "string",
}
EVENTS = EVENT_FIELDS | LINEAGE

SOURCE_METADATA = {
    "line_id": "bigint",
    "file_name": "string",
    "producer": "string",
    "received_at": "timestamp",
}
LINES = SOURCE_METADATA | {"raw": "string"}
REJECTED_LINES = {"raw": "string", "errors": "array<string>"} | LINEAGE

MINUTE_KEY = {
    "service": "string",
    "event_date": "string",
    "event_hour": "bigint",
    "event_minute": "bigint",
}
METRIC_VALUES = {
    "request_count": "bigint",
    "avg_latency_ms": "double",
    "error_rate": "double",
}
METRIC_STATE = {
    "request_count": "bigint",
    "latency_sum": "decimal(38,0)",
    "error_count": "bigint",
}
METRICS = MINUTE_KEY | METRIC_VALUES | LINEAGE

EXTENDED_EVENTS = EVENTS | {
    "region": "string",
    "attempt": "int",
    "client": "struct<platform:string,app_version:string>",
    "tags": "array<string>",
}

EVENTS_V1 = {
    "event_key": "string",
    "epoch_ms": "bigint",
    "service_name": "string",
    "phase": "string",
    "latency_s": "decimal(12,3)",
    "http_status": "string",
    "user_id": "string",
    "node": "string",
    "loaded_at": "timestamp",
}

API_REQUESTS = {
    "request_id": "bigint",
    "requested_at": "timestamp",
    "endpoint": "string",
    "event_id": "string",
    "service": "string",
    "event_type": "string",
    "start_ts": "timestamp",
    "end_ts": "timestamp",
    "response_ms": "bigint",
    "server_error": "boolean",
}


def to_ddl(schema: Schema) -> str:
    """Return the schema as a DDL string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
