"""Batch replay and profiling of the API request log. Duplicate log entries are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import is_error, on_demand_values
from pulselake.functions.times import MINUTE, floor_time, utc_date
from pulselake.operators.percentiles import exact_percentiles
from pulselake.operators.running import compute_range_sums
from pulselake.reports.latency import DEFAULT_PERCENTILES
from pulselake.schemas import EVENT_FIELDS, EVENT_TYPES, METRIC_VALUES, SERVICES
from pulselake.sources.scratch import lookup_table

# Events are summed in one series per service. This is the series key for null or unknown services.
_NO_SERVICE = ""
# Minute buckets are counted as an additional event type.
_BUCKETS_SERIES = "buckets"
# Sentinel for an omitted time bound, in microseconds: further from the epoch than any event.
_UNBOUNDED_MICROS = 2**62


def batch_get_events(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the response to each `get_event` request.

    A semi join first filters events to the requested ids. Adaptive query execution handles join
    skew from hot ids.
    """
    detail_columns = [name for name in EVENT_FIELDS if name != "event_id"]
    event_requests = requests.filter("endpoint = 'get_event'").select(
        "request_id", "event_id"
    )
    requested_ids = lookup_table(
        event_requests.select("event_id").distinct(), "requested-ids"
    )
    return (
        event_requests.distinct()
        .join(events.join(requested_ids, "event_id", "left_semi"), "event_id", "left")
        .selectExpr(
            "request_id", "event_ts IS NOT NULL AS found", "event_id", *detail_columns
        )
    )


def batch_aggregate_metrics(
    requests: DataFrame, events: DataFrame, services: Sequence[str] = SERVICES
) -> DataFrame:
    """The answer to every `aggregate_metrics` call. One with an unknown service is `rejected`.

    Calls are never joined to the events that they cover: see `range_sums`.
    """
    request_keys = ["request_id", "service", "rejected"]
    ranges = _get_request_ranges(requests, ["aggregate_metrics"], services)
    facts = events.select(
        _event_series_key(services),
        F.expr("unix_micros(event_ts) AS at"),
        F.expr("1L AS request_count"),
        F.expr("bigint(latency_ms IS NOT NULL) AS measured_count"),
        F.expr("CAST(latency_ms AS decimal(38,0)) AS latency_sum"),
        is_error().cast("bigint").alias("error_count"),
    )
    responses = compute_range_sums(facts, ranges, ["series"], by=request_keys).select(
        *request_keys, *on_demand_values()
    )
    return responses.selectExpr(
        *request_keys,
        *(f"if(rejected, NULL, {name}) AS {name}" for name in METRIC_VALUES),
    )


def listing_sizes(
    requests: DataFrame, events: DataFrame, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Count the rows each `list_events` or `list_metrics` request returns (null if `rejected`)."""
    is_list_events = F.col("endpoint") == "list_events"
    event_types = F.when(
        is_list_events, _requested_or_all_names("event_type", EVENT_TYPES)
    )
    ranges = (
        _get_request_ranges(requests, ["list_events", "list_metrics"], services)
        .withColumn("kind", F.explode(event_types.otherwise(F.lit([_BUCKETS_SERIES]))))
        .withColumn(
            "rejected",
            F.col("rejected")
            | (is_list_events & _is_unknown("event_type", EVENT_TYPES)),
        )
    )
    event_columns = ["event_type", "event_ts"]
    bucket_columns = [F.lit(_BUCKETS_SERIES), floor_time("event_ts", MINUTE)]
    stacked = F.stack(F.lit(2), *event_columns, *bucket_columns).alias("kind", "ts")
    facts = events.select(_event_series_key(services), "service", stacked).selectExpr(
        "series",
        "kind",
        "unix_micros(ts) AS at",
        f"bigint(kind <> '{_BUCKETS_SERIES}' OR service IS NOT NULL) AS result_rows",
    )
    request_keys = ["request_id", "endpoint", "rejected"]
    sizes = compute_range_sums(
        facts,
        ranges,
        ["series", "kind"],
        request_keys,
        count_once=f"kind = '{_BUCKETS_SERIES}'",
    )
    return sizes.selectExpr(
        *request_keys, "if(rejected, NULL, result_rows) AS result_rows"
    )


def endpoint_latency(requests: DataFrame) -> DataFrame:
    """Compute request count, error rate and exact latency percentiles per endpoint and day."""
    keys = ["endpoint", "request_date"]
    distinct_requests = (
        requests.withColumn("request_date", utc_date("requested_at"))
        .select("request_id", *keys, "response_ms", "server_error")
        .distinct()
    )
    return (
        distinct_requests.groupBy(keys)
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr("count_if(server_error) / count(*) AS error_rate"),
        )
        .join(
            exact_percentiles(
                distinct_requests, keys, "response_ms", DEFAULT_PERCENTILES
            ),
            keys,
            "left",
        )
    )


def _get_request_ranges(
    requests: DataFrame, endpoints: Sequence[str], services: Sequence[str]
) -> DataFrame:
    """Return the time range of each request to `endpoints`, with one row per `series` it covers."""
    return (
        requests.filter(F.col("endpoint").isin(*endpoints))
        .selectExpr(
            "request_id",
            "endpoint",
            "service",
            "event_type",
            f"coalesce(unix_micros(start_ts), {-_UNBOUNDED_MICROS}) AS first_at",
            f"coalesce(unix_micros(end_ts), {_UNBOUNDED_MICROS}) AS last_at",
        )
        .distinct()
        .withColumn("rejected", _is_unknown("service", services))
        .withColumn(
            "series",
            F.explode(_requested_or_all_names("service", [*services, _NO_SERVICE])),
        )
    )


def _event_series_key(services: Sequence[str]) -> Column:
    service = F.col("service")
    return (
        F.when(service.isin(*services), service).otherwise(_NO_SERVICE).alias("series")
    )


def _requested_or_all_names(column: str, known_names: Sequence[str]) -> Column:
    return F.when(F.isnull(column), F.lit(list(known_names))).otherwise(F.array(column))


def _is_unknown(column: str, known_names: Sequence[str]) -> Column:
    return F.isnotnull(column) & ~F.col(column).isin(*known_names)
