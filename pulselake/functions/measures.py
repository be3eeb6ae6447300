"""Error, mean latency and error rate definitions shared by all jobs.

Metrics are stored as additive state (`request_count`, `latency_sum`, `error_count`) and divided only
at the end. Unlike a mean, this state can be merged across loads and rolled up.
"""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulselake.schemas import METRIC_STATE


def is_error() -> Column:
    """Check for a status outside 200-299, including 1xx and 3xx. A null status is not an error."""
    return F.expr(
        "status_code IS NOT NULL AND (status_code < 200 OR status_code > 299)"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide two columns as doubles, returning null where the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), {denominator})")


def exact_sum(column: str) -> str:
    """Return SQL that sums a bigint column as decimal(38,0) to avoid overflow and rounding."""
    return f"sum(CAST({column} AS decimal(38,0)))"


def checked_bigint(total: str) -> Column:
    """Cast a decimal total to bigint, failing the job on overflow regardless of ANSI mode."""
    return F.expr(
        f"coalesce(try_cast({total} AS bigint), raise_error('{total} exceeds 64 bits'))"
    )


def ratio_exceeds(
    left: tuple[str, str], factor: float, right: tuple[str, str] = ("1", "1")
) -> Column:
    """Check whether ratio `left` exceeds `factor` times ratio `right`; false if either is undefined.

    Each ratio is an (integer numerator, count) pair. They are cross-multiplied as decimal(38,0) so
    that rounding cannot affect values exactly at the threshold.
    """
    scale = Fraction(str(factor))
    return F.expr(f"""
        coalesce(
            CAST({left[0]} AS decimal(38,0)) * {right[1]} * {scale.denominator}
            > CAST({right[0]} AS decimal(38,0)) * {left[1]} * {scale.numerator},
            false
        )""")


def ratio_at_least(ratio: tuple[str, str], minimum: float) -> Column:
    """Check whether the ratio of two counts is at least `minimum`, using exact arithmetic."""
    threshold = Fraction(str(minimum))
    return F.expr(
        f"{ratio[0]} * {threshold.denominator} >= {ratio[1]} * {threshold.numerator}"
    )


def event_state_aggregates() -> list[Column]:
    """Return aggregates that reduce events to additive state. Null latencies contribute 0."""
    return [
        F.expr("count(*) AS request_count"),
        F.expr(f"coalesce({exact_sum('latency_ms')}, 0) AS latency_sum"),
        F.count_if(is_error()).alias("error_count"),
    ]


def merge_state_aggregates() -> list[Column]:
    """Return aggregates that merge additive states by summing each column."""
    return [F.expr(f"sum({name}) AS {name}") for name in METRIC_STATE]


def metric_values() -> list[Column]:
    """Derive count, mean latency and error rate from state. Null latencies count as 0 ms."""
    return [
        F.col("request_count"),
        safe_divide("latency_sum", "request_count").alias("avg_latency_ms"),
        safe_divide("error_count", "request_count").alias("error_rate"),
    ]


def on_demand_values() -> list[Column]:
    """Like `metric_values`, but average over the `measured_count` events that have a latency.

    All three values are 0 when no events match.
    """
    return [
        F.col("request_count"),
        F.zeroifnull(safe_divide("latency_sum", "measured_count")).alias(
            "avg_latency_ms"
        ),
        F.zeroifnull(safe_divide("error_count", "request_count")).alias("error_rate"),
    ]
