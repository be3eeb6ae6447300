"""Predict request errors and impute missing latencies.

Both models use hierarchical group means. Each group's mean is shrunk toward its parent group's
estimate, more strongly for smaller groups, so rare and unseen groups also get a stable estimate.
Training is a single aggregation. The model is a small lookup table, and scoring joins against it.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulselake.functions.measures import is_error
from pulselake.functions.times import DAY, timestamp_literal, to_micros
from pulselake.schemas import FINISHED_TYPES
from pulselake.sources.scratch import lookup_table

# Prior strength: the parent group's estimate has the weight of this many rows.
_PRIOR_ROWS = 5

# SQL expressions for each model's features, from coarsest to finest grouping. All are non-null.
ERROR_FEATURES = {
    "service_group": "coalesce(service, '')",
    "latency_band": "CASE WHEN latency_ms > 0 THEN floor(3 * log2(latency_ms)) ELSE -1 END",
}
LATENCY_FEATURES = {
    "service_group": "coalesce(service, '')",
    "outcome_group": "coalesce(string(status_code div 100), event_type)",
    "status_group": "coalesce(status_code, 0)",
}


@dataclass(frozen=True)
class NestedMeans:
    """A fitted model storing the `weight` and weighted `total` of each group at each `depth`."""

    features: Mapping[str, str]
    groups: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, features: Mapping[str, str], target: Column, weight: Column
    ) -> "NestedMeans":
        groups_df = (
            _with_features(df, features)
            .groupBy(*features)
            .agg(F.sum(weight).alias("weight"), F.sum(weight * target).alias("total"))
            .rollup(*features)
            .agg(
                F.expr("sum(weight) AS weight"),
                F.expr("sum(total) AS total"),
                F.expr(f"{len(features)} - bit_count(grouping_id()) AS depth"),
            )
        )
        return cls(features, lookup_table(groups_df, "nested-means"))

    def with_estimate(self, df: DataFrame, untrained: float) -> DataFrame:
        """Add `estimate`, falling back to `untrained` only if the model had no training rows."""
        global_totals = self.groups.filter("depth = 0 AND weight > 0").first()
        prior = (
            global_totals.total / global_totals.weight if global_totals else untrained
        )
        scored_df = _with_features(df, self.features).withColumn(
            "estimate", F.lit(prior)
        )
        smoothed_mean = f"nvl((total + {_PRIOR_ROWS} * estimate) / (weight + {_PRIOR_ROWS}), estimate)"
        for depth in range(1, len(self.features) + 1):
            join_keys = list(self.features)[:depth]
            level_df = self.groups.filter(f"depth = {depth}").select(
                *join_keys, "weight", "total"
            )
            scored_df = scored_df.join(level_df, join_keys, "left").selectExpr(
                "* EXCEPT (weight, total, estimate)", f"{smoothed_mean} AS estimate"
            )
        return scored_df.select(*df.columns, "estimate")


def predict_request_errors(events: DataFrame, train_before: datetime) -> DataFrame:
    """Predict error probability from service and latency for events outside the training set.

    Scores events that have no status or occur at or after `train_before`. Where a status exists,
    `is_error` holds the true label. Both very fast and very slow requests tend to be errors, so
    latency is bucketed (three buckets per doubling) instead of used as a linear feature.
    """
    has_status = F.isnotnull("status_code")
    is_training = has_status & (F.col("event_ts") < timestamp_literal(train_before))
    model = NestedMeans.fit(
        events.filter(is_training),
        ERROR_FEATURES,
        target=is_error().cast("int"),
        weight=F.lit(1),
    )
    return model.with_estimate(events.filter(~is_training), untrained=0.5).select(
        "event_id",
        F.when(has_status, is_error()).alias("is_error"),
        F.expr("estimate AS error_probability"),
    )


def impute_missing_latency(
    events: DataFrame, train_before: datetime, half_life: timedelta = DAY
) -> DataFrame:
    """Impute missing latencies for finished requests from their service and status.

    Requests at or after `train_before` are also scored, as a holdout set. The model fits mean log
    latency, which is robust to outliers. Row weights decay by half with each `half_life` of age,
    so the estimates adapt to level shifts in a service's latency.
    """
    finished_df = events.filter(F.col("event_type").isin(*FINISHED_TYPES))
    is_before_cutoff = F.col("event_ts") < timestamp_literal(train_before)
    age_in_half_lives = f"({to_micros(train_before)} - unix_micros(event_ts)) div {to_micros(half_life)}"
    model = NestedMeans.fit(
        finished_df.filter(is_before_cutoff).filter("latency_ms >= 0"),
        LATENCY_FEATURES,
        target=F.log1p("latency_ms"),
        weight=F.expr(f"pow(0.5, {age_in_half_lives})"),
    )
    scored_df = model.with_estimate(
        finished_df.filter(F.isnull("latency_ms") | ~is_before_cutoff), untrained=0.0
    )
    return scored_df.selectExpr(
        "event_id", "latency_ms", "expm1(estimate) AS estimated_ms"
    )


def _with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return df.selectExpr("*", *(f"{expr} AS {name}" for name, expr in features.items()))
