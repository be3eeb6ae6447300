"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from pulselake.operators import lookups
from pulselake.operators.percentiles import exact_percentiles
from pulselake.plans import metric_tables
from pulselake.plans.refresh import rebuild_events_and_metrics
from pulselake.queries.catalog import get_saved_queries
from pulselake.session import temporary_settings
from pulselake.sources.datasets import read_dataset
from pulselake.sources.scratch import lookup_table
from tests.builders import RUN_LINEAGE, utc_time, event, make_df


@pytest.fixture
def explain(spark, capsys):
    """Yield a plan capture function, with AQE and auto-broadcast off to get final plans as for large inputs."""

    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with temporary_settings(spark, settings):
        yield capture_plan


@pytest.fixture
def plan_of(spark, sample_dir, explain):
    return lambda name, *mode: explain(
        get_saved_queries()[name](spark, sample_dir), *mode
    )


@pytest.mark.parametrize(
    "name",
    [
        "validate_events",
        "quality_report",
        "rejection_reasons",
        "rejection_spikes",
        "schema_drift",
    ],
)
def test_lines_are_read_and_parsed_once_in_the_jvm(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count(" AS framed") == 1
    assert not re.search("Python|Arrow|Filter .*parseJson", plan)


def test_validation_codegen_stays_below_jit_method_size_limit(plan_of):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of("validate_events", "codegen")
    )
    assert 0 < max(map(int, method_sizes)) < 8000


@pytest.mark.parametrize("name", ["deduplicate_events", "slowest_events"])
def test_window_group_limit_is_applied_before_single_shuffle(plan_of, name):
    after_shuffle, before_shuffle = plan_of(name).split("Exchange")
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "name",
    [
        "batch_aggregate_metrics",
        "dashboard_series",
        "error_correlation",
        "freshness",
        "listing_sizes",
    ],
)
def test_range_grid_and_pairwise_queries_avoid_cross_joins(plan_of, name):
    assert not re.search("NestedLoop|Cartesian|Broadcast", plan_of(name))


def test_lookup_table_is_broadcast_only_within_size_limit(spark, explain):
    keys = spark.range(100)
    assert "Broadcast" in explain(keys.join(lookup_table(keys, "test"), "id"))
    assert "Broadcast" not in explain(
        keys.join(lookup_table(keys, "test", max_bytes=100), "id")
    )


def test_branches_reuse_scan_and_exchange(spark, sample_dir, explain, plan_of):
    events = read_dataset(spark, sample_dir, "stored_events")
    percentiles_plan = explain(
        exact_percentiles(events, ["service"], "latency_ms", {"median": 0.5})
    )
    for plan in (percentiles_plan, plan_of("failure_recovery")):
        assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


@pytest.mark.parametrize(
    ("name", "table", "shuffles"),
    [
        ("duplicate_report", "event_history", 2),
        ("minute_metrics", "event_history", 2),
        ("batch_aggregate_metrics", "stored_events", 9),
        ("listing_sizes", "stored_events", 9),
    ],
)
def test_large_table_is_scanned_once(plan_of, name, table, shuffles):
    plan = plan_of(name)
    (scan,) = re.findall(f"FileScan .*/{table}.*", plan)
    assert len(re.findall(r"- Exchange", plan)) <= shuffles
    assert "processed_" not in scan and ("user_id" in scan) == (
        name == "duplicate_report"
    )


def test_anomaly_scoring_windows_are_partitioned_by_service(plan_of):
    partition_keys = re.findall(
        r"windowspecdefinition\((\w+)", plan_of("detect_anomalous_minutes")
    )
    assert set(partition_keys) == {"service"}


def test_lookups_prune_partitions_row_groups_and_columns(spark, warehouse, explain):
    rebuild_events_and_metrics(warehouse, make_df(spark, [event("a")]), RUN_LINEAGE)
    events = warehouse.events.read()
    metrics = warehouse.metrics.read()
    aggregate_plan = explain(
        lookups.aggregate_metrics(events, "auth", utc_time("10:00"), utc_time("11:00"))
    )
    listing_plan = explain(
        lookups.list_metrics(metrics, "auth", utc_time("10:00"), utc_time("11:00"))
    )
    for plan in (aggregate_plan, listing_plan):
        assert re.search(
            r"PartitionFilters: \[[^]]*>= 2025-01-15[^]]*<= 2025-01-15", plan
        )
        assert "EqualTo(service,auth)" in plan
    assert (
        "GreaterThanOrEqual(event_ts" in aggregate_plan
        and "user_id" not in aggregate_plan
    )
    id_lookup_plan = explain(lookups.get_event(events, "a"))
    assert (
        "EqualTo(event_id,a)" in id_lookup_plan and "CollectLimit 1" in id_lookup_plan
    )
    warehouse.keyed_metrics.create()
    prefix_scan_plan = explain(metric_tables.read_keyed_metrics(warehouse, "auth"))
    assert "StringStartsWith(row_key,auth#)" in prefix_scan_plan
