"""Ingest only the JSONL files that no previous full or incremental run has loaded."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import SparkSession

from pulselake.operators.lineage import Lineage
from pulselake.plans.landing import get_source_files, build_landing_rows, stage_landing
from pulselake.plans.upsert import stage_correction
from pulselake.schemas import SERVICES
from pulselake.sources.journal import Journal
from pulselake.sources.lines import scan_lines
from pulselake.sources.scratch import cached
from pulselake.sources.warehouse import Warehouse


def ingest_new_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    merge: bool = False,
    lineage: Lineage | None = None,
    services: Sequence[str] = SERVICES,
    numbered: bool = False,
    run_no: int | None = None,
) -> Warehouse:
    """Append the lines of new files to `events_valid` and `events_invalid`, exactly once.

    With `merge`, `events` and `metrics` are also updated, so all four tables match a full refresh.
    Files are recorded in `loaded_files` in the same journal change as their lines, by default under
    the next `run_no`. Files are tracked by name, so each must be fully written before it is renamed
    into place.
    """
    warehouse = Warehouse(spark, output_dir)
    lineage = lineage or Lineage()
    tables = [warehouse.events_valid, warehouse.events_invalid, warehouse.loaded_files]
    if merge:
        tables += [warehouse.events, warehouse.metrics, warehouse.metric_corrections]
    journal = Journal(warehouse, *tables)
    loaded_files = warehouse.loaded_files.read()
    lines = scan_lines(spark, input_dir, numbered=numbered, skip=loaded_files)
    if lines.isEmpty():
        return warehouse

    run_no = run_no or loaded_files.selectExpr("nvl(max(run_no), 0) + 1").first()[0]
    with journal.change(f"run-{run_no}-{uuid4().hex}") as change:
        with cached(
            build_landing_rows(lines, lineage, services, run_no)
        ) as validated_df:
            valid_df = stage_landing(change, warehouse, validated_df)
            change.append(warehouse.loaded_files, get_source_files(validated_df))
        if merge:
            stage_correction(change, warehouse, valid_df, f"run-{run_no}", lineage)
    return warehouse
