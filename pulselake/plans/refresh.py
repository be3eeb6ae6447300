"""Full refresh: rebuild the four core tables from the raw feed.

    lines -> validate -+-> events_invalid
                       +-> events_valid -> deduplicate -> events -> aggregate by minute -> metrics

Each table is computed from the persisted upstream table, so losing an executor recomputes at most
one step. The four writes are not atomic; rerun the refresh if it is interrupted. Source files are
recorded in `loaded_files`, which `incremental` uses to resume.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pulselake.operators.dedup import deduplicate_events, with_default_merge_metadata
from pulselake.operators.lineage import Lineage
from pulselake.operators.validation import get_rejected_lines, get_valid_events
from pulselake.plans.landing import get_source_files, build_landing_rows
from pulselake.plans.metric_tables import store_metrics
from pulselake.schemas import SERVICES
from pulselake.sources.journal import recover_pending_changes
from pulselake.sources.lines import has_input_files, scan_lines
from pulselake.sources.scratch import cached
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def log_written(table: Table) -> None:
    """Log the path of a written table. This is the default progress callback."""
    logger.info("wrote %s", table.path)


def full_refresh(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    *,
    lineage: Lineage | None = None,
    services: Sequence[str] = SERVICES,
    numbered: bool = False,
    on_written: Callable[[Table], None] = log_written,
) -> Warehouse:
    """Rebuild the tables from JSONL files. Fail before modifying the output if there are none.

    If `numbered` is set, `line_id` holds each line's index within its source file.
    """
    if not has_input_files(spark, input_path):
        raise FileNotFoundError(f"no input files at {input_path}")
    lines = scan_lines(spark, input_path, numbered=numbered)
    warehouse = Warehouse(spark, output_dir)
    refresh_tables(
        warehouse, lines, lineage=lineage, services=services, on_written=on_written
    )
    return warehouse


def refresh_tables(
    warehouse: Warehouse,
    lines: DataFrame,
    *,
    lineage: Lineage | None = None,
    services: Sequence[str] = SERVICES,
    on_written: Callable[[Table], None] = log_written,
) -> None:
    """Rebuild the tables from a DataFrame of raw lines, calling `on_written` after each one."""
    lineage = lineage or Lineage()
    recover_pending_changes(warehouse, *warehouse.core_tables, warehouse.loaded_files)
    with cached(build_landing_rows(lines, lineage, services)) as validated:
        warehouse.events_valid.overwrite(get_valid_events(validated))
        on_written(warehouse.events_valid)
        warehouse.events_invalid.overwrite(get_rejected_lines(validated))
        warehouse.loaded_files.overwrite(get_source_files(validated))
        on_written(warehouse.events_invalid)
    rebuild_events_and_metrics(
        warehouse, warehouse.events_valid.read(), lineage, on_written
    )


def rebuild_events_and_metrics(
    warehouse: Warehouse,
    valid_events: DataFrame,
    lineage: Lineage,
    on_written: Callable[[Table], None] = log_written,
) -> None:
    """Rebuild `events` and `metrics` from valid events that may contain duplicates."""
    recover_pending_changes(warehouse, warehouse.events)
    warehouse.events.overwrite(
        with_default_merge_metadata(deduplicate_events(valid_events))
    )
    on_written(warehouse.events)
    store_metrics(warehouse, warehouse.events.read(), lineage)
    on_written(warehouse.metrics)
