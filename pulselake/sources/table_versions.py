"""Numbered versions of the events table, and the commit log that tracks the current version.

Each attempt to build a version writes to its own staging directory, which is then immutable.
Publishing atomically renames a small commit file into `_versions`. Readers therefore see either
the complete old table or the complete new one, and an aborted or failed write is never referenced.
"""

from uuid import uuid4

from pulselake.schemas import EVENTS
from pulselake.sources.files import Files
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import BY_EVENT_TIME, Warehouse

LATEST_VIEW = "events_latest"

_SCHEMA = EVENTS | {"source_table": "string", "event_date": "date"}


def version_name(version: int) -> str:
    return f"events_v{version}"


def create_staging_table(warehouse: Warehouse, version: int) -> Table:
    """Return a staging table at a unique path for building the given version."""
    return _get_version_table(warehouse, f"{version_name(version)}/{uuid4().hex}")


def publish_version(warehouse: Warehouse, staging_table: Table) -> None:
    """Commit a staging table as the contents of its version and mark that version as latest."""
    fs = Files(warehouse.spark, warehouse.root)
    log_dir = f"{warehouse.root}/_versions"
    temp_path = f"{log_dir}/draft-{uuid4().hex}"
    fs.write_text(temp_path, staging_table.path.removeprefix(f"{warehouse.root}/"))
    fs.move(
        temp_path,
        f"{log_dir}/{fs.count_matching(f'{log_dir}/*.published'):010d}.published",
    )


def get_published_versions(warehouse: Warehouse) -> dict[str, Table]:
    """Return published versions by name, with `events_latest` aliasing the last one published."""
    fs = Files(warehouse.spark, warehouse.root)
    tables = {}
    for commit_file in sorted(fs.matching(f"{warehouse.root}/_versions/*.published")):
        rel_path = fs.read_text(commit_file)
        tables[rel_path.split("/")[0]] = tables[LATEST_VIEW] = _get_version_table(
            warehouse, rel_path
        )
    return tables


def _get_version_table(warehouse: Warehouse, rel_path: str) -> Table:
    return Table(
        warehouse.spark, f"{warehouse.root}/{rel_path}", _SCHEMA, **BY_EVENT_TIME
    )
