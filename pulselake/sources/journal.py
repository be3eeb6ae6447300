"""Exactly-once writes to plain Parquet tables across job failures and retries.

A change is committed in three steps:

1. Write its rows to a staging directory in their final layout. A failure here changes no table.
2. Write a manifest of the file moves to `_journal/pending`. This is the commit point.
3. Publish the files and mark the change as applied. Publishing only renames files, so each row is
   written once, and the next job that uses one of the tables can replay it after a failure.

Replaced files are retained in `_journal/retired` until their owner expires them. Each table
supports one writer at a time. Readers may see a partial change while it is being published.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame

from pulselake.sources.files import Files
from pulselake.sources.key_sets import KeySet
from pulselake.sources.tables import Table
from pulselake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class _StagedWrite:
    """Staged files to publish to a table, and the files or partition directories they replace."""

    table: str
    staged: str
    replaced: list[str]


class Change:
    """Collects the writes of one change. Each write returns its staged data for later writes."""

    def __init__(self, staging_dir: str) -> None:
        self._folder = staging_dir
        self.steps: list[_StagedWrite] = []

    def key_set(self, df: DataFrame) -> KeySet:
        """Create a temporary `KeySet` scoped to this change."""
        return KeySet(df, f"{self._folder}/keys-{uuid4().hex}")

    def work_table(self, template: Table) -> Table:
        """Return a new temporary table that is scoped to this change and never published."""
        return replace(template, path=f"{self._folder}/work-{uuid4().hex}")

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to a table, leaving its existing files untouched."""
        return self.replace_files(table, df, []).read()

    def replace_dates(
        self,
        table: Table,
        df: DataFrame,
        dates: Collection[date],
        file_count: int | None = None,
    ) -> DataFrame:
        """Overwrite the `dates` partitions with `df`, which may be derived from the same table."""
        partition_dirs = [
            table.folder_name(day) for day in table.dates() if day in dates
        ]
        return self.replace_files(table, df, partition_dirs, file_count).read()

    def replace_files(
        self,
        table: Table,
        df: DataFrame,
        file_names: Collection[str],
        file_count: int | None = None,
    ) -> Table:
        """Replace the named files in a table with `df` and return the staging table."""
        staging_table = self.stage(table, file_names)
        staging_table.overwrite(df, file_count)
        return staging_table

    def stage(self, table: Table, file_names: Collection[str]) -> Table:
        """Return a staging table for the caller to populate.

        When the change is published, its files replace `file_names` in `table`.
        """
        staging_table = replace(table, path=f"{self._folder}/{table.name}")
        self.steps.append(
            _StagedWrite(table.name, staging_table.path, sorted(file_names))
        )
        return staging_table


class Journal:
    """Write-ahead log for a set of warehouse tables. Opening it replays their pending changes.

    Commit markers are stored in the first table's directory and are lost if that table is rebuilt.
    """

    def __init__(self, warehouse: Warehouse, *tables: Table) -> None:
        self._warehouse = warehouse
        self._files = Files(warehouse.spark, warehouse.root)
        self._folder = f"{warehouse.root}/_journal"
        self._first_table = tables[0]
        for table in tables:
            table.create()
        table_names = {table.name for table in tables}
        for manifest_path in self._files.matching(f"{self._folder}/pending/*"):
            if not table_names.isdisjoint(manifest_path.rsplit("/", 1)[-1].split("+")):
                self._publish(manifest_path)
        self._note = f"{self._folder}/pending/{'+'.join(sorted(table_names))}"

    def is_applied(self, change_id: str) -> bool:
        return self._files.exists(self._mark(change_id))

    @contextmanager
    def change(self, change_id: str, *extra_ids: str) -> Iterator[Change]:
        """Stage writes within a `with` block and publish them all if it exits without an error."""
        with self._files.work_folder(f"{self._folder}/staged") as staging_dir:
            change = Change(staging_dir)
            yield change
            manifest = {
                "marks": [
                    self._mark(marker_id) for marker_id in (change_id, *extra_ids)
                ],
                "steps": [asdict(step) for step in change.steps],
            }
            self._files.write_text(f"{staging_dir}/note", json.dumps(manifest))
            self._files.move(f"{staging_dir}/note", self._note)
            self._publish(self._note)

    def _mark(self, change_id: str) -> str:
        return f"{self._first_table.path}/_applied/{quote(change_id, safe='')}.done"

    def _publish(self, manifest_path: str) -> None:
        manifest = json.loads(self._files.read_text(manifest_path))
        for step in (_StagedWrite(**fields) for fields in manifest["steps"]):
            table = self._warehouse.table(step.table)
            self._retire(step, table)
            self._move_data(step.staged, table.path)
        primary_marker, *extra_markers = manifest["marks"]
        for marker in extra_markers:
            self._files.write_text(marker, "")
        self._files.move(manifest_path, primary_marker)

    def _retire(self, step: _StagedWrite, table: Table) -> None:
        staging_id = step.staged.split("/")[-2]
        for name in step.replaced:
            retired_path = f"{self._folder}/retired/{staging_id}/{table.name}/{name}"
            # On replay, if the old directory is already retired, its original path holds new data.
            if not self._files.exists(retired_path) and self._files.exists(
                f"{table.path}/{name}"
            ):
                self._files.move(f"{table.path}/{name}", retired_path)

    def _move_data(self, source: str, target: str) -> None:
        """Move data files into a table. New partitions are moved as whole directories."""
        for path in self._files.matching(f"{source}/[!_.]*"):
            destination = f"{target}/{path.rsplit('/', 1)[-1]}"
            if self._files.exists(destination):
                self._move_data(path, destination)
            else:
                self._files.move(path, destination)


def recover_pending_changes(warehouse: Warehouse, *tables: Table) -> None:
    """Publish any pending changes to `tables`.

    Call this before rebuilding tables, so that a stale change is not replayed over them later.
    """
    Journal(warehouse, *tables)


def append_once(
    warehouse: Warehouse, table: Table, df: DataFrame, change_id: str
) -> bool:
    """Idempotently append `df` as one change. Return False if `change_id` was already applied."""
    journal = Journal(warehouse, table)
    if journal.is_applied(change_id):
        return False
    with journal.change(change_id) as change:
        change.append(table, df)
    return True
