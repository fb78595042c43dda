"""Parquet tables that persist between job runs, with atomic multi-table commits.

Storage is append-only: every write creates a new directory. A versioned manifest under ``_commits``
lists each table's directories, so a run that stops before publishing its manifest has no visible effect.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cashloom.errors import ConcurrentCommitError, JobRejectedError
from cashloom.functions.expressions import quoted
from cashloom.operators.joins import semi_join
from cashloom.operators.merging import merge_latest_by_key
from cashloom.sources.files import Folder
from cashloom.sources.outputs import run_concurrently, write_table

# Tiered compaction: once this many parts accumulate in a tier, they are merged into one part in the next.
# This keeps the directory count low as a table grows, while rarely rewriting old rows.
MERGE_EVERY = 8


class TableStore:
    """The latest committed snapshot of the tables under ``root``, plus this instance's pending changes.

    ``notes`` holds job metadata (processed batches, last run time). It is committed in the same
    manifest as the data, which makes restarts safe.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)
        self._commits = Folder(spark, f"{root}/_commits")
        self.version = self._last_version()
        manifest = (
            json.loads(self._commits.read_text(_manifest_filename(self.version)))
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table."""
        if name not in self:
            raise JobRejectedError(f"{self.root} holds no table {name} yet")
        return self._read_parts(name, self._tables[name]["paths"])

    def read_matching(
        self, name: str, keys_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        """Return the current rows of an upserted table that match ``keys_df`` on a subset of its key columns.

        Each part is filtered before the merge, so only matching rows are shuffled.
        """
        return self._read_parts(
            name, self._tables[name]["paths"], lambda part: semi_join(part, keys_df, on)
        )

    def link(self, name: str, path: str, schema: StructType) -> None:
        """Register existing Parquet files as a table without copying them."""
        self._start(name, Folder(self.spark, path).location(), schema)

    def replace(
        self,
        name: str,
        rows: DataFrame,
        *,
        hidden: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return the written rows. ``hidden`` columns are returned but not in its schema."""
        path, written_df = self._write(name, rows, partition_by)
        self._start(name, path, rows.drop(*hidden).schema)
        return written_df

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows to a table and return the written rows."""
        return self._add(name, rows, keys=[])

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append rows to several tables concurrently."""
        return run_concurrently(
            self.spark,
            {name: partial(self.append, name, rows) for name, rows in tables.items()},
        )

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``rows``, replacing all existing rows with the same keys. Only ``rows`` is written and returned."""
        return self._add(name, rows, list(keys))

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes together with the ``notes`` metadata."""
        manifest = {"tables": self._tables, "notes": self.notes | notes}
        if not self._commits.publish_text(
            _manifest_filename(self.version + 1), json.dumps(manifest, indent=1)
        ):
            raise ConcurrentCommitError(
                f"another run has changed {self.root}; start this one again"
            )
        self.version += 1
        self.notes = manifest["notes"]

    def _start(self, name: str, path: str, schema: StructType) -> None:
        self._tables[name] = {
            "schema": schema.jsonValue(),
            "paths": [path],
            "keys": [],
            "additions": 0,
        }

    def _add(self, name: str, rows: DataFrame, keys: list[str]) -> DataFrame:
        path, written_df = self._write(name, rows)
        table = self._tables.setdefault(name, {"paths": [], "additions": 0})
        table.update(
            schema=written_df.schema.jsonValue(),
            keys=keys,
            additions=table["additions"] + 1,
        )
        table["paths"].append(path)

        tier_writes = table["additions"]
        while tier_writes % MERGE_EVERY == 0:
            compacted, _ = self._write(
                name,
                self._read_parts(name, table["paths"][-MERGE_EVERY:]).hint("rebalance"),
            )
            table["paths"][-MERGE_EVERY:] = [compacted]
            tier_writes //= MERGE_EVERY
        return written_df

    def _read_parts(
        self,
        name: str,
        paths: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda part: part,
    ) -> DataFrame:
        table = self._tables[name]
        schema = StructType.fromJson(table["schema"])
        reader = self.spark.read.schema(schema)
        locations = [self._folder.location(path) for path in paths]
        if table["keys"]:
            return merge_latest_by_key(
                [prefilter(reader.parquet(location)) for location in locations],
                table["keys"],
            )
        return reader.parquet(*locations).selectExpr(*map(quoted, schema.names))

    def _write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> tuple[str, DataFrame]:
        """Write a new part and return its path and rows. The path is relative so the store can be relocated."""
        path = f"{name}/{self.version + 1:08d}-{uuid4().hex}"
        return path, write_table(rows, self._folder.location(path), partition_by)

    def _last_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._commits.holds(_manifest_filename(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version


def _manifest_filename(version: int) -> str:
    return f"{version:08d}.json"
