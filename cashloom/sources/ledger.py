"""Access receivables ledger tables in Parquet files, the Spark catalog or a JDBC database."""

from collections.abc import Callable, Mapping
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from cashloom.session import apply_defaults
from cashloom.sources.exports import conform_table
from cashloom.sources.files import Folder
from cashloom.sources.outputs import run_concurrently
from cashloom.sources.schemas import SCHEMAS


def table_path(data_dir: str, table: str) -> str:
    """Return a table's Parquet path under ``data_dir``. The path may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


class Ledger:
    """Provides tables by name: ``ledger["check_line"]`` for queries, ``ledger.stored("check_line")`` for copying.

    Both raise an error if required columns are missing. ``paths`` maps Parquet-backed tables to their
    locations, so a working copy can reference them instead of copying them. ``has`` checks whether
    an optional table exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        read_table: Callable[[str], DataFrame],
        paths: Mapping[str, str] | None = None,
        has: Callable[[str], bool] = lambda table: False,
    ):
        self.spark = apply_defaults(spark)
        self.paths = dict(paths or {})
        self.has = has
        self._read = cache(read_table)
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        """Return only the declared columns, so extra source columns cannot collide with those a job derives."""
        if table not in self._tables:
            self._tables[table] = conform_table(self._read(table), table)
        return self._tables[table]

    def stored(self, table: str) -> DataFrame:
        """Return the declared columns followed by all extra source columns."""
        return conform_table(self._read(table), table, full_width=True)

    def require(self, *tables: str) -> None:
        """Validate the tables concurrently, so a job fails on missing columns before it writes any output."""
        run_concurrently(
            self.spark, {table: partial(self.__getitem__, table) for table in tables}
        )

    def plain_path(self, table: str) -> str | None:
        """Return the table's Parquet path if its files match ``stored(table)`` without conversion, otherwise None."""
        schema_matches = table in self.paths and set(self._read(table).dtypes) == set(
            self.stored(table).dtypes
        )
        return self.paths[table] if schema_matches else None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> Self:
        """Create a ledger from tables stored as ``data_dir/<table>.parquet``.

        Schemas are inferred from the files, because an explicit schema would silently read missing columns as null.
        """
        paths = {table: table_path(data_dir, table) for table in SCHEMAS}
        return cls(
            spark,
            lambda table: spark.read.parquet(paths[table]),
            paths,
            lambda table: Folder(spark, paths[table]).holds("."),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Self:
        """Create a ledger from the tables or views of a database in the Spark catalog."""
        return cls(
            spark,
            lambda table: spark.table(f"{database}.{table}"),
            has=lambda table: spark.catalog.tableExists(f"{database}.{table}"),
        )

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        options: Mapping[str, str],
        table_options: Mapping[str, Mapping[str, str]] | None = None,
        schema: str = "dbo",
    ) -> Self:
        """Create a ledger that reads from the source database over JDBC.

        ``options`` are passed to Spark's JDBC reader (``url``, ``user``, ...). Set a ``partitionColumn``
        and its bounds in ``table_options`` for each large table, or it will be read by a single task.
        """

        def read_table(table: str) -> DataFrame:
            overrides = (table_options or {}).get(table, {})
            return spark.read.load(
                format="jdbc",
                **{**options, "dbtable": f"{schema}.{table.upper()}", **overrides},
            )

        return cls(spark, read_table)

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy of this ledger with the given tables replaced."""
        paths = {
            table: path for table, path in self.paths.items() if table not in tables
        }
        return type(self)(
            self.spark,
            lambda table: tables[table] if table in tables else self._read(table),
            paths,
            lambda table: table in tables or self.has(table),
        )
