"""Writers for output tables. Existing tables are never overwritten: each run uses a new directory."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back, so downstream steps do not recompute it."""
    frame.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def run_concurrently[K, T](
    spark: SparkSession, actions: Mapping[K, Callable[[], T]]
) -> dict[K, T]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
        return {name: future.result() for name, future in futures.items()}


def write_tables(
    tables: Mapping[str, DataFrame], folder: str, suffix: str = ""
) -> dict[str, DataFrame]:
    """Write each table to ``folder/<name><suffix>`` and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    writes = {
        name: partial(write_table, frame, f"{folder}/{name}{suffix}")
        for name, frame in tables.items()
    }
    return run_concurrently(spark, writes)
