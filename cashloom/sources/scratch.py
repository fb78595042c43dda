"""Persist intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from cashloom.errors import JobRejectedError
from cashloom.functions.expressions import named_columns
from cashloom.sources.files import Folder
from cashloom.sources.outputs import run_concurrently, write_table


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise JobRejectedError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="cashloom-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path for one job run."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so it can be reused without recomputation."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    """Checkpoint independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    checkpoint_folder(spark)
    return list(
        run_concurrently(
            spark, {index: frame.checkpoint for index, frame in enumerate(frames)}
        ).values()
    )


def _write_checkpoint(frame: DataFrame) -> tuple[DataFrame, Folder]:
    """Write a DataFrame to a new scratch directory that is deleted on application exit."""
    folder = Folder(frame.sparkSession, scratch_folder(frame.sparkSession, "step"))
    written_df = write_table(frame, folder.location())
    folder.remove_at_exit()
    return written_df, folder


def save(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet to give the optimizer accurate size statistics.

    A checkpoint only inherits a size estimate, which joins inflate. With the actual size, Spark broadcasts
    a small key set instead of shuffling the ledger, and still uses a shuffle join for a large one.
    """
    return _write_checkpoint(frame)[0]


def save_all(*frames: DataFrame) -> list[DataFrame]:
    """Save independent DataFrames concurrently."""
    spark = frames[0].sparkSession
    checkpoint_folder(spark)
    return list(
        run_concurrently(
            spark, {index: partial(save, frame) for index, frame in enumerate(frames)}
        ).values()
    )


class IterationCheckpointer:
    """Checkpoints the state of each loop iteration, deleting the previous checkpoint after each write."""

    def __init__(self):
        self._previous: Folder | None = None

    def advance(self, state: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
        """``save`` the next state and collect aggregate metrics in the same pass."""
        observation = Observation()
        written_df, folder = _write_checkpoint(
            state.observe(observation, *named_columns(**metrics))
        )
        if self._previous:
            self._previous.remove()
        self._previous = folder
        return written_df, observation.get


def save_with_metrics(frame: DataFrame, **metrics: str) -> tuple[DataFrame, dict]:
    """``save`` a DataFrame and collect aggregate metrics in the same pass."""
    return IterationCheckpointer().advance(frame, **metrics)
