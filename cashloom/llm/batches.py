"""Apply vectorized functions to a DataFrame in size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cashloom.functions.expressions import named_columns

Columns = Mapping[str, ArrayLike | pa.Array]
BatchTransform = Callable[[pa.RecordBatch], Columns]

# A slice's intermediate arrays are tens of times its size and should fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Sending a batch to Python holds several copies off-heap, so batches should be no larger than slicing requires.
BATCH_BYTES = 8 * SLICE_BYTES
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_id_and_text(docs: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types the operators expect, plus any extra named expressions."""
    return docs.select(
        *named_columns(doc_id="bigint(doc_id)", text="string(text)", **extra_exprs)
    )


def iter_slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``max_bytes`` bytes in row order. An oversized row gets its own slice."""
    if batch.num_rows > 1 and batch.nbytes > max_bytes:
        yield from iter_slices(batch[: batch.num_rows // 2], max_bytes)
        yield from iter_slices(batch[batch.num_rows // 2 :], max_bytes)
    elif batch.num_rows:
        yield batch


def map_slices(
    df: DataFrame,
    transform: BatchTransform,
    schema_ddl: str,
    keep: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``transform`` to each slice of rows, producing the columns defined by ``schema_ddl``.

    If the transform returns one row per input row, use ``keep`` to prepend input columns to the output.
    """
    return map_slices_with_state(df, lambda: transform, schema_ddl, keep, slice_bytes)


def map_slices_with_state(
    df: DataFrame,
    transform_factory: Callable[[], BatchTransform],
    schema_ddl: str,
    keep: Sequence[str] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like ``map_slices``, but each task creates its transform with ``transform_factory`` and frees it on completion.

    Sets the session's Arrow batch size limit to ``BATCH_BYTES`` unless a limit is already configured.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, BATCH_BYTES)
    schema = StructType(
        [*(df.schema[name] for name in keep), *StructType.fromDDL(schema_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        transform = transform_factory()
        for batch in batches:
            for batch_slice in iter_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(
                    {
                        **{name: batch_slice[name] for name in keep},
                        **transform(batch_slice),
                    },
                    arrow_schema,
                )

    return df.mapInArrow(process_partition, schema)
