"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    id doc doc_key doc_content row_key scan findings masked start end content host kept score margin payload
    revisit fingerprint size space vector anchor chains repeats ids n_tokens epoch root budget is_toxic odd.name
""".split()


def make_df(
    spark: SparkSession, schema_ddl: str, records: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame, padding short records with nulls and adding missing ``CONFLICTING_COLUMNS`` as "decoy"."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], to_arrow_schema(schema)
    )
    decoy_columns = (
        lit("decoy").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in schema.names
    )
    return (
        spark.createDataFrame(table, schema)
        .repartition(partitions)
        .select("*", *decoy_columns)
    )


def documents(
    spark: SparkSession, records: Iterable[tuple] = (), partitions: int = 3
) -> DataFrame:
    return make_df(
        spark,
        "doc_id bigint, text string, source string, lang string, n_chars bigint",
        records,
        partitions,
    )


def random_words(
    seed: object, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def random_text(seed: object, count: int = 60) -> str:
    return " ".join(random_words(seed, count))


def reference_connected_components(
    adjacency: Mapping[int, Iterable[int]],
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    component_ids = {}
    for start in sorted(adjacency):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack.extend(adjacency[node])
    return component_ids
