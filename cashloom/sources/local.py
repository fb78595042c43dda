"""Build small DataFrames from driver-side data, such as a dictionary of column names."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cashloom.functions.expressions import Scalar, literals


def local_table(
    spark: SparkSession, rows: Iterable[Sequence[Scalar]], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from ``rows`` and a schema of comma-separated ``name type`` pairs.

    Unlike ``createDataFrame`` on a list, this starts no Python workers and gives the optimiser a known size.
    """
    columns = [column.split() for column in schema_ddl.split(", ")]
    values = [f"({literals(row)})" for row in rows]
    df = spark.sql(
        f"VALUES {', '.join(values) or f'({literals([None] * len(columns))}) LIMIT 0'}"
    )
    return df.selectExpr(
        *(
            f"CAST(col{index} AS {dtype}) AS {name}"
            for index, (name, dtype) in enumerate(columns, 1)
        )
    )
