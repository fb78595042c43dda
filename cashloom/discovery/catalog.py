"""Inspect the source database catalog for columns, audited tables and foreign key dependency order."""

from pyspark.sql import DataFrame

from cashloom.discovery.changes import AUDIT_COLUMNS, SYSTEM_PREFIX
from cashloom.functions.expressions import derive_columns, literals, named_columns
from cashloom.functions.text import has_code, standard
from cashloom.operators.graphs import longest_paths
from cashloom.operators.joins import lookup_join

_COLUMN_KEY = ["object_id", "column_id"]
_TARGET_KEY = ["ref_object_id", "ref_column_id"]


def _select_entries(
    catalog_df: DataFrame, kind: str, *columns: str, **aliases: str
) -> DataFrame:
    return catalog_df.filter(has_code("entry_kind", kind)).select(
        *columns, *named_columns(**aliases)
    )


def _select_base_tables(catalog_df: DataFrame) -> DataFrame:
    tables_df = catalog_df.filter(
        f"{has_code('object_type', 'U')} AND object_id IS NOT NULL"
    )
    return _select_entries(
        tables_df,
        "OBJECT",
        "object_id",
        schema_name=standard("schema_name"),
        table_name=standard("name"),
    )


def column_inventory(catalog_df: DataFrame) -> DataFrame:
    """List all table and view columns, repeated for each foreign key on the column, with catalog text as stored."""
    tables_and_views_df = catalog_df.filter(f"{standard('object_type')} IN ('U', 'V')")
    objects_df = _select_entries(
        tables_and_views_df,
        "OBJECT",
        "object_id",
        "schema_name",
        object_name="name",
        object_type="type_desc",
    )
    ref_tables_df = _select_entries(
        catalog_df,
        "OBJECT",
        ref_object_id="object_id",
        fk_schema="schema_name",
        fk_table="name",
    )
    ref_columns_df = _select_entries(
        catalog_df,
        "COLUMN",
        ref_object_id="object_id",
        ref_column_id="column_id",
        fk_column="name",
    )
    foreign_keys_df = _select_entries(
        catalog_df, "FOREIGN_KEY", *_COLUMN_KEY, *_TARGET_KEY, in_foreign_key="true"
    )
    primary_keys_df = _select_entries(
        catalog_df.filter("is_primary_key"),
        "INDEX_COLUMN",
        *_COLUMN_KEY,
        in_primary_key="true",
    )
    columns_df = (
        _select_entries(
            catalog_df,
            "COLUMN",
            *_COLUMN_KEY,
            "type_id",
            column_name="name",
            bytes="max_length",
        )
        .join(objects_df, "object_id")
        .join(
            _select_entries(catalog_df, "TYPE", "type_id", data_type="name"), "type_id"
        )
        .join(
            _select_entries(
                catalog_df, "DEFAULT", *_COLUMN_KEY, default_value="definition"
            ),
            _COLUMN_KEY,
            "left",
        )
        .join(
            _select_entries(catalog_df, "COMPUTED", *_COLUMN_KEY, formula="definition"),
            _COLUMN_KEY,
            "left",
        )
        .join(primary_keys_df, _COLUMN_KEY, "left")
        .join(foreign_keys_df, _COLUMN_KEY, "left")
        .join(ref_tables_df, "ref_object_id", "left")
        .join(ref_columns_df, _TARGET_KEY, "left")
    )
    length_expr = f"""CASE WHEN bytes = -1 THEN 'MAX'
                      WHEN {standard("data_type")} IN ('nchar', 'nvarchar') THEN string(bytes DIV 2)
                      ELSE string(bytes) END"""
    return columns_df.select(
        *("schema_name", "object_name", "object_type", "column_name"),
        *named_columns(
            column_position="column_id",
            data_type="data_type",
            max_length=length_expr,
            definition="coalesce(default_value, formula)",
            is_primary_key="in_primary_key IS NOT NULL",
            is_foreign_key="in_foreign_key IS NOT NULL",
        ),
        *("fk_schema", "fk_table", "fk_column"),
    )


def find_audited_tables(catalog_df: DataFrame) -> DataFrame:
    """Return one row per base table and audit column, excluding system tables."""
    columns_df = _select_entries(
        catalog_df, "COLUMN", "object_id", audit_column=f"upper({standard('name')})"
    )
    audit_columns_df = columns_df.filter(
        f"audit_column IN ({literals(map(str.upper, AUDIT_COLUMNS))})"
    )
    tables_df = _select_base_tables(catalog_df).filter(
        f"NOT startswith(lower(table_name), '{SYSTEM_PREFIX}')"
    )
    return tables_df.join(audit_columns_df, "object_id").drop("object_id").distinct()


def compute_write_levels(catalog_df: DataFrame) -> DataFrame:
    """Compute each base table's ``write_level`` (null if it depends on a foreign key cycle) and ``ancestor_count``."""
    qualified_name = named_columns(
        table_name="min(concat(schema_name, '.', table_name))"
    )
    tables_df = (
        _select_base_tables(catalog_df).groupBy("object_id").agg(*qualified_name)
    )
    edges_df = _select_entries(
        catalog_df, "FOREIGN_KEY", source="object_id", target="ref_object_id"
    ).filter("source <> target")
    for endpoint in ("source", "target"):
        edges_df = edges_df.join(
            _select_base_tables(catalog_df).select(
                *named_columns(**{endpoint: "object_id"})
            ),
            endpoint,
            "left_semi",
        )
    ancestors_df = (
        longest_paths(edges_df)
        .groupBy(*named_columns(object_id="source"))
        .agg(
            *named_columns(
                steps="max(steps)", ancestor_count="count_if(source <> target)"
            )
        )
    )
    levels_df = lookup_join(
        tables_df, ancestors_df, ["object_id"], counts=["steps", "ancestor_count"]
    )
    levels_df = derive_columns(
        levels_df, write_level="if(steps < double('inf'), try_cast(steps AS int), NULL)"
    )
    return levels_df.select("object_id", "table_name", "write_level", "ancestor_count")
