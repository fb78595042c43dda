"""Generate deliberately corrupted and skewed copies of a dataset for testing.

The copies add synthetic edge cases that are rare or absent in the sample data: unusual whitespace
padding, blank and null keys, non-finite factors, cyclic references, timestamps in a DST gap,
malformed cell arrays, and hot keys that account for a third of a table's rows.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cashloom.sources.schemas import SCHEMAS
from tests.builders import add_file

_UNIQUE_IDS = {"file_id", "input_row", "plan_row_id", "entry_id"}
_NEVER_NULL = {
    "upload_files": {"arrived_at", "content", "file_name"},
    "payments": {"upload_file", "uploaded_at"},
    "plan_rows": {"cells", "output_row_number", "plan_file", "sheet"},
}
_HOT_KEYS = {
    "payments": ("input_hdr_group_id", "pay_user_doc acctno"),
    "check_line": (
        "doc_no doc_category",
        "pay_doc_no pay_user_doc pay_doc_category acctno",
    ),
    "check_hdr": ("doc_no doc_category",),
    "account_ar_ap": ("user_doc acctno",),
    "inv_hdr": ("doc_no",),
    "plan_rows": ("doc_no",),
}
_PADDING = (
    " ",
    "\t",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{NO-BREAK SPACE} ",
    "\r\n",
    "\N{LINE SEPARATOR}",
)
_EDGE_CASE_STRINGS = (
    "",
    "  ",
    "NULL",
    "0",
    "12.0",
    "rmb",
    'a,"b"\\',
    "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
)
_EDGE_CASE_TIMESTAMPS = (
    datetime(2026, 3, 8, 2, 30, 0, 250),
    datetime(1969, 12, 31, 23, 59),
    datetime(2026, 7, 22, 13, 30),
)
_EDGE_CASE_CELLS = (
    "",
    " ",
    "1e3",
    "12.",
    "-0.5",
    "7.0",
    "2026-02-30",
    "2026-03-08 02:30:00",
    "2026-01-01 24:00:00",
)


def write_messy_copy(
    source_dir: str, target_dir: Path, seed: int = 7, corruption_rate: float = 0.012
) -> None:
    """Copy each table into two files, corrupting roughly a ``corruption_rate`` fraction of its values."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        records = source_table.to_pylist()
        first_column = source_table.column_names[0]
        non_nullable_columns = _NEVER_NULL.get(table_name, {first_column})
        for record in records:
            for column in source_table.column_names:
                if column not in _UNIQUE_IDS and rng.random() < corruption_rate * (
                    20 if column in ("cells", "content") else 1
                ):
                    value = _corrupt_value(
                        rng, column, record[column], rng.choice(records)[column]
                    )
                    record[column] = (
                        record[column]
                        if value is None and column in non_nullable_columns
                        else value
                    )
        for column in {"crdt_doc_no", "parent_doc_no"} & set(source_table.column_names):
            linked_records = rng.sample(records, 60)
            for record in linked_records:
                record[column] = rng.choice(linked_records)["doc_no"]
        if first_column not in _UNIQUE_IDS:
            records += rng.sample(records, len(records) // 50)
        rng.shuffle(records)
        for file_records in (records[::2], records[1::2]):
            add_file(
                target_dir,
                table_name,
                pa.Table.from_pylist(file_records, source_table.schema),
            )


def write_skewed_copy(source_dir: str, target_dir: Path, seed: int = 7) -> None:
    """Copy each table into four files, setting each of its ``_HOT_KEYS`` to a single value in a third of the rows."""
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        records = source_table.to_pylist()
        hot_key_values = dict(records[len(records) // 2])
        for key in _HOT_KEYS.get(table_name, ()):
            for record in rng.sample(records, len(records) // 3):
                record.update(
                    {column: hot_key_values[column] for column in key.split()}
                )
        for file_index in range(4):
            add_file(
                target_dir,
                table_name,
                pa.Table.from_pylist(records[file_index::4], source_table.schema),
            )


def _corrupt_value(rng: random.Random, column: str, value, sampled_value):
    if column == "content":
        cells = value.split("\t")
        cells[rng.randrange(len(cells))] = rng.choice(_EDGE_CASE_CELLS)
        return rng.choice(
            [
                "\t".join(cells),
                value + "\n\n",
                value.rstrip("\n"),
                value.lower(),
                sampled_value,
            ]
        )
    if isinstance(value, list):
        return _corrupt_list(rng, value)
    candidates = [None, sampled_value]
    match value:
        case str():
            pad = rng.choice(_PADDING)
            candidates += [
                pad + value,
                value + pad,
                value.lower(),
                rng.choice(_EDGE_CASE_STRINGS),
            ]
        case float():
            candidates += [0.0, -value, float("nan"), float("inf")]
        case Decimal():
            candidates += [
                Decimal(0),
                -value,
                value + Decimal("0.04"),
                value + Decimal("0.060000000001"),
            ]
        case datetime():
            candidates += _EDGE_CASE_TIMESTAMPS
    return rng.choice(candidates)


def _corrupt_list(rng: random.Random, items: list) -> list:
    items = [item and dict(item) for item in items]
    for item in filter(None, rng.sample(items, min(3, len(items)))):
        if "value" in item:
            field = rng.choice(["name", "value", "value", "state"])
            item[field] = rng.choice(
                [
                    None,
                    f" {item[field]}",
                    f"{item[field]} ",
                    rng.choice(_EDGE_CASE_CELLS),
                ]
            )
    return rng.choice(
        [items, items, items[::-1], [None, *items], items + items[:2], []]
    )
