from cashloom.compare import queries
from tests.builders import header, line, write_ledger
from tests.comparing import rows


def make_saved_row(row_id: int, sheet: str, values: dict, plan_file: str = "a") -> dict:
    cells = [
        {"name": name.upper(), "value": str(value)}
        for name, value in values.items()
        if name != "doc_no"
    ]
    keys = {
        "plan_row_id": row_id,
        "plan_file": plan_file,
        "sheet": sheet,
        "doc_no": values.get("doc_no"),
    }
    return keys | {"cells": cells}


def test_reports_values_incompatible_with_target_schema(spark, tmp_path):
    columns = [
        ("NOTE", "nvarchar", 6),
        ("MEMO", "varchar", -1),
        ("LINE", "int", 4),
        ("DOC_DATE", "datetime", 8),
    ]
    target = {"entry_kind": "OBJECT", "name": "ACCOUNT_AR_AP", "object_type": "U"}
    catalog = [
        target | {"object_id": n, "schema_name": schema}
        for n, schema in enumerate(["archive", "dbo", "dbo"])
    ]
    for type_id, (name, data_type, length) in enumerate(columns):
        catalog.append({"entry_kind": "TYPE", "type_id": type_id, "name": data_type})
        catalog.append(
            {
                "entry_kind": "COLUMN",
                "object_id": 1,
                "name": name,
                "type_id": type_id,
                "max_length": length,
            }
        )
    plan_rows = [
        make_saved_row(
            1,
            "ARAP_UPDATE",
            {"note": "äöü  ", "memo": "x" * 9000, "line": "2147483647.0", "other": " "},
        ),
        make_saved_row(
            2,
            "ARAP_UPDATE",
            {"note": " abc", "line": "2147483648", "doc_date": "03/08/2026"},
        ),
    ]
    entries = [entry | {"entry_id": entry_id} for entry_id, entry in enumerate(catalog)]
    write_ledger(spark, tmp_path, plan_rows=plan_rows, catalog_entries=entries)

    assert rows(
        queries.check_plan_against_catalog(spark, str(tmp_path), str(tmp_path)).drop(
            "sheet"
        )
    ) == [
        ("DOC_DATE", "datetime", 1, 10, 1, "MISFIT"),
        ("LINE", "int", 2, 12, 1, "MISFIT"),
        ("MEMO", "varchar", 1, 9000, 0, "FITS"),
        ("NOTE", "nvarchar", 2, 4, 1, "MISFIT"),
        ("OTHER", None, 0, 0, 0, "UNKNOWN_COLUMN"),
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/misfits"),
        "plan_row_id",
        "column_name",
        "reason",
    ) == [
        (2, "DOC_DATE", "NOT_A_TIME"),
        (2, "LINE", "NOT_A_32_BIT_INTEGER"),
        (2, "NOTE", "TOO_LONG"),
    ]
