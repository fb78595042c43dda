"""Train models on the ledger tables in a data directory.

Each classifier writes its feature selection report (``features``) and its ``rules`` to ``output``.
"""

from pyspark.sql import DataFrame, SparkSession

from cashloom.learning.decision_table import DecisionTable, fit_decision_table
from cashloom.learning.examples import (
    IS_HELD_OUT,
    REVIEW_FEATURES,
    STATE_FEATURES,
    build_review_examples,
    build_state_examples,
)
from cashloom.learning.line_weights import fit_line_weights
from cashloom.sources.ledger import Ledger
from cashloom.sources.outputs import write_tables
from cashloom.sources.scratch import materialize, scratch_folder


def _write_model_report(
    spark: SparkSession, model: DecisionTable, output: str | None
) -> None:
    write_tables(
        {"features": model.search, "rules": model.rules},
        output or scratch_folder(spark, "model"),
    )


def learn_paid_total_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which line kinds the source system includes in paid totals (weight near 1) or excludes (near 0)."""
    ledger = Ledger.from_folder(spark, data_dir)
    return fit_line_weights(ledger["account_ar_ap"], ledger["check_line"])


def learn_currency_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the probability of currency state 1 for every invoice that is held out or has no known state."""
    invoices = build_state_examples(
        Ledger.from_folder(spark, data_dir)["account_ar_ap"]
    )
    is_training_row = (
        f"(coalesce(curency_state IN (0, 1), false) AND NOT {IS_HELD_OUT})"
    )
    model = fit_decision_table(
        invoices.filter(is_training_row), list(STATE_FEATURES), "curency_state = 1"
    )
    _write_model_report(spark, model, output)
    return model.predict(invoices.filter(f"NOT {is_training_row}")).select(
        "doc_no", "curency_state", "probability"
    )


def learn_review_risk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each held-out invoice's true label and the probability that its paid total disagrees with its history."""
    ledger = Ledger.from_folder(spark, data_dir)
    invoices = materialize(
        build_review_examples(ledger["account_ar_ap"], ledger["check_line"])
    )
    model = fit_decision_table(
        invoices.filter(f"NOT {IS_HELD_OUT}"), list(REVIEW_FEATURES), "needs_review"
    )
    _write_model_report(spark, model, output)
    return model.predict(invoices.filter(IS_HELD_OUT)).select(
        "doc_no", "needs_review", "probability"
    )
