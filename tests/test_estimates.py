"""Test sketches, sampling and models against exact results and simple baselines."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from cashloom.discovery.queries import DOCUMENT_NUMBER_COLUMNS, approx_key_overlaps
from cashloom.errors import ConvergenceError
from cashloom.learning import queries as learning
from cashloom.learning.decision_table import fit_decision_table
from cashloom.learning.line_weights import fit_line_weights
from cashloom.reports import queries as reports
from cashloom.reports.estimates import audit_sample
from cashloom.sources.ledger import Ledger
from cashloom.specs import expand_shared_terms
from tests.builders import header, invoice, line, table, write_ledger
from tests.comparing import rows, run_sql


def run_reference_sql(sql: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(expand_shared_terms(sql), data_dir).to_pylist()
    ]


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the path of a dataset large enough for sketches to switch from exact to estimation mode."""
    return f"{data_root}/sf0.1"


def test_approx_key_overlaps_are_within_tolerance(spark, large_dir):
    keys_by_column = {
        f"{table_name}.{column}": set(
            run_reference_sql(
                f"SELECT {column} FROM {table_name} WHERE {column} IS NOT NULL",
                large_dir,
            )
        )
        for table_name, columns in DOCUMENT_NUMBER_COLUMNS.items()
        for column in columns
    }
    estimates = approx_key_overlaps(spark, large_dir).collect()
    assert (
        len({row[:2] for row in estimates if row.left_column < row.right_column})
        == len(estimates)
        == 21
    )
    for row in estimates:
        left = keys_by_column[row.left_column]
        right = keys_by_column[row.right_column]
        assert (row.left_distinct, row.right_distinct) == pytest.approx(
            (len(left), len(right)), rel=0.05, abs=2
        )
        assert row.overlap == pytest.approx(
            len(left & right) / len(left | right), abs=0.05
        )


@pytest.mark.parametrize("data", ["messy_dir", "large_dir"])
def test_approx_monthly_activity_is_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_rows = run_reference_sql(
        """SELECT companyno, date_trunc('month', pay_apply)::DATE,
                  count(*), count(DISTINCT nullif(s_acctno, '')), list(pay_doc_no)
           FROM line_text WHERE s_doc_category = 'R2' AND s_pay_doc_category = 'IV' AND pay_apply IS NOT NULL
           GROUP BY ALL ORDER BY 2""",
        data_dir,
    )
    estimates = {
        row[:2]: row
        for row in reports.approx_monthly_activity(spark, data_dir).collect()
    }
    assert len(estimates) == len(reference_rows)
    cumulative_invoices = defaultdict(set)
    for company, month, line_count, customer_count, paid_doc_nos in reference_rows:
        invoices = set(paid_doc_nos) - {None}
        cumulative_invoices[company] |= invoices
        assert estimates[company, month].line_count == line_count
        expected = (customer_count, len(invoices), len(cumulative_invoices[company]))
        assert estimates[company, month][3:] == pytest.approx(expected, rel=0.1, abs=2)


@pytest.mark.parametrize("data", ["messy_dir", "large_dir"])
def test_approx_residual_quantiles_are_within_rank_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    reference_rows = run_reference_sql(
        """SELECT s_curency_conv, list_sort(list(abs(amount - sum_netamount)))
           FROM standard_headers JOIN line_sums USING (doc_no, s_doc_category) WHERE amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    estimates = {
        row.curency_conv: row
        for row in reports.approx_residual_quantiles(spark, data_dir).collect()
    }
    assert len(estimates) == len(reference_rows)
    for currency, residuals in reference_rows:
        row, size = estimates[currency], len(residuals)
        assert row[1:4] == (
            size,
            sum(residual * 100 > 5 for residual in residuals),
            residuals[-1],
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:], strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * size))
            max_rank = min(size, math.ceil((quantile + 0.005) * size))
            assert (
                float(residuals[min_rank - 1]) - 1e-9
                <= estimate
                <= float(residuals[max_rank - 1]) + 1e-9
            )


def test_stratified_sample_has_expected_sizes_and_weights_regardless_of_row_order(
    spark, messy_dir
):
    population = run_reference_sql(
        """SELECT doc_no, s_company, CASE WHEN '' IN (s_account_currency, s_curency_conv) THEN 'unknown'
                                          WHEN s_account_currency = s_curency_conv THEN 'same' ELSE 'cross' END
           FROM standard_headers QUALIFY count(*) OVER (PARTITION BY doc_no) = 1""",
        messy_dir,
    )
    stratum_sizes = Counter(receipt[1:] for receipt in population)
    sample = rows(reports.sample_receipts_for_audit(spark, messy_dir))
    assert len({row[:3] for row in sample} & set(population)) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        stratum: min(size, 50) for stratum, size in stratum_sizes.items()
    }
    assert all(row[3] == stratum_sizes[row[1:3]] for row in sample)
    assert sum(row[4] for row in sample) == pytest.approx(len(population))
    assert (
        rows(
            audit_sample(
                Ledger.from_folder(spark, messy_dir)["check_hdr"].repartition(7), 50, 1
            )
        )
        == sample
    )


def test_sample_is_uniform_across_document_numbers(spark):
    headers_df = table(spark, "check_hdr", *map(header, range(1000)))
    samples = [
        {doc_no for (doc_no,) in rows(audit_sample(headers_df, 200, seed), "doc_no")}
        for seed in range(4)
    ]
    quartile_counts = Counter(doc_no // 250 for sample in samples for doc_no in sample)
    assert all(160 <= quartile_counts[quartile] <= 240 for quartile in range(4))
    assert len(samples[0] & samples[1]) < 70


def test_line_weights_minimize_squared_error(spark, messy_dir):
    terms = run_reference_sql(
        """SELECT row_id, b.paid_total::DOUBLE, if(l.doc_status = 9, 'VOID', l.s_doc_category),
                  coalesce(netamount, 0)::DOUBLE
           FROM invoice_rows b JOIN balance_lines l USING (row_id)
           WHERE b.paid_total IS NOT NULL AND b.doc_status IS DISTINCT FROM 9""",
        messy_dir,
    )
    weight_rows = rows(learning.learn_paid_total_weights(spark, messy_dir))
    assert {kind: count for kind, count, _ in weight_rows} == Counter(
        term[2] for term in terms
    )

    kinds = [kind for kind, _, _ in weight_rows]
    num_rows = max(term[0] for term in terms) + 1
    amounts = np.zeros((num_rows, len(kinds)))
    paid_totals = np.zeros(num_rows)
    for row_id, paid_total, kind, amount in terms:
        amounts[row_id, kinds.index(kind)] += amount
        paid_totals[row_id] = paid_total
    optimal_weights = np.linalg.lstsq(amounts, paid_totals)[0]
    fitted_weights = np.array([weight for _, _, weight in weight_rows])
    assert (
        np.sum((amounts @ fitted_weights - paid_totals) ** 2)
        <= np.sum((amounts @ optimal_weights - paid_totals) ** 2) * 1.0001 + 0.01
    )


def test_line_weights_handle_tiny_and_null_amounts(spark):
    balances_df = table(
        spark,
        "account_ar_ap",
        invoice(1, paid_total=10**9),
        invoice(2, paid_total="0.02"),
    )
    lines = [
        line(1, netamount=10**9),
        line(1, netamount=None, doc_status=9),
        line(2, 2, netamount="0.01", doc_category=None),
    ]
    weights = rows(
        fit_line_weights(balances_df, table(spark, "check_line", *lines)),
        "line_kind",
        "round(weight, 6)",
    )
    assert weights == [("", 2), ("R2", 1), ("VOID", 0)]


def test_line_weights_handle_multiple_line_kinds_per_invoice(spark):
    kinds = ["R1", "R2", "RV"]
    amounts = [[1, 9, 0], [4, 2, -2], [0, 7, -7], [5, 0, -1]]
    paid_totals = [10, 5, 1, 5]
    balances = [
        invoice(doc_no, paid_total=paid_totals[doc_no]) for doc_no in (0, 1, 2, 3, 3)
    ]
    lines = [
        line(1, doc_no, doc_category=kind, netamount=amount)
        for doc_no, amounts_by_kind in enumerate(amounts)
        for kind, amount in zip(kinds, amounts_by_kind, strict=True)
    ]
    weights_df = fit_line_weights(
        table(spark, "account_ar_ap", *balances), table(spark, "check_line", *lines)
    )
    optimal_weights = np.linalg.lstsq(
        [*amounts, amounts[3]], [*paid_totals, paid_totals[3]]
    )[0]
    assert [weight for _, _, weight in rows(weights_df)] == pytest.approx(
        optimal_weights
    )


@pytest.mark.parametrize(("kinds", "collinear"), [(6, False), (200, False), (4, True)])
def test_line_weights_handle_few_many_or_collinear_features(spark, kinds, collinear):
    rng = np.random.default_rng(kinds)
    amounts = np.tile(np.eye(kinds), (3, 1)) * rng.integers(500, 900, (3 * kinds, 1))
    amounts += np.roll(amounts, 1, axis=1) // 50
    if collinear:
        amounts[:, 1] = 2 * amounts[:, 0]
    paid_totals = amounts @ rng.integers(0, 2, kinds) + rng.integers(
        -3, 4, len(amounts)
    )
    balances_df = table(
        spark,
        "account_ar_ap",
        *(
            invoice(doc_no, paid_total=total)
            for doc_no, total in enumerate(paid_totals)
        ),
    )
    lines = [
        line(1, row, doc_category=f"K{kind:03}", netamount=x)
        for (row, kind), x in np.ndenumerate(amounts)
        if x
    ]
    lines_df = table(spark, "check_line", *lines)

    fitted_weights = [
        weight for _, _, weight in rows(fit_line_weights(balances_df, lines_df))
    ]
    optimal_weights = np.linalg.lstsq(amounts, paid_totals)[0]
    assert (
        np.sum((amounts @ fitted_weights - paid_totals) ** 2)
        <= np.sum((amounts @ optimal_weights - paid_totals) ** 2) * 1.0001 + 0.01
    )
    if collinear:
        with pytest.raises(ConvergenceError):
            fit_line_weights(balances_df, lines_df, max_steps=1)


def compute_baseline_error(examples: list[tuple]) -> float:
    """Return the holdout MSE of predicting each group's mean training label, given (doc_no, group, label) examples."""
    train_labels_by_group = defaultdict(list)
    for doc_no, group, label in examples:
        if doc_no % 5:
            train_labels_by_group[group].append(label)
    group_means = {
        group: fmean(labels) for group, labels in train_labels_by_group.items()
    }
    global_mean = fmean(
        label for labels in train_labels_by_group.values() for label in labels
    )
    return fmean(
        (group_means.get(group, global_mean) - label) ** 2
        for doc_no, group, label in examples
        if doc_no % 5 == 0
    )


def test_currency_state_model_meets_company_and_terms_baseline(
    spark, messy_dir, tmp_path
):
    invoices = run_reference_sql(
        "SELECT doc_no, concat(companyno, '/', trim(term_code)), curency_state FROM invoice_rows",
        messy_dir,
    )
    predictions = rows(learning.learn_currency_state(spark, messy_dir, str(tmp_path)))
    unseen_invoices = [
        (doc_no, state)
        for doc_no, _, state in invoices
        if doc_no % 5 == 0 or state not in (0, 1)
    ]
    assert Counter(row[:2] for row in predictions) == Counter(unseen_invoices)
    assert all(0 <= probability <= 1 for _, _, probability in predictions)
    mse = fmean(
        (probability - state) ** 2
        for _, state, probability in predictions
        if state in (0, 1)
    )
    assert (
        mse
        <= compute_baseline_error([row for row in invoices if row[2] in (0, 1)]) + 0.005
    )
    assert ("term_code",) in rows(
        spark.read.parquet(f"{tmp_path}/features").filter("chosen"), "feature"
    )


def test_review_risk_model_meets_void_and_supervisor_baseline(spark, messy_dir):
    invoices = run_reference_sql(
        """SELECT b.doc_no,
                  concat(bool_or(l.doc_status IS NOT DISTINCT FROM 9), coalesce(b.updated_usr LIKE 'SUP%', false)),
                  abs(coalesce(b.paid_total, 0) - coalesce(sum(netamount), 0)) > 0.05
           FROM invoice_rows b JOIN balance_lines l USING (row_id)
           GROUP BY row_id, b.doc_no, b.updated_usr, b.paid_total""",
        messy_dir,
    )
    predictions = rows(learning.learn_review_risk(spark, messy_dir))
    assert Counter(row[:2] for row in predictions) == Counter(
        (doc_no, label) for doc_no, _, label in invoices if doc_no % 5 == 0
    )
    assert (
        fmean((probability - label) ** 2 for _, label, probability in predictions)
        <= compute_baseline_error(invoices) + 0.0025
    )


@pytest.mark.parametrize(
    ("query", "features"),
    [
        (learning.learn_currency_state, ["companyno", "term_code"]),
        (learning.learn_review_risk, ["has_void_line", "updated_by_supervisor"]),
    ],
)
def test_feature_selection_detects_xor_interaction(spark, tmp_path, query, features):
    balances, lines = [], []
    for doc_no in range(6000):
        x1, x2 = doc_no % 2, doc_no // 2 % 2
        feature_values = {
            "companyno": x1,
            "term_code": f"N{x2}",
            "updated_usr": f"{'SUP' if x2 else 'U'}_{doc_no}_",
        }
        balances.append(
            invoice(
                doc_no,
                **feature_values,
                curency_state=x1 ^ x2,
                paid_total=95 + (x1 ^ x2),
            )
        )
        lines.append(line(1, doc_no, doc_status=9 * x1))
    write_ledger(spark, tmp_path, account_ar_ap=balances, check_line=lines)

    predictions = rows(query(spark, str(tmp_path), str(tmp_path)))
    assert len(predictions) == 1200
    assert (
        fmean((probability - label) ** 2 for _, label, probability in predictions)
        < 0.001
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/features").filter("chosen"), "feature"
    ) == [(name,) for name in features]


def test_decision_table_ignores_noise_and_handles_empty_training_set(spark):
    train_df = spark.range(3000).selectExpr(
        "id % 3 AS signal", "hash(id) % 4 AS noise", "id AS serial"
    )
    assert fit_decision_table(
        train_df, ["noise", "serial", "signal"], "signal = 0"
    ).features == ("signal",)
    untrained_model = fit_decision_table(
        train_df.filter("serial < 0"), ["noise"], "signal = 0"
    )
    assert rows(untrained_model.predict(train_df.limit(1)), "probability") == [(0.5,)]
