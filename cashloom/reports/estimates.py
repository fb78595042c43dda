"""Approximate aggregates and samples over the full history, where exact results do not justify the shuffle cost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.aggregates import total
from cashloom.functions.expressions import derive_columns, named_columns
from cashloom.functions.numbers import beyond, exact_subtract
from cashloom.functions.text import (
    filled,
    filled_currency,
    standard,
    standardize_currency,
)
from cashloom.functions.times import month_start
from cashloom.ledger.keys import IS_INVOICE_LINE, IS_R2, IS_STANDARD_HEADER
from cashloom.operators.joins import count_by, lookup_join, get_unique_row_by_key
from cashloom.operators.ordered import top_per_group

# 2 ** 13 HyperLogLog registers give a standard error of about 1.2 percent.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Return the line count and approximate distinct customer and invoice counts per company and month.

    The cumulative invoice count merges the monthly HyperLogLog sketches, so the lines are scanned only once.
    """
    monthly_stats = (
        lines.filter(f"{IS_R2} AND {IS_INVOICE_LINE} AND pay_apply IS NOT NULL")
        .groupBy("companyno", *named_columns(pay_month=month_start("pay_apply")))
        .agg(
            *named_columns(
                line_count="count(*)",
                customers=f"hll_sketch_estimate(hll_sketch_agg({filled('acctno')}, {_SKETCH_BITS}))",
                sketch=f"hll_sketch_agg(pay_doc_no, {_SKETCH_BITS})",
            )
        )
    )
    return derive_columns(
        monthly_stats,
        invoices="hll_sketch_estimate(sketch)",
        invoices_to_date="hll_sketch_estimate(hll_union_agg(sketch) OVER (PARTITION BY companyno ORDER BY pay_month))",
    ).drop("sketch")


def residual_quantiles(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute difference between header amount and line total, per invoice currency."""
    line_totals = (
        lines.filter(IS_R2)
        .groupBy("doc_no")
        .agg(*named_columns(paid=total("netamount")))
    )
    residuals = lookup_join(
        headers.filter(f"{IS_STANDARD_HEADER} AND amount IS NOT NULL"),
        line_totals,
        ["doc_no"],
        "inner",
    ).select(
        *named_columns(
            curency_conv=standardize_currency("curency_conv"),
            residual=f"abs({exact_subtract('amount', 'paid')})",
        )
    )
    probabilities = ", ".join(map(str, _QUANTILES.values()))
    stats = residuals.groupBy("curency_conv").agg(
        *named_columns(
            header_count="count(*)",
            over_tolerance=f"count_if({beyond('residual')})",
            max_residual="max(residual)",
            quantiles=f"percentile_approx(double(residual), array({probabilities}), {_QUANTILE_ACCURACY})",
        )
    )
    return derive_columns(
        stats, **{name: f"quantiles[{index}]" for index, name in enumerate(_QUANTILES)}
    ).drop("quantiles")


def audit_sample(headers: DataFrame, size: int, seed: int) -> DataFrame:
    """``size`` receipts of each company and currency mode, with the ``weight`` that scales them to the whole.

    Receipts are ranked by a seeded hash of their number, so the choice is uniform within a stratum
    and does not depend on row order, partitioning or retries.
    """
    stratum_keys = ("company", "currency_mode")
    mode_expr = f"""CASE {filled_currency("account_currency")} = {filled_currency("curency_conv")}
               WHEN true THEN 'same' WHEN false THEN 'cross' ELSE 'unknown' END"""
    stratum_columns = named_columns(
        company=standard("company"), currency_mode=mode_expr
    )
    receipts = headers.filter(IS_STANDARD_HEADER).select("doc_no", *stratum_columns)
    population = (
        get_unique_row_by_key(receipts, ["doc_no"], "copies")
        .filter("copies = 1")
        .drop("copies")
    )

    sample = top_per_group(
        population,
        stratum_keys,
        [expr(f"xxhash64({seed}L, doc_no)"), "doc_no"],
        size,
        "place",
    )
    with_sizes = lookup_join(
        sample,
        count_by(population, stratum_keys, "stratum_size"),
        stratum_keys,
        "inner",
        nulls_match=True,
    )
    weight = named_columns(weight=f"stratum_size / least(stratum_size, {size})")
    return with_sizes.select("doc_no", *stratum_keys, "stratum_size", *weight)
