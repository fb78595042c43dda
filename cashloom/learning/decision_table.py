"""A classifier that accountants can interpret: the positive rate per combination of a few categorical features.

Forward selection adds features while they reduce the leave-one-out squared error (after Kohavi,
"The Power of Decision Tables", 1995). Features are evaluated individually and in pairs, to capture
interactions. The error depends only on each combination's example and positive counts, so the
examples are aggregated once and never rescanned during the search.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.operators.joins import lookup_join
from cashloom.sources.local import local_table
from cashloom.sources.scratch import save, save_with_metrics

# Pseudo-count used to smooth each combination's positive rate towards the base rate.
PRIOR_WEIGHT = 2.0
# Minimum reduction in mean squared error per added feature to justify a larger table.
MIN_GAIN = 5e-4

_SEARCH_REPORT_SCHEMA = "step int, feature string, paired_with string, error double, gain double, chosen boolean"

# A single feature, or a pair of features added together.
type Option = tuple[str, ...]


@dataclass(frozen=True)
class DecisionTable:
    """A fitted model. ``search`` reports the gain of every feature and pair at every step, and which was selected."""

    features: tuple[str, ...]
    rules: DataFrame
    overall_share: float
    search: DataFrame

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``probability`` column, using the base rate for combinations not seen in training."""
        base_rate = literal(self.overall_share)
        if not self.features:
            return derive_columns(df, probability=base_rate)
        scored = lookup_join(
            df,
            self.rules.select(*self.features, "probability"),
            self.features,
            nulls_match=True,
        )
        return derive_columns(scored, probability=f"coalesce(probability, {base_rate})")


def _smoothed_rate(positives: str, examples: str, base_rate: float) -> str:
    return f"(({positives} + {literal(PRIOR_WEIGHT * base_rate)}) / ({examples} + {literal(PRIOR_WEIGHT)}))"


def _aggregate_counts(counts: DataFrame, *features: str) -> DataFrame:
    return counts.groupBy(*features).agg(
        *named_columns(examples="sum(examples)", positives="sum(positives)")
    )


def _compute_leave_one_out_errors(
    counts: DataFrame, selected: list[str], options: list[Option], base_rate: float
) -> dict[Option, float]:
    """Compute the total leave-one-out error with each option added to the selected features, in a single job."""
    error_expr = f"""positives * pow(1 - {_smoothed_rate("positives - 1", "examples - 1", base_rate)}, 2)
                + (examples - positives) * pow({_smoothed_rate("positives", "examples - 1", base_rate)}, 2)"""
    values = ", ".join(
        f"{index}, string({option[0]}), string({option[-1]})"
        for index, option in enumerate(options)
    )
    stacked = counts.selectExpr(
        *selected,
        "examples",
        "positives",
        f"stack({len(options)}, {values}) AS (_option, _a, _b)",
    )
    scores = (
        _aggregate_counts(stacked, "_option", "_a", "_b", *selected)
        .groupBy("_option")
        .agg(*named_columns(error=f"sum({error_expr})"))
    )
    return {options[index]: total_error for index, total_error in scores.collect()}


def fit_decision_table(
    examples: DataFrame, candidates: Sequence[str], label: str
) -> DecisionTable:
    """Fit a decision table for the boolean expression ``label``, selecting features from the ``candidates`` columns."""
    counts = examples.groupBy(*candidates).agg(
        *named_columns(examples="count(*)", positives=f"count_if({label})")
    )
    counts, totals = save_with_metrics(
        counts, examples="sum(examples)", positives="sum(positives)"
    )
    example_count = totals["examples"] or 0
    base_rate = totals["positives"] / example_count if example_count else 0.5

    selected: list[str] = []
    search_log = []
    error = base_rate * (1 - base_rate)
    while example_count and (
        remaining := [name for name in candidates if name not in selected]
    ):
        options = [*combinations(remaining, 1), *combinations(remaining, 2)]
        total_errors = _compute_leave_one_out_errors(
            counts, selected, options, base_rate
        )
        # Round so that floating-point noise from task completion order cannot break a tie.
        errors = {
            option: round(total_errors[option] / example_count, 9) for option in options
        }
        best_option = min(
            options, key=lambda option: errors[option] + MIN_GAIN * len(option)
        )
        meets_min_gain = error - errors[best_option] >= MIN_GAIN * len(best_option)
        for option in options:
            result = (
                errors[option],
                error - errors[option],
                meets_min_gain and option == best_option,
            )
            for name, paired_name in zip(option, reversed(option), strict=True):
                search_log.append(
                    (
                        len(selected) + 1,
                        name,
                        paired_name if paired_name != name else None,
                        *result,
                    )
                )
        if not meets_min_gain:
            break
        selected += best_option
        error = errors[best_option]

    rules = save(
        derive_columns(
            _aggregate_counts(counts, *selected),
            probability=_smoothed_rate("positives", "examples", base_rate),
        )
    )
    return DecisionTable(
        tuple(selected),
        rules,
        base_rate,
        local_table(examples.sparkSession, search_log, _SEARCH_REPORT_SCHEMA),
    )
