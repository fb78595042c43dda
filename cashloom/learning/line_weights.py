"""Fit least-squares weights for how much each kind of receipt line contributes to an invoice's paid total.

The normal equations are solved with the matrix-free conjugate gradient method. Vectors are stored in DataFrames
with one row per line kind, so there is no limit on the number of kinds.
"""

from pyspark.sql import DataFrame

from cashloom.errors import ConvergenceError
from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.ledger.keys import (
    BALANCE_KEY,
    IS_INVOICE_LINE,
    IS_VOID,
    get_keyed_invoices,
    with_line_keys,
)
from cashloom.operators.joins import lookup_join
from cashloom.sources.scratch import IterationCheckpointer, save

# Stop iterating when the squared residual falls to this fraction of its initial value.
TOLERANCE = 1e-20
# Allows for rounding error; exact arithmetic would need only one step per kind.
_STEPS_PER_KIND = 10


def fit_line_weights(
    balances: DataFrame, lines: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return the line count and fitted paid-total weight per ``line_kind`` (``VOID`` or the receipt category).

    Collinear kinds share their effect, and a kind whose amounts are all zero gets weight 0.
    Raises ``ConvergenceError`` if not converged after ``max_steps`` (by default, ten per kind).
    """
    invoices = (
        get_keyed_invoices(balances.filter(f"paid_total IS NOT NULL AND NOT {IS_VOID}"))
        .groupBy(*BALANCE_KEY)
        .agg(*named_columns(copies="count(*)", paid="double(sum(paid_total))"))
    )
    amounts = (
        with_line_keys(lines.filter(IS_INVOICE_LINE))
        .groupBy(
            *BALANCE_KEY,
            *named_columns(line_kind=f"if({IS_VOID}, 'VOID', doc_category)"),
        )
        .agg(
            *named_columns(
                lines="count(*)", amount="double(coalesce(sum(netamount), 0))"
            )
        )
    )
    terms = save(lookup_join(amounts, invoices, BALANCE_KEY, "inner"))

    # Rare kinds have much smaller sums than common ones; Jacobi preconditioning keeps them from being treated as noise.
    kind_stats = terms.groupBy("line_kind").agg(
        *named_columns(
            line_count="sum(lines * copies)", weight="0D", residual="sum(amount * paid)"
        ),
        *named_columns(
            scale="coalesce(try_divide(1, sum(copies * amount * amount)), 0)"
        ),
    )
    checkpointer = IterationCheckpointer()
    residual_sq_expr = "coalesce(sum(scale * residual * residual), 0)"
    state, initial_metrics = checkpointer.advance(
        derive_columns(kind_stats, direction="scale * residual"),
        size=residual_sq_expr,
        kinds="count(*)",
    )

    residual_sq = initial_metrics["size"]
    steps_left = (
        _STEPS_PER_KIND * initial_metrics["kinds"] if max_steps is None else max_steps
    )
    while residual_sq > initial_metrics["size"] * TOLERANCE:
        state, metrics = checkpointer.advance(
            state.join(_apply_normal_matrix(terms, state), "line_kind"),
            slope="sum(direction * response)",
        )
        if not steps_left or metrics["slope"] <= 0:
            raise ConvergenceError(
                f"the squared residual is still {residual_sq / initial_metrics['size']:.1e} of what it was"
            )
        step_size = literal(residual_sq / metrics["slope"])
        state = derive_columns(
            state,
            weight=f"weight + {step_size} * direction",
            residual=f"residual - {step_size} * response",
        )
        (new_residual_sq,) = state.selectExpr(residual_sq_expr).first()
        state = derive_columns(
            state.drop("response"),
            direction=f"scale * residual + {literal(new_residual_sq / residual_sq)} * direction",
        )
        residual_sq = new_residual_sq
        steps_left = steps_left - 1
    return state.select("line_kind", "line_count", "weight")


def _apply_normal_matrix(terms: DataFrame, state: DataFrame) -> DataFrame:
    """Multiply the normal equations matrix by the ``direction`` vector."""
    with_direction = lookup_join(
        terms, state.select("line_kind", "direction"), ["line_kind"], "inner"
    )
    predictions = with_direction.groupBy(*BALANCE_KEY).agg(
        *named_columns(predicted="sum(amount * direction)")
    )
    with_predictions = lookup_join(terms, predictions, BALANCE_KEY, "inner")
    return with_predictions.groupBy("line_kind").agg(
        *named_columns(response="sum(copies * amount * predicted)")
    )
