"""Sample a corpus to target mixture weights over a hierarchy such as domain, language and source.

The token budget is allocated top-down. A node's budget is split among its children by weight, and a child's
shortfall is redistributed to its siblings. A shortfall propagates to the parent only when all its children are
exhausted. Each leaf then fills its budget with a prefix of its documents, reshuffled for each epoch.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cashloom.functions.expressions import derive_columns, literal, named_columns
from cashloom.llm.verdicts import filter_and_deduplicate
from cashloom.llm.words import WORD_PATTERN
from cashloom.operators.joins import lookup_join
from cashloom.operators.ordered import running_totals
from cashloom.sources.scratch import save

WORD_COUNT = f"regexp_count(text, {literal(WORD_PATTERN)})"


@dataclass(frozen=True)
class Level:
    """A hierarchy level: its output column ``name``, and the SQL ``value`` that assigns a document to a node.

    ``weights`` are relative among siblings. A key is a node's value, or a tuple matching a suffix of its
    path, and the first matching key applies. Unmatched nodes get the ``default`` weight. Null is treated
    as a regular value, and a weight of 0 excludes a node.
    """

    name: str
    value: str
    weights: Mapping[str | None | tuple[str | None, ...], float] = field(
        default_factory=dict
    )
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < inf for weight in (self.default, *self.weights.values())
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def weight(self, path: Sequence[str]) -> str:
        """Return a SQL expression for the weight of the node identified by the ``path`` columns."""
        weight_expr = literal(float(self.default))
        for key, key_weight in reversed(list(self.weights.items())):
            values = key if isinstance(key, tuple) else (key,)
            conditions = (
                f"{name} <=> {literal(value)}"
                for name, value in zip(path[-len(values) :], values, strict=True)
            )
            weight_expr = f"if({' AND '.join(conditions)}, {literal(float(key_weight))}, {weight_expr})"
        return weight_expr

    def exact_weight(self, path: Sequence[str]) -> str:
        """Return SQL for ``weight`` as a positive decimal fraction of the level's maximum, so that sums are exact."""
        max_weight = float(max([self.default, *self.weights.values()]))
        return f"greatest(CAST(try_divide({self.weight(path)}, {literal(max_weight)}) AS decimal(13, 12)), 1e-12BD)"


@dataclass(frozen=True)
class Recipe:
    """The mixture hierarchy and its budget: ``total_tokens`` if set, else ``corpus_share`` of the available tokens.

    No document is sampled more than ``max_epochs`` times. ``tokens`` is a SQL expression for a document's length.
    """

    levels: Sequence[Level]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    tokens: str = WORD_COUNT
    seed: int = 0

    @property
    def path(self) -> list[str]:
        """The names of the columns that identify a leaf."""
        return [level.name for level in self.levels]

    @property
    def leaf(self) -> dict[str, str]:
        """The SQL expression for each ``path`` column, keyed by column name."""
        return {level.name: f"string({level.value})" for level in self.levels}

    def draw(self, epoch: str) -> str:
        """Return SQL for the seeded hash of ``doc_id`` that orders documents within an epoch."""
        return f"xxhash64({self.seed}, {epoch}, doc_id)"


def _rank_siblings(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the ``node`` and ``parent`` paths, ``weight`` and ``capacity`` of each node with positive capacity.

    Siblings are ranked (``place``) by descending capacity per unit weight, with running totals of both columns.
    The ranking does not depend on the budget, so all levels are ranked in one pass.
    """
    ancestor_structs = ", ".join(
        f"struct({depth} AS depth, {level.exact_weight(recipe.path[:depth])} AS weight)"
        for depth, level in enumerate(recipe.levels, 1)
    )
    exploded = leaves.filter("capacity > 0").selectExpr(
        "node", "capacity", f"inline(array({ancestor_structs}))"
    )
    paths = named_columns(
        parent="slice(node, 1, depth - 1)", node="slice(node, 1, depth)"
    )
    nodes = exploded.groupBy(*paths, "weight").agg(
        *named_columns(capacity="sum(capacity)")
    )
    order_by = [expr("capacity / double(weight)").desc(), "node"]
    return save(
        running_totals(
            nodes,
            ["parent"],
            order_by,
            "place",
            capacity_so_far="capacity",
            weight_so_far="weight",
        )
    )


def _allocate_child_budgets(children: DataFrame, parents: DataFrame) -> DataFrame:
    """Return each child's ``node``, ``capacity`` and integer token ``budget``, given the same columns for the parents.

    Uses water-filling: the top-ranked children get a common level of tokens per unit weight, and the rest are capped
    at capacity. Each capped child raises that level, so the cutoff is the rank at which the level is highest.
    """
    spare_capacity = parents.select(
        *named_columns(parent="node", spare="capacity - budget")
    )
    fill_level = "(bigint(capacity_so_far) - spare) / double(weight_so_far)"
    with_levels = derive_columns(
        lookup_join(children, spare_capacity, ["parent"], "inner"), level=fill_level
    )
    cutoffs = with_levels.groupBy("parent").agg(
        *named_columns(level="max(level)", last="max_by(place, struct(level, -place))")
    )
    share = "bigint(round(level * double(weight_so_far)) - round(level * double(weight_so_far - weight)))"
    budget = f"if(place <= last, least({share}, capacity), capacity)"
    return lookup_join(children, cutoffs, ["parent"], "inner").select(
        "node", "capacity", *named_columns(budget=budget)
    )


def plan_budgets(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per leaf of ``token_counts`` (path columns, n_tokens), with ``available`` tokens and ``budget``.

    The budgets sum to the recipe's budget, capped at the total capacity. A node's children are never collected
    into a single task, so a level can have very high cardinality, such as one node per web host.
    """
    path = recipe.path
    is_included = " AND ".join(
        f"{level.weight(path[:depth])} > 0"
        for depth, level in enumerate(recipe.levels, 1)
    )
    totals = token_counts.groupBy(*path).agg(*named_columns(available="sum(n_tokens)"))
    capacity = f"if({is_included}, available * {recipe.max_epochs}, 0)"
    leaves = save(
        derive_columns(
            totals,
            node=f"array({', '.join(f'string({name})' for name in path)})",
            capacity=capacity,
        )
    )
    nodes = _rank_siblings(leaves, recipe)

    requested = f"coalesce({literal(recipe.total_tokens)}, bigint(round(sum(available) * {literal(recipe.corpus_share)})))"
    root_budget = f"greatest(least({requested}, sum(capacity)), 0)"
    budgets = leaves.groupBy(*named_columns(node="slice(node, 1, 0)")).agg(
        *named_columns(capacity="sum(capacity)", budget=root_budget)
    )
    for depth in range(len(path)):
        budgets = _allocate_child_budgets(
            nodes.filter(f"size(parent) = {depth}"), budgets
        )
    return lookup_join(
        leaves, budgets.drop("capacity"), ["node"], counts=["budget"]
    ).drop("node", "capacity")


def mix_sources(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per sample: ``doc_id``, its leaf columns, zero-based ``epoch``, ``n_tokens`` and ``tokens_used``.

    ``tokens_used`` is less than ``n_tokens`` only when a leaf's last document overruns its budget, so it sums
    to the budgets exactly. The result depends on the seed, but not on row order or partitioning.
    Duplicate rows count as one document, and rows with a null id or no tokens are never sampled.
    """
    return _sample_to_budget(_count_tokens(docs, recipe), recipe)


def _count_tokens(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return ``doc_id``, the leaf columns and ``n_tokens`` per row, materialised so later filters do not recount."""
    return save(
        docs.select(
            *named_columns(
                doc_id="bigint(doc_id)",
                **recipe.leaf,
                n_tokens=f"bigint({recipe.tokens})",
            )
        )
    )


def _sample_to_budget(token_counts: DataFrame, recipe: Recipe) -> DataFrame:
    """Sample each leaf's full epochs, plus a partial epoch that fills the remainder of its budget."""
    valid_docs = save(
        token_counts.filter("doc_id IS NOT NULL AND n_tokens > 0").distinct()
    )
    quotas = derive_columns(
        plan_budgets(valid_docs, recipe),
        epochs="int(budget DIV available)",
        rest="budget % available",
    )
    with_quotas = lookup_join(
        valid_docs,
        save(quotas.drop("budget", "available")),
        recipe.path,
        "inner",
        nulls_match=True,
    )

    repeated = derive_columns(
        with_quotas.filter("epochs > 0"), epoch="explode(sequence(0, epochs - 1))"
    )
    full_epochs = derive_columns(repeated, tokens_used="n_tokens")
    last_epoch = derive_columns(
        with_quotas.filter("rest > 0"), epoch="epochs", draw=recipe.draw("epochs")
    )
    ranked = running_totals(
        last_epoch, recipe.path, ["draw", "doc_id"], "position", reached="n_tokens"
    )
    partial_epoch = derive_columns(
        ranked, tokens_used="least(n_tokens, rest - bigint(reached) + n_tokens)"
    ).filter("tokens_used > 0")
    columns = ["doc_id", *recipe.path, "epoch", "n_tokens", "tokens_used"]
    return full_epochs.select(columns).union(partial_epoch.select(columns))


def keep_mixture(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return all columns of the documents sampled by ``mix_sources``, untruncated and repeated once per sample.

    A leaf's samples are a prefix of its sort order, so the last one acts as a cutoff. Documents are joined to that
    one row per leaf instead of the full sample list, which is as large as the corpus.
    """
    token_counts = _count_tokens(docs, recipe)
    sort_key = f"struct(epoch, struct({recipe.draw('epoch')} AS draw, doc_id) AS turn)"
    cutoffs = save(
        _sample_to_budget(token_counts, recipe)
        .groupBy(*recipe.path)
        .agg(*named_columns(last_use=f"max({sort_key})"))
    )

    valid_docs = filter_and_deduplicate(
        docs.filter("doc_id IS NOT NULL"),
        token_counts.select("doc_id", *named_columns(kept="n_tokens > 0")),
    )
    keyed = valid_docs.select(
        *named_columns(doc="struct(*)", doc_id="bigint(doc_id)", **recipe.leaf)
    )
    repeat_count = f"last_use.epoch + int(struct({recipe.draw('last_use.epoch')} AS draw, doc_id) <= last_use.turn)"
    with_cutoffs = lookup_join(keyed, cutoffs, recipe.path, "inner", nulls_match=True)
    return with_cutoffs.selectExpr(
        "doc", f"explode(array_repeat(0, {repeat_count}))"
    ).select("doc.*")
