"""Mix sources to target weights using hierarchical token budgets.

Documents are grouped into a tree by domain, language and source. The total budget is allocated top
down in proportion to the weights. Each node is capped at its subtree's capacity. Any excess is
redistributed to its siblings, and propagates upwards only when they are also at capacity. Each
leaf then samples its documents in a seeded order, epoch by epoch, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_element_at,
    xxhash64,
)

from chargemart.llm.frames import (
    wrap_in_struct,
    join_groups,
    join_salted,
    stored,
    sanitize_text,
)
from chargemart.sources.scratch import scratch_scope

LEVELS = ["domain", "lang", "source"]
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``domains`` maps sources to their domain; unmapped sources are in the domain ``unknown``.
    ``weights`` maps a path such as ``("web",)`` or ``("web", "de")`` to that node's weight among
    its siblings. Weights default to 1, and 0 excludes a subtree. The budget is ``total_tokens`` if
    set, else ``corpus_share`` of all tokens. No document is sampled more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 1
    seed: int = 1

    def __post_init__(self) -> None:
        amounts = [*self.weights.values(), self.total_tokens or 0, self.corpus_share]
        if min(amounts) < 0 or self.max_epochs < 1:
            raise ValueError(
                "weights and budgets cannot be negative, and one epoch is the least"
            )
        if any(not 1 <= len(path) <= len(LEVELS) for path in self.weights):
            raise ValueError(f"a path names a node by its {', '.join(LEVELS)}")


def draw_mixture(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return one row per document draw; ``n_tokens`` defaults to the full text's word count.

    Columns: ``doc_id, domain, lang, source, epoch`` (from 0), ``token_offset`` in the leaf's
    stream, ``n_tokens``, ``tokens_taken`` and ``leaf_budget``. Only a leaf's last document is
    truncated, so ``tokens_taken`` sums exactly to its budget. If the corpus is too small for the
    total budget, every leaf with a positive weight contributes its full capacity.

    A null language or source maps to the node ``unknown``, and ids may be null. Null and empty
    texts have no tokens; they are sampled as usual but consume no budget. Rows in a leaf with the
    same id and text are merged into one row with their token counts summed. Empty input returns an
    empty result. Other columns are ignored.
    """
    with scratch_scope(docs.sparkSession):
        return stored(
            _compute_draws(docs, recipe, n_tokens).drop("leaf", "turn"),
            outlive_scope=True,
        )


def mix_documents(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None = None
) -> DataFrame:
    """Return each input row, untruncated and with all columns, once per ``draw_mixture`` draw.

    A leaf's last draw determines every row's draw count, so the texts are not shuffled unless
    there are very many leaves.
    """
    with scratch_scope(docs.sparkSession):
        last_draws = (
            _compute_draws(docs, recipe, n_tokens)
            .groupBy("leaf")
            .agg(
                F.max(struct("epoch", "turn")).alias("last"),
                count("*").alias("group_size"),
            )
        )
        last_draws = stored(last_draws, outlive_scope=True)
    rows = wrap_in_struct(
        docs, xxhash64(*_path_columns(recipe)).alias("leaf"), _item_hash()
    )
    last_epoch = col("last.epoch")
    in_last_epoch = _epoch_sort_key(recipe, last_epoch) <= col("last.turn")
    copies = explode(
        array_repeat(lit(1), (last_epoch + in_last_epoch.cast("int")).cast("int"))
    )
    return (
        join_groups(rows, last_draws, "leaf", "item")
        .select("row", copies)
        .select("row.*")
    )


def allocate_leaf_budgets(leaves: DataFrame, recipe: Recipe, total: int) -> DataFrame:
    """Allocate ``total`` across ``domain, lang, source, supply`` rows as a ``budget`` column."""
    nodes = leaves.withColumn("capacity", col("supply") * recipe.max_epochs)
    levels = []
    for depth in range(len(LEVELS), 0, -1):
        nodes = nodes.withColumn("weight", _level_weight(recipe, depth))
        nodes = nodes.filter("weight > 0 AND capacity > 0")
        levels.append(nodes)
        nodes = nodes.groupBy(LEVELS[: depth - 1]).agg(
            F.sum("capacity").alias("capacity")
        )
    budgets = _allocate_sibling_budgets(
        levels.pop().withColumn("shared", lit(total)), []
    )
    for depth, nodes in enumerate(reversed(levels), 1):
        parent_keys = LEVELS[:depth]
        parent_budgets = budgets.select(*parent_keys, col("budget").alias("shared"))
        budgets = _allocate_sibling_budgets(
            nodes.join(parent_budgets, parent_keys), parent_keys
        )
    return budgets.select(*leaves.columns, "budget")


def _allocate_sibling_budgets(nodes: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Allocate ``min(capacity, rate * weight)`` at the water-filling rate that exhausts ``shared``.

    Siblings are sorted by saturation point. Assuming that each prefix is saturated gives a
    candidate rate for the rest, and the true rate is the highest of these. Budgets are differences
    of rounded running totals, so they are integers with the correct sum.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    capacity = col("capacity")
    weight = col("weight")
    asc_window = sibling_window.orderBy(capacity / weight, LEVELS[len(parent_keys)])
    desc_window = sibling_window.orderBy(
        (capacity / weight).desc(), desc(LEVELS[len(parent_keys)])
    )
    remaining_budget = col("shared") - _exclusive_running_sum(capacity, asc_window)
    rates = nodes.withColumn(
        "rate",
        remaining_budget / (_exclusive_running_sum(weight, desc_window) + weight),
    )
    allocations = rates.withColumn(
        "due", least(capacity, F.max("rate").over(sibling_window) * weight)
    )
    allocations = allocations.withColumn(
        "end", F.round(F.sum("due").over(asc_window)).cast("long")
    )
    budget = col("end") - lag("end", 1, 0).over(asc_window)
    return allocations.withColumn("budget", least(budget, capacity))


def _compute_draws(
    docs: DataFrame, recipe: Recipe, n_tokens: Column | None
) -> DataFrame:
    if n_tokens is None:
        n_tokens = regexp_count(sanitize_text(), lit(r"[^ \t-\r]+"))
    token_count = greatest(n_tokens.cast("long"), lit(0)).alias("n_tokens")
    doc_sizes = docs.select("doc_id", *_path_columns(recipe), _item_hash(), token_count)
    items = doc_sizes.groupBy("doc_id", *LEVELS, "item").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    items = stored(items.withColumn("leaf", xxhash64(*LEVELS)))
    leaves = items.groupBy(*LEVELS, "leaf").agg(
        F.sum("n_tokens").alias("supply"), count("*").alias("group_size")
    )
    leaves = stored(leaves)
    total = recipe.total_tokens
    if total is None:
        total = round(
            recipe.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    budgets = stored(
        allocate_leaf_budgets(leaves, recipe, total).filter("budget > 0").drop(*LEVELS)
    )

    epochs = sequence(lit(0), expr("(budget - 1) DIV supply"))
    draws = join_salted(items, budgets, "leaf", "item").withColumn(
        "epoch", explode(epochs)
    )
    draws = _with_offsets(
        draws.withColumn("turn", _epoch_sort_key(recipe, col("epoch")))
    )
    remaining_budget = col("budget") - col("token_offset")
    return draws.filter(remaining_budget > 0).select(
        "doc_id",
        *LEVELS,
        "epoch",
        "token_offset",
        "n_tokens",
        least("n_tokens", remaining_budget).alias("tokens_taken"),
        col("budget").alias("leaf_budget"),
        "leaf",
        "turn",
    )


def _with_offsets(draws: DataFrame) -> DataFrame:
    """Add ``token_offset`` with a two-stage running sum, limiting windows to ~sqrt(leaf rows)."""
    fraction = col("turn") / 2.0**64 + 0.5
    sliced = draws.withColumn("slice", floor(fraction * sqrt("group_size")))
    keys = ["leaf", "epoch", "slice"]
    slice_totals = sliced.groupBy(keys).agg(F.sum("n_tokens").alias("tokens"))
    slice_start = _exclusive_running_sum(
        col("tokens"), Window.partitionBy("leaf", "epoch").orderBy("slice")
    )
    offset_in_slice = _exclusive_running_sum(
        col("n_tokens"), Window.partitionBy(keys).orderBy("turn", "item")
    )
    offset = col("epoch") * col("supply") + col("start") + offset_in_slice
    with_slice_start = sliced.join(
        slice_totals.select(*keys, slice_start.alias("start")), keys
    )
    return with_slice_start.withColumn("token_offset", offset)


def _exclusive_running_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return coalesce(F.sum(value).over(preceding_rows), lit(0))


def _path_columns(recipe: Recipe) -> list[Column]:
    domain = _map_lookup(recipe.domains, col("source").cast("string"))
    columns = [domain, col("lang"), col("source")]
    return [
        coalesce(column.cast("string"), lit(UNKNOWN)).alias(level)
        for column, level in zip(columns, LEVELS)
    ]


def _level_weight(recipe: Recipe, depth: int) -> Column:
    weights_by_path = {
        "\0".join(path): float(weight)
        for path, weight in recipe.weights.items()
        if len(path) == depth
    }
    return coalesce(
        _map_lookup(weights_by_path, concat_ws("\0", *LEVELS[:depth])), lit(1.0)
    )


def _map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    entries = [lit(part) for entry in mapping.items() for part in entry]
    return try_element_at(create_map(*entries), key) if entries else lit(None)


def _item_hash() -> Column:
    return xxhash64("doc_id", "text").alias("item")


def _epoch_sort_key(recipe: Recipe, epoch: Column) -> Column:
    """Return the seeded hash that orders items within an epoch."""
    return xxhash64(lit(recipe.seed), epoch, "item")
