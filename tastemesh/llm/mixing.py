"""Mix sources to target weights, to the exact word, in built-in functions only.

A source's budget is some whole epochs and a remainder. Its documents get hash-random keys, and
prefix sums of their sizes in key order locate the one key at which the remainder runs out. Only
keys and sizes are sorted. Each text then compares its key with that cut, wherever it lies.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    to_json,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tastemesh.llm.text import (
    nested_literal,
    count_matches,
    truncate_words,
    other_columns,
    text_of,
)
from tastemesh.operators.groups import with_window_columns
from tastemesh.operators.joins import lookup_join
from tastemesh.runtime.limits import Limits
from tastemesh.runtime.scratch import materialize, measure_size

# Adds a ``weight`` to a table with one row per ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_MIN_RANGES = 256
_ADDED_COLUMNS = ["size", "source_size", "target", "taken"]


@dataclass(frozen=True)
class MixSettings:
    """How much a mix takes.

    Attributes:
        share: The size of the mix, as a multiple of the size of all documents.
        max_epochs: The most that a source gives, as a multiple of its own size.
        seed: Chooses the documents of each source's last, partial epoch.
    """

    share: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if not (0 <= self.share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError(
                "The share can't be negative, and the epochs must be positive."
            )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Weights by the name of the source. Other sources, and the null one, get ``default``."""
    named = try_element_at(nested_literal(weights, "map<string, double>"), "source")
    return lambda sources: sources.withColumn("weight", coalesce(named, lit(default)))


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Weights dealt again and again to the sources in code point order, the null source last."""

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = with_window_columns(sources, [], order=[asc_nulls_last("source")])
        place = ((col("position") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", nested_literal(list(cycle), "array<double>")[place]
        )

    return weigh


def allocate_mix(
    documents: DataFrame,
    weights: WeightFunction,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> DataFrame:
    """Decide how much of each document the mix takes.

    Each source's ``taken`` adds up to its ``target``, rounded to a whole number. Null is a source
    like any other. A null or blank text has size 0, and a null or negative weight counts as 0.
    Rows that share a ``doc_id``, or have none, share a key and are ordered by their content, so
    reruns agree. An empty table gives an empty result, and columns with the name of an added one
    are replaced.

    Args:
        documents: ``doc_id, source, text``. They are read three times, but not shuffled unless the
            sources are too many to broadcast.
        weights: The sources' weights.
        settings: The size of the mix and the limit on repeats.
        size: Each document's number of tokens. By default, its words are counted.

    Returns:
        The documents with ``size``, their source's ``source_size`` and ``target``, and ``taken``,
        which counts repeats.
    """
    size = (
        count_matches(text_of())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    # Unlike a null, a struct that holds a null finds its equal in a join.
    origin = struct(col("source").alias("source")).alias("origin")
    key = xxhash64("doc_id", lit(settings.seed)).alias("key")
    sizes = materialize(documents.groupBy(origin, key).agg(F.sum(size).alias("size")))
    cuts = _compute_source_cutoffs(
        sizes, _compute_source_targets(sizes, weights, settings)
    )

    keyed = documents.select(struct("*").alias("row"), origin, key, size.alias("size"))
    planned = lookup_join(keyed, cuts, ["origin"])
    at_cut = col("key").eqNullSafe(col("cut"))
    clear = planned.filter(~at_cut).withColumn("extra", expr("if(key < cut, size, 0)"))
    by_content = [xxhash64(to_json("row"))]
    tied = with_window_columns(
        planned.filter(at_cut), ["origin"], order=by_content, running_sum="size"
    )
    tied = tied.withColumn(
        "extra", expr("greatest(0, least(size, left_at_cut - sum_before))")
    )

    taken = expr("epochs * size + extra")
    decided = clear.unionByName(tied.select(clear.columns)).withColumn("taken", taken)
    kept = (
        col("row")[name].alias(name)
        for name in other_columns(documents, _ADDED_COLUMNS)
    )
    return decided.select(*kept, *_ADDED_COLUMNS)


def mix(
    documents: DataFrame, weights: WeightFunction, settings: MixSettings = MixSettings()
) -> DataFrame:
    """The mixed corpus: each document once for every ``epoch``, from 0, that takes it.

    At most one text per source is cut short, after the word that fills the budget. Texts without
    words add nothing and are left out. The other columns and rules are those of `allot`, and a
    column ``epoch`` is replaced.
    """
    allotted = allocate_mix(documents, weights, settings)
    copies = expr("if(taken = 0, array(), sequence(0, int((taken - 1) div size)))")
    repeated = allotted.withColumn("epoch", explode(copies))
    left = expr("taken - epoch * size")
    text = when(left < col("size"), truncate_words(text_of(), left)).otherwise(
        col("text")
    )
    return repeated.withColumn("text", text)


def _compute_source_targets(
    sizes: DataFrame, weights: WeightFunction, settings: MixSettings
) -> DataFrame:
    """Share the mix by weight, and share again what the sources at their limit can't give."""
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        weights(totals.select("*", "origin.source")).select(
            "origin",
            "source_size",
            greatest(col("weight").cast("double"), lit(0.0)).alias("weight"),
            (col("source_size") * float(settings.max_epochs)).alias("most"),
        )
    )
    weight, most = col("weight"), col("most")
    level = 0.0
    while True:
        full = weight * level >= most
        unshared = F.sum("source_size") * settings.share - F.sum(
            when(full, most).otherwise(0)
        )
        raised = sources.agg(try_divide(unshared, F.sum(when(~full, weight)))).first()[
            0
        ]
        if raised is None or raised <= level:
            target = least(weight * level, most).alias("target")
            return sources.select("origin", "source_size", target)
        level = raised


def _compute_source_cutoffs(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Each source's whole ``epochs``, the key at which the rest is ``cut``, and what is left."""
    budgets = targets.withColumn("budget", F.round("target").cast("long")).selectExpr(
        "origin",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remainder",
    )
    # Keys are uniform, so their leading bits cut even the largest source into equal ranges.
    ranges = max(
        _MIN_RANGES, measure_size(sizes).rows / Limits.of(sizes.sparkSession).group_rows
    )
    ranged = sizes.withColumn(
        "range", shiftright("key", 64 - math.ceil(math.log2(ranges)))
    )
    totals = ranged.groupBy("origin", "range").agg(F.sum("size").alias("size"))
    last_range = _find_cutoff_rows(totals.join(budgets, "origin"), "range")
    within = lookup_join(ranged, last_range, ["origin", "range"], even_keys=True)
    last_key = _find_cutoff_rows(within, "key").toDF("origin", "cut", "left_at_cut")
    return budgets.join(last_key, "origin", "left")


def _find_cutoff_rows(rows: DataFrame, order: str) -> DataFrame:
    """Each source's row in which the prefix sums pass the ``remainder``, and what is left of it."""
    earlier = (
        Window.partitionBy("origin")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left = col("remainder") - coalesce(F.sum("size").over(earlier), lit(0))
    found = rows.withColumn("remainder", left).filter(
        "remainder >= 0 AND remainder < size"
    )
    return found.select("origin", order, "remainder")
