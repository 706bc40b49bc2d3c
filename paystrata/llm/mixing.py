"""Weighted source mixing using deterministic hash-based sampling.

Each document gets a sampling hash (``draw``). A source contributes all its documents for as many
full epochs as its target allows, plus one more copy of those whose hash is below a threshold. The
threshold comes from a histogram of document sizes by hash prefix, in which only the boundary bucket
is refined further.

Documents are never sorted. Samples are nested as the budget grows, so a larger mix always contains
a smaller one.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from paystrata.llm.documents import text_or_empty, word_count
from paystrata.llm.staging import store
from paystrata.operators.joins import join_parent
from paystrata.operators.ranking import rank_all
from paystrata.operators.skew import find_hot_keys

_DRAW_BITS = 60
_BUCKET_BITS = 12


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    return array(*map(lit, weights))[((col("position") - 1) % len(weights)).cast("int")]


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up weights by source name, using ``default`` for unlisted sources."""
    cases = (when(col("source") == name, weight) for name, weight in weights.items())
    return coalesce(*cases, lit(default))


def share_of_corpus(ratio: float) -> Column:
    """Express a budget as a multiple of the total corpus size."""
    return col("corpus_size") * ratio


def measure(docs: DataFrame, size: Column | None = None, seed: int = 0) -> DataFrame:
    """Materialize the inputs of a mix plan: ``doc_id``, ``source``, ``size`` and ``draw``.

    ``size`` defaults to the word count. A null text or size counts as 0.
    """
    size = (
        word_count(text_or_empty())
        if size is None
        else greatest(size.cast("long"), lit(0))
    )
    return store(
        docs.select("doc_id", "source", size.alias("size"), _sampling_hash(seed)),
        "sizes",
    )


def plan_mix(
    sizes: DataFrame, weight: Column, budget: Column | float, max_epochs: float = 1.0
) -> DataFrame:
    """Compute ``source_size``, ``target``, full ``epochs`` and ``threshold`` for each source.

    The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source size, and the excess is redistributed to the other sources by weight. A source's sampled
    size differs from its target by at most half a document plus half a word.

    Null is treated as a regular source. A source with zero size or weight contributes nothing. Rows
    with the same id and text share a hash, so they are sampled as one large document.
    """
    targets = store(_compute_targets(sizes, weight, lit(budget), max_epochs), "targets")
    target_size = F.round("target").cast("long")
    source_size = nullif("source_size", lit(0))
    epoch_plan = targets.withColumns(
        {
            "epochs": call_function("div", target_size, source_size),
            "need": target_size % source_size,
        }
    )
    thresholds = _compute_sampling_thresholds(
        sizes, epoch_plan.filter(col("need") > 0).select("source", "need")
    )
    plan = join_parent(epoch_plan.drop("need"), thresholds, ["source"], "left")
    return store(plan.fillna(0, ["epochs", "threshold"]), "mix-plan")


def standard_plan(sizes: DataFrame) -> DataFrame:
    """Build the default plan: cyclic weights 3, 1, 2; 150% of the corpus; at most two epochs."""
    return plan_mix(
        sizes, cyclic_weights([3, 1, 2]), share_of_corpus(1.5), max_epochs=2
    )


def allocate_copies(sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row's source size and target, ``copies`` and total sampled size (``taken``)."""
    return _join_plan(sizes, plan).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * col("copies")).alias("taken"),
        "copies",
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each row once per planned copy, adding or replacing a zero-based ``epoch`` column.

    ``seed`` must match the seed passed to ``measure``.
    """
    joined = _join_plan(
        docs.select(struct("*").alias("doc"), "source", _sampling_hash(seed)), plan
    )
    epochs = explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    doc_cols = [
        col("doc")[name].alias(name) for name in docs.columns if name.lower() != "epoch"
    ]
    return joined.filter(col("copies") > 0).select(*doc_cols, epochs)


def _sampling_hash(seed: int) -> Column:
    doc_hash = xxhash64(lit(seed), "doc_id", text_or_empty())
    return shiftrightunsigned(doc_hash, 64 - _DRAW_BITS).alias("draw")


def _join_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = join_parent(df, plan, ["source"], hot=find_hot_keys(df, "source", "draw"))
    extra_copy = (col("draw") < col("threshold")).cast("long")
    return joined.withColumn("copies", col("epochs") + extra_copy)


def _compute_targets(
    sizes: DataFrame, weight: Column, budget: Column, max_epochs: float
) -> DataFrame:
    """Allocate the budget by water-filling: each source gets ``min(cap, level * weight)``.

    Sources saturate in order of ``cap / weight``. Treating any prefix as saturated and dividing the
    remaining budget by weight gives a lower bound on the level. The bound is exact for one prefix,
    so the level is the maximum over all prefixes.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = rank_all(
        sources, [asc_nulls_last("source")], {"corpus": col("source_size")}
    )
    weight = greatest(weight.cast("double"), lit(0.0))
    sources = sources.withColumnRenamed("corpus_total", "corpus_size").select(
        "source",
        "source_size",
        weight.alias("weight"),
        when(weight > 0, col("source_size") * float(max_epochs))
        .otherwise(0.0)
        .alias("cap"),
        budget.cast("double").alias("budget"),
    )
    cap, weight = col("cap"), col("weight")
    ranked = rank_all(
        sources, [try_divide(cap, weight), "source"], {"full": cap, "out": weight}
    )
    remaining_budget = col("budget") - (col("full") - cap)
    remaining_weight = col("out_total") - col("out") + weight
    level = (
        ranked.filter(weight > 0)
        .agg(F.max(remaining_budget / remaining_weight))
        .first()[0]
        or 0.0
    )
    return ranked.select(
        "source", "source_size", least(cap, weight * level).alias("target")
    )


def _compute_sampling_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find the hash threshold that brings each source's sampled size closest to its ``need``."""
    hot_keys = find_hot_keys(sizes, "source", "draw")
    sampling_hash = col("draw")
    remainder = col("need")
    size = col("size")
    unresolved = remainders.withColumns({"low": lit(0), "high": lit(2**_DRAW_BITS)})
    resolved = []
    for shift in reversed(range(0, _DRAW_BITS, _BUCKET_BITS)):
        candidates = join_parent(
            sizes.filter(size > 0), unresolved, ["source"], hot=hot_keys
        )
        histogram = (
            candidates.filter(sampling_hash.between(col("low"), col("high")))
            .groupBy("source", "need", shiftright(sampling_hash, shift).alias("bucket"))
            .agg(
                F.sum(size).alias("size"),
                F.min(sampling_hash).alias("low"),
                F.max(sampling_hash).alias("high"),
            )
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source").orderBy("bucket")) - size
        )
        boundaries = histogram.withColumn("need", remainder - preceding_size).filter(
            (remainder >= 0) & (remainder < size)
        )
        boundaries = store(boundaries, "boundaries")
        resolved.append(boundaries.filter("low = high"))
        unresolved = boundaries.filter("low < high").select(
            "source", "need", "low", "high"
        )
        if unresolved.isEmpty():
            break
    threshold = col("low") + (2 * remainder >= size).cast("long")
    return reduce(DataFrame.union, resolved).select(
        "source", threshold.alias("threshold")
    )
