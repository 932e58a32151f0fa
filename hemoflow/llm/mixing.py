"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. Within a source a document's
expected number of copies follows from the target and from a preference for
documents long enough to carry context. The whole copies are certain. For
what is left, documents are ranked by random odds divided by their inclusion
odds, and the lowest ranks are taken until the target is reached: a sample of
fixed size with unequal probabilities.

The whole decision is a few numbers per source, so it applies to each
document on its own and never needs a join by document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemoflow.llm.columns import documents
from hemoflow.llm.scratch import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
LONG_WORDS = 64
# Relative expected copies of documents below and from LONG_WORDS words.
PREFERENCES = (1.0, 2.0)
# A source's ranks are summed in this many parts, of which one is ordered.
RANK_PARTS = 4096
# After the first cut, the words still missing are filled with smaller documents.
FILLS = 3
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def share_out(items: DataFrame, groups: list[str], weight: str, capacity: str, total: str, name: str) -> DataFrame:
    """Add `name`: each item's share of its group's total by weight, never above its capacity; what
    the full ones leave goes to the others by weight. Weights are positive."""
    order = Window.partitionBy(*groups).orderBy(F.col(capacity) / F.col(weight), weight)
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The rate if exactly the items before this one are full; the true rate is the largest of these.
    rate = (F.col(total) - F.coalesce(F.sum(capacity).over(earlier), F.lit(0.0))) / F.sum(weight).over(later)
    return items.withColumn("_rate", rate).withColumn(
        name, F.least(F.col(capacity), F.max("_rate").over(Window.partitionBy(*groups)) * F.col(weight))
    ).drop("_rate")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The target words of each source, from rows of (source, source_size).

    Weights repeat over the sources in code point order, null last. One row per source, so the
    windows over all sources are small."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(w) for w in weights])
    items = sizes.select(
        "source", "source_size", F.get(cycle, F.pmod(number, F.lit(len(weights)))).alias("_weight"),
        (F.col("source_size") * float(max_copies)).alias("_capacity"),
        F.sum("source_size").over(Window.partitionBy()).cast("double").alias("_total"))
    return share_out(items, [], "_weight", "_capacity", "_total", "target").drop("_weight", "_capacity", "_total")


def _level(size: Column) -> Column:
    return F.when(size < LONG_WORDS, 0).otherwise(1)


def _rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, brought into 0 to 1."""
    random = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) + 0.5) / F.lit(float(1 << 53))
    odds = random / (1 - random) * (1 - chance) / chance
    return odds / (1 + odds)


def _decided(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Join a source's plan to its rows and add `_whole` copies, the `_chance` of one more, and its `_rank`."""
    joined = rows.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    copies = F.coalesce(F.get("rates", _level(F.col("size"))), F.lit(0.0))
    return joined.drop("_source").withColumn("_copies", copies).withColumn(
        "_whole", F.floor(F.col("_copies") + 1e-9)).withColumn(
        "_chance", F.greatest(F.col("_copies") - F.col("_whole"), F.lit(0.0))).withColumn(
        "_rank", F.when((F.col("_chance") > 1e-9) & (F.col("size") > 0), _rank(F.col("doc_id"), F.col("_chance"), seed)))


def _sampled(cuts: list[tuple[Column, Column]]) -> Column:
    """Whether one of the cuts (largest size, first rank not taken) takes the row."""
    taken = [(F.col("size") <= limit) & (F.col("_rank") < cut) for limit, cut in cuts]
    return F.coalesce(reduce(lambda a, b: a | b, taken, F.lit(False)), F.lit(False))


def mixing_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = SEED) -> DataFrame:
    """What each source takes, from rows of (doc_id, source, size): one row per source with its size,
    target, expected copies by length, and the cuts that choose the further copies."""
    levels = sized.where("size > 0").groupBy("source", _level(F.col("size")).alias("level")).agg(
        F.sum("size").alias("level_size"))
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(by_source, weights, max_copies))
    preference = F.get(F.array(*[F.lit(p) for p in PREFERENCES]), F.col("level"))
    shares = share_out(
        levels.join(targets.select(F.col("source").alias("_source"), "target"),
                    F.col("source").eqNullSafe(F.col("_source"))).select(
            "source", "level", "level_size", "target", (preference * F.col("level_size")).alias("_weight"),
            (F.col("level_size") * float(max_copies)).alias("_capacity")),
        ["source"], "_weight", "_capacity", "target", "words")
    rate = F.col("words") / F.col("level_size")
    rates = shares.groupBy(F.col("source").alias("_source")).agg(
        F.array(*[F.max(F.when(F.col("level") == i, rate)) for i in range(len(PREFERENCES))]).alias("rates"))
    plan = stored(targets.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))

    rows = stored(_decided(sized, plan, seed).select("source", "size", "_whole", "_rank"))
    certain = rows.groupBy("source").agg(F.sum(F.col("_whole") * F.col("size")).alias("_words"))
    plan = _with_missing(plan, certain, F.col("target"))
    for fill in range(FILLS):
        cuts = [(F.col(f"limit_{i}"), F.col(f"cut_{i}")) for i in range(fill)]
        state = plan.select(F.col("source").alias("_source"), "missing", *[c for pair in cuts for c in pair])
        open_rows = rows.where("_rank IS NOT NULL").join(state, F.col("source").eqNullSafe(F.col("_source"))).where(
            ~_sampled(cuts) & (F.col("size") <= F.col("missing"))).withColumn(
            "_part", F.floor(F.col("_rank") * RANK_PARTS))
        through = Window.partitionBy("source").orderBy("_part")
        parts = open_rows.groupBy("source", "_part").agg(
            F.sum("size").alias("_size"), F.first("missing").alias("_missing")).withColumn(
            "_through", F.sum("_size").over(through)).where("_through > _missing")
        # The part in which the missing words are reached; only its rows are put in order.
        last = parts.groupBy(F.col("source").alias("_in")).agg(
            F.min(F.struct("_part", (F.col("_through") - F.col("_size")).alias("_before"))).alias("_last"))
        running = F.sum("size").over(Window.partitionBy("source").orderBy("_rank"))
        edge = open_rows.join(last, F.col("source").eqNullSafe(F.col("_in")) & (F.col("_part") == F.col("_last._part")))
        cut = edge.withColumn("_running", running + F.col("_last._before")).where("_running > missing").groupBy(
            F.col("source").alias("_source")).agg(F.min("_rank").alias("_cut"))
        plan = plan.join(cut, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").select(
            *plan.columns, F.col("missing").alias(f"limit_{fill}"), F.coalesce("_cut", F.lit(2.0)).alias(f"cut_{fill}"))
        plan = stored(plan)
        new = (F.col(f"limit_{fill}"), F.col(f"cut_{fill}"))
        state = plan.select(F.col("source").alias("_source"), *[c for pair in [*cuts, new] for c in pair])
        taken = rows.join(state, F.col("source").eqNullSafe(F.col("_source"))).groupBy("source").agg(
            F.sum(F.when(_sampled([new]) & ~_sampled(cuts), F.col("size")).otherwise(0)).alias("_words"))
        plan = _with_missing(plan, taken, F.col("missing"))
    return plan.drop("missing")


def _with_missing(plan: DataFrame, words: DataFrame, wanted: Column) -> DataFrame:
    taken = words.select(F.col("source").alias("_source"), "_words")
    left = (wanted - F.coalesce("_words", F.lit(0))).alias("missing")
    kept = [c for c in plan.columns if c != "missing"]
    return stored(plan.join(taken, F.col("source").eqNullSafe(F.col("_source")), "left").select(*kept, left))


def with_copies(sized: DataFrame, plan: DataFrame, seed: int = SEED) -> DataFrame:
    """Add to rows of (doc_id, source, size, ...) how many `copies` of each the mix takes."""
    cuts = [(F.col(f"limit_{i}"), F.col(f"cut_{i}")) for i in range(FILLS)]
    decided = _decided(sized, plan, seed)
    return decided.withColumn("copies", (F.col("_whole") + _sampled(cuts).cast("int")).cast("int"))


def mix_report(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document: doc_id, size, source_size, target and taken, in words.

    A source's taken words end below its target by less than its smallest documents left out. Null
    texts have no words; the null source is a source of its own. Rows that share a `doc_id` within a
    source and have the same length class are taken or left together."""
    sized = stored(documents(docs, "doc_id", "source", "text").select(
        "doc_id", "source", n_words(F.col("text")).alias("size")))
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame) -> DataFrame:
    """The mixed corpus: all columns of `docs`, each document as often as the mix takes it."""
    sized = documents(docs, "doc_id", "source", "text").select(
        "doc_id", "source", n_words(F.col("text")).alias("size"))
    plan = mixing_plan(stored(sized))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id"), F.col("source"),
                        n_words(F.col("text")).alias("size"))
    return with_copies(whole, plan).where("copies > 0").select(
        "row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
