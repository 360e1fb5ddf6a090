"""Mix document sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order, as often as the mix may
repeat them. A queued copy finishes at a virtual time: the source's words up to
and including it, divided by the source's target. Taking copies by ascending
finish time until the word budget is spent serves every source in proportion to
its target, wherever the queue is cut.

Running totals are split: the shuffled order is cut into ranges of some
thousand documents, range totals are summed first, and only then are totals
built inside each range. No task sees a whole source. What the mix takes from a
source is always the head of its queue, so the decision is one small row per
source (how far each round of its queue is taken), and the texts are not moved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.sources.sinks import written

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 2_000


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    totals: DataFrame, weights: Sequence[float], budget_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Sources by code point, NULL last, take the ``weights`` in turn and share
    ``budget_share`` times all words in proportion. No target exceeds
    ``max_repeats`` times its source; what is over goes to the others by weight.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = totals.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    sources = sources.withColumn("cap", F.col("source_size") * float(max_repeats))
    # Sources fill up in the order of cap by weight. Level: budget per weight for those not yet full.
    fills = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    budget = F.sum("source_size").over(whole) * float(budget_share)
    sources = sources.withColumn(
        "level", (budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    return sources.withColumn(
        "target", F.least("cap", F.coalesce(open_level.over(whole)["level"] * F.col("weight"), "cap"))
    ).select("source", "source_size", "target")


def _queue_heads(queue: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """One row per source: its target and ``heads``, the last place taken in each round of its queue."""
    n_ranges = max(1, queue.count() // RANGE_ROWS)
    width = 2.0**64 / n_ranges
    queue = queue.withColumn("range", F.floor((F.col("place") + 2.0**63) / width))
    # Words of the source ahead of each range, then ahead of each document inside its range.
    ranges = queue.groupBy("source", "range").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("ahead", F.coalesce(F.sum("words").over(ahead), F.lit(0))).drop("words")
    ranges = ranges.join(targets, ranges["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    same = queue["source"].eqNullSafe(ranges["source"]) & (queue["range"] == ranges["range"])
    inside = Window.partitionBy("source", "range").orderBy("place")
    served = queue.join(ranges, same).drop(ranges["source"], ranges["range"])
    served = served.withColumn("served", F.col("ahead") + F.sum("size").over(inside))
    rounds = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    copies = served.filter("size > 0").select("source", "place", "size", "served", "source_size", "target", rounds.alias("round"))
    copies = copies.withColumn("finish", (F.col("round") * F.col("source_size") + F.col("served")) / F.col("target"))
    copies = written(copies.select("source", "place", "size", "round", "finish"), "mix-queue")
    return _heads_until(copies, _last_finish(copies, targets, n_ranges), max_repeats)


def _last_finish(copies: DataFrame, targets: DataFrame, n_ranges: int) -> float:
    """The latest finish time at which all copies finished so far fit the budget.

    Finish times are cut into ranges; only the range where the budget runs out is sorted.
    """
    span = F.least(F.floor(F.col("finish") * n_ranges), F.lit(4 * n_ranges))
    copies = copies.withColumn("span", span)
    until = Window.orderBy("span")
    spans = copies.groupBy("span").agg(F.sum("size").alias("words")).withColumn("until", F.sum("words").over(until))
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    # Rounding in the targets must not cost the copy that fills the budget exactly.
    budget *= 1 + 1e-12
    over = spans.filter(F.col("until") > budget).orderBy("span").first()
    if over is None:
        return float("inf")
    total = F.sum("size").over(Window.orderBy("finish")) + (over["until"] - over["words"])
    tail = copies.filter(F.col("span") == over["span"]).select("finish", total.alias("total"))
    last = tail.filter(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return over["span"] / n_ranges - 1e-12 if last is None else last


def _heads_until(copies: DataFrame, last: float, max_repeats: int) -> DataFrame:
    taken = copies.filter(F.col("finish") <= last)
    heads = [F.max(F.when(F.col("round") == i, F.col("place"))) for i in range(max_repeats)]
    return taken.groupBy("source").agg(F.array(*heads).alias("heads"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 7,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns its columns with
    ``size`` (words), ``source_size``, ``target`` (of its source) and ``taken``
    (words taken, repeats counted: a multiple of ``size`` up to ``max_repeats``).
    Columns of these names are replaced.

    NULL texts and texts without words have size 0 and nothing is taken from
    them. A NULL source is a source of its own. Rows with the same ``doc_id``
    and text share a place in the queue and are taken together. The order
    depends on the ids and the seed alone, so reruns agree.
    """
    own = ["size", "source_size", "target", "taken"]
    docs = docs.drop(*own)
    place = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    queue = written(docs.select("source", place.alias("place"), word_count(F.col("text")).alias("size")), "mix-sizes")
    totals = queue.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(totals, weights, budget_share, max_repeats), "mix-targets")
    heads = _queue_heads(queue, targets, max_repeats)
    plan = targets.join(heads, targets["source"].eqNullSafe(heads["source"]), "left").drop(heads["source"])
    plan = written(plan, "mix-plan")
    rounds = F.aggregate(
        F.coalesce(plan["heads"], F.array().cast("array<bigint>")),
        F.lit(0).cast("long"),
        lambda n, head: n + F.coalesce((place <= head).cast("long"), F.lit(0)),
    )
    mixed = docs.join(plan, docs["source"].eqNullSafe(plan["source"]), "left").select(
        *[docs[c] for c in docs.columns], word_count(docs["text"]).alias("size"), plan["source_size"], plan["target"], rounds.alias("taken")
    )
    return mixed.withColumn("taken", F.col("size") * F.col("taken"))
