"""Connected components of a link table, without collecting links anywhere.

Links are turned into stars in rounds. In each round every node points its
larger neighbours, then its smaller ones, at the smallest node it can see.
Minima are found with map-side combining, so a node with very many links is no
burden on one task. Rounds end when no link changes; their number grows with
the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.sources.sinks import written


def _point_at_minimum(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links from each neighbour (and the node) to the node's smallest neighbour.

    ``links`` run from ``high`` to ``low``. ``both_ways`` looks at all
    neighbours and moves the larger ones; else at the smaller ones only.
    """
    seen = links.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if both_ways:
        seen = seen.union(links.select(F.col("low").alias("node"), F.col("high").alias("near")))
    least = seen.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("least", "node").alias("least"))
    moved = seen.join(least, "node")
    if both_ways:
        moved = moved.filter("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.filter("high > low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, in any direction, repeats
    and self-links allowed; links with a NULL end are ignored. Returns
    ``node`` and ``component`` for every node that has a link to another,
    except that the smallest node of a component has no row of its own.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), (a != b).alias("apart"))
    links = written(links.filter("apart").select("high", "low").distinct(), "links")
    state = None
    while True:
        links = written(_point_at_minimum(_point_at_minimum(links, True), False), "links")
        after = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if after == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = after
