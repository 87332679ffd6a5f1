"""Connected components of a graph that only exists as a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.storage import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``high`` and ``low``: for every linked node but the smallest of its component, that smallest node.

    ``links`` has the node columns ``high`` and ``low`` in any order, with
    repeats and loops allowed.  Each step hooks the neighbours of a node to the
    smallest one among them, first the larger neighbours, then the smaller
    ones; the steps end when nothing changes.  Minima are summed up before the
    shuffle and a node with many links is joined by its key, so skewed
    partitions can be split.
    """
    ordered = links.select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    links = stored(ordered.where("high <> low").distinct(), "components")
    before = _signature(links)
    while before[0]:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.min("low").alias("root"))
        smallest = smallest.select("high", F.least("high", "root").alias("root"))
        larger = both.where("low > high").join(smallest, "high")
        larger = larger.select(F.col("low").alias("high"), F.col("root").alias("low")).distinct()
        roots = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(roots, "high").select(F.col("low").alias("high"), F.col("root").alias("low"))
        links = stored(smaller.where("high <> low").union(roots).distinct(), "components")
        if (now := _signature(links)) == before:
            break
        before = now
    return links
