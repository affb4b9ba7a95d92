"""Connected components of an undirected edge list, for graphs of any diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``) with the least node it can reach.

    Alternates two steps until the edges stay as they are, which takes a number of rounds that
    grows with the logarithm of the component size, not with its diameter. Large star: each node
    points its larger neighbours to its least neighbour. Small star: each node points its smaller
    neighbours and itself to the least of them. The result is one star per component. Neighbour
    lists are never collected; a hub is a join key with one row on the other side, which adaptive
    execution splits.

    Edges with a null end and self-loops are ignored. Returns ``node``, ``component``; nodes
    without an edge to another node do not appear.
    """
    scratch = Scratch(edges.sparkSession, "components")
    now = scratch.keep(edges.filter(F.col("src") != F.col("dst"))
                       .select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo"))
                       .distinct())
    mark = _fingerprint(now)
    while mark[0]:
        both = now.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(now.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = (both.join(least, "u").filter(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi")
                 .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("m").alias("lo"))
                 .filter(F.col("hi") != F.col("lo")).distinct())
        new = scratch.keep(small)
        scratch.drop(now)
        now, before, mark = new, mark, _fingerprint(new)
        if mark == before:
            break
    return (now.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
            .union(now.select("lo", "lo").distinct()))


def _fingerprint(edges: DataFrame) -> tuple:
    """Count and order-free checksum: equal for equal edge sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first())
