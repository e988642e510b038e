"""Connected components of a link table, found by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesync.session import materialize


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point nodes at the least node they touch: their larger neighbours, or themselves and smaller ones."""
    sides = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    if large:
        sides = sides.unionByName(sides.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = sides.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("m"))
    joined = sides.join(least, "u")
    if large:
        moved = joined.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` for every node of ``links`` (``a``, ``b``) that isn't its own root.

    The root is the least node of the component.  Every step is written out, so a lost
    executor repeats one step only; the number of steps grows with the logarithm of the
    component size.
    """
    links = materialize(links.select("a", "b").filter("a <> b").distinct(), "links")
    state = None
    while True:
        links = materialize(_star(_star(links, large=True), large=False), "stars")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = found
