"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicpulse.llm.tables import forget, stored


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Replace links so that the neighbours of every node hang from its smallest one.

    ``links`` holds (child, parent) with parent < child.  Both ways, larger
    neighbours of a node move to its smallest neighbour; one way, the smaller
    ones do.  Either step keeps the components.
    """
    if both_ways:
        sides = links.union(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        least = sides.groupBy("child").agg(F.least("child", F.min("parent")).alias("least"))
        moved = sides.where("parent > child").join(least, "child").select(F.col("parent").alias("child"), F.col("least").alias("parent"))
    else:
        least = links.groupBy("child").agg(F.min("parent").alias("least"))
        joined = links.join(least, "child")
        moved = joined.select("child", F.col("least").alias("parent")).union(
            joined.where("parent <> least").select(F.col("parent").alias("child"), F.col("least").alias("parent")))
    return moved.distinct()


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that has a link; the component is its smallest id.

    Links to itself and repeated links don't matter.  Alternates two steps
    that pull every chain towards its smallest id until nothing changes, which
    takes a number of rounds logarithmic in the size of the largest component.
    """
    now = stored(links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where("child <> parent").distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        last, now = now, stored(_hang(_hang(now, both_ways=True), both_ways=False), "links")
        forget(last)
    roots = now.select(F.col("parent").alias("id"), F.col("parent").alias("component")).distinct()
    return now.select(F.col("child").alias("id"), F.col("parent").alias("component")).union(roots)
