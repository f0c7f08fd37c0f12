"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poolscope.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for every node that is not a root.

    ``links`` has two columns of long ids. Alternately, every node hands its larger and
    then its smaller neighbours on to the smallest of them, until all links lead straight
    to a root; a path of n links takes about log n steps. Each step writes its links to
    the shared folder, and only a flag comes back to Spark's driver.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    down = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    while not down.join(down.select(F.col("u").alias("v")), "v", "left_semi").isEmpty():
        both = down.union(down.select(F.col("v"), F.col("u")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        # a node without smaller neighbours is its neighbours' lowest already
        large = stored(large.distinct(), "links")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v")
        down = stored(small.union(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return down.select(F.col("u").alias("node"), F.col("v").alias("root"))
