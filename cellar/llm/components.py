"""Connected components of a graph given by its edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.llm.skew import join_spread
from cellar.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node that has an edge; the root is the component's smallest node.

    ``edges`` has columns a and b of one orderable type. Nodes hand their
    smallest neighbour to their other neighbours, first to larger ones, then to
    smaller ones, until every component is a star around its root. Rounds grow
    with the logarithm of the size of components, and the number of edges never
    grows. Each round is written out, so a lost executor costs one round. The
    members of a very large component are dealt out, not gathered at its root.
    """
    apart = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars, before = materialize(apart.distinct()), None
    while True:
        seen = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = seen
        ways = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
        larger = join_spread(ways, least, "a", "n", [F.col("b")]).where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b > least").select(
            F.col("b").alias("a"), F.col("least").alias("b"))
        stars = materialize(smaller.unionByName(least.select("a", F.col("least").alias("b"))).distinct())
