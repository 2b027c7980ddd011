"""Connected components of an edge table, and intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from cabtrail.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written below the shared checkpoint folder and read back.

    Cuts the lineage: later steps read the files and survive a lost executor.
    """
    path = scratch_path(df.sparkSession, "corpus", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Maps every ``node`` of the edges ``(a, b)`` to ``component``, the least node it can reach.

    Each link points from a node to a smaller one.  A round moves every link on
    to the least node that its target points at, then ties all targets of a
    node to the least of them, until nothing changes.  The number of rounds
    grows with the logarithm of the longest path.  Edges with a null end and
    loops are ignored; nodes without an edge do not appear.
    """

    def kept(rows: DataFrame) -> tuple[DataFrame, dict]:
        seen = Observation()
        digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("digest")
        return stored(rows.distinct().observe(seen, F.count(F.lit(1)).alias("n"), digest), "edges"), seen.get

    links, now = kept(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while now != before:
        before = now
        least = links.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("next"))
        moved = links.join(least, "b", "left").select("a", F.coalesce("next", "b").alias("b"))
        tied = moved.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        links, now = kept(tied.selectExpr("inline(array(struct(a, least AS b), struct(b AS a, least AS b)))").where("a <> b"))
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def deal_families(members: DataFrame, most: int) -> DataFrame:
    """Columns ``id`` and ``block``: who is compared with whom, from (``id``, ``size``, ``component``).

    A family whose sizes add up to ``most`` or less is one block.  A larger one
    is cut into parts, and every two parts form a block, so that any two
    members meet in at least one task of bounded size.
    """
    parts = members.groupBy("component").agg(F.ceil(F.sum("size") * 2 / most).cast("int").alias("parts"))
    parts = parts.withColumn("parts", F.when(F.col("parts") > 2, F.col("parts")).otherwise(1))
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: (k != own) | (F.col("parts") == 1))
    pair = F.transform(others, lambda k: F.concat_ws(":", "component", F.least(k, own), F.greatest(k, own)))
    return members.join(parts, "component").select("id", F.explode(pair).alias("block"))
