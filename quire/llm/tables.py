"""Steps that several corpus jobs share: reading tables, stored intermediates, ranks, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.workspace import stored

SALTS = 16
BROADCAST_ROWS = 1_000_000  # narrow rows of one broadcast at most, some tens of MB


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """`df`, a stored table of narrow rows, marked for broadcast if it has `BROADCAST_ROWS` rows at most."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def ranked_within(df: DataFrame, keys: list[str], tie: list[str], rank: str, spread_over: list[str] = ()) -> DataFrame:
    """Add `rank`, a gapless row number from 0 within `keys`, ordered by `spread_over` first.

    No task gets all rows of a hot key: rows are numbered within (keys,
    spread_over, salt), where the salt comes from the `tie` columns, and start
    from the number of rows in the cells before, which is a table of counts.
    """
    cell = [*keys, *spread_over, "_salt"]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*tie), F.lit(SALTS)).cast("int"))
    before = Window.partitionBy(*keys).orderBy(*spread_over, "_salt").rowsBetween(Window.unboundedPreceding, -1)
    counts = salted.groupBy(*cell).agg(F.count("*").alias("_n"))
    counts = counts.select(*[F.col(c).alias(f"_cell_{c}") for c in cell], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    own = F.row_number().over(Window.partitionBy(*cell).orderBy(*tie)) - 1
    matches = [F.col(c).eqNullSafe(F.col(f"_cell_{c}")) for c in cell]
    joined = salted.withColumn("_own", own).join(counts, matches, "left")
    return joined.withColumn(rank, F.col("_before") + F.col("_own")).drop(*counts.columns, "_own", "_salt")


def connected(edges: DataFrame, name: str = "links") -> DataFrame:
    """Connected components of the undirected `edges(a, b)`, as `(id, component)`.

    `component` is the smallest id reachable; ids without an edge to another
    id are absent. Every round points each node's larger neighbours, then the
    node and its smaller ones, at the smallest neighbour, until all edges are
    stars around their component's smallest id. Both steps are aggregates and
    joins, so a hub's edges may lie in many tasks.
    """

    def toward_smallest(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return smallest, pairs.join(smallest, "u")

    def fingerprint(stars: DataFrame):
        return stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v")
    edges = stored(edges.distinct(), name)
    seen = fingerprint(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        _, near = toward_smallest(both)
        large = near.where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
        smallest, near = toward_smallest(large)
        small = near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(), name)
        now = fingerprint(edges)
        if now == seen:
            break
        seen = now
    members = edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
