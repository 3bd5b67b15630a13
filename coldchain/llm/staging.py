"""Intermediate tables and connected groups, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.session import new_run_dir


def staged(df: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """Write the rows as Parquet in the shared folder and read them back.

    Cuts the plan, so a lost executor costs only its own tasks, and later steps read the rows
    instead of making them again.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(links: DataFrame) -> DataFrame:
    """Groups of ids that links (columns a and b) join directly or through others.

    Returns id and component, the smallest id of its group, for every id in a link to another id.
    Links alternately move to the smallest neighbour of each id (large star and small star) until
    every id hangs on the smallest of its group. Each round joins on ids with aggregated minima,
    so an id with very many links is never gathered in one task.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a")
        links = staged(moved.select("a", F.col("m").alias("b")).union(moved.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct(), "links")
