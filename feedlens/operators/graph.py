"""The retweet graph: weighted edges, vertices, degrees and profile enrichment.

Vertices are ``id`` and edges ``src, dst, weight``, the column names graph
libraries expect, so the tables can be handed to one unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.operators.posts import unique_fields


def retweet_edges(posts: DataFrame, min_weight: int = 2) -> DataFrame:
    """One edge from retweeter to original author, weighted by the number of retweets;
    pairs below ``min_weight`` are dropped, self-loops stay. Expects raw posts."""
    rts = unique_fields(posts, src="user.screen_name", dst="retweeted_status.user.screen_name")
    rts = rts.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = rts.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    return pairs.where(F.col("weight") >= F.lit(min_weight))


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Every account that is a source or target of an edge, once; one scan of edges."""
    ids = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.distinct()


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edges leaving each account, ignoring weight, highest first."""
    out = edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    return out.orderBy(F.col("out_degree").desc(), F.col("id").asc())


def in_degree_tallies(edges: DataFrame) -> DataFrame:
    """Unordered in-degree per account."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edges reaching each account, ignoring weight, highest first."""
    return in_degree_tallies(edges).orderBy(F.col("in_degree").desc(), F.col("id").asc())


def graph_summary(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Vertex and edge counts, self-loops and total weight, as one row."""
    e = edges.agg(F.count(F.lit(1)).alias("edges"),
                  F.count_if(F.col("src") == F.col("dst")).alias("self_loops"),
                  F.coalesce(F.sum("weight"), F.lit(0)).cast("bigint").alias("total_weight"))
    n_vertices = vertices.select(F.count(F.lit(1))).scalar()
    return e.select(n_vertices.alias("vertices"), "edges", "self_loops", "total_weight")


def enrich_vertices(vertices: DataFrame, profiles: DataFrame) -> DataFrame:
    """Vertices beside their profile rows (exact id match), most followed first; a
    vertex without a profile is dropped, one with two rows appears twice."""
    joined = vertices.join(profiles, "id", "inner")
    return joined.select("id", "lang", "tweets", "total_tweets", "following", "followers") \
        .orderBy(F.col("followers").desc_nulls_last(), F.col("id").asc())


def influencer_report(retweet_tally: DataFrame, in_degree: DataFrame,
                      profiles: DataFrame) -> DataFrame:
    """Most retweeted accounts with their in-degree (0 when absent) and the largest
    follower count their profiles report."""
    followers = profiles.groupBy("id").agg(F.max("followers").alias("followers"))
    deg = in_degree.withColumnRenamed("id", "screen_name")
    out = (retweet_tally.join(deg, "screen_name", "left")
           .join(followers, retweet_tally.screen_name == followers.id, "left"))
    return out.select("screen_name", "retweeted",
                      F.coalesce(F.col("in_degree"), F.lit(0)).cast("bigint").alias("in_degree"),
                      "followers").orderBy(F.col("retweeted").desc(), F.col("screen_name").asc())
