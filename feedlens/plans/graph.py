"""Jobs over the retweet graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import graph
from feedlens.operators.influence import influence
from feedlens.operators.sampling import uniform_sample
from feedlens.plans.authors import UNIQUE_POSTS_SQL, _posts
from feedlens.plans.corpus import keyed_sample_sql
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table


def retweet_edges(spark: SparkSession, tables_dir: str, min_weight: int = 2) -> DataFrame:
    """Weighted retweet edges with weight of at least ``min_weight``."""
    return graph.retweet_edges(_posts(spark, tables_dir), min_weight)


def _edges_sql(source: str) -> str:
    return f"""
SELECT p."user".screen_name AS src, p.retweeted_status."user".screen_name AS dst, count(*) AS weight
FROM ({source}) p
WHERE p.retweeted_status IS NOT NULL AND p."user".screen_name IS NOT NULL
  AND p.retweeted_status."user".screen_name IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""


RETWEET_EDGES_SQL = _edges_sql(UNIQUE_POSTS_SQL)


def sampled_retweet_edges(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = 42, min_weight: int = 2) -> DataFrame:
    """Edges of the graph built on a keyed sample of the posts (sample first)."""
    sample = uniform_sample(_posts(spark, tables_dir), fraction, seed)
    return graph.retweet_edges(sample, min_weight)


SAMPLED_RETWEET_EDGES_SQL = _edges_sql(keyed_sample_sql(0.01, 42))


def graph_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that are a source or target of a kept edge."""
    return graph.graph_vertices(graph.retweet_edges(_posts(spark, tables_dir)))


GRAPH_VERTICES_SQL = f"""
WITH e AS ({RETWEET_EDGES_SQL}) SELECT src AS id FROM e UNION SELECT dst FROM e
"""


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept edges leaving each account, highest first."""
    return graph.out_degrees(graph.retweet_edges(_posts(spark, tables_dir)))


OUT_DEGREES_SQL = f"""
WITH e AS ({RETWEET_EDGES_SQL})
SELECT src AS id, count(*) AS out_degree FROM e GROUP BY src ORDER BY out_degree DESC, id
"""


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept edges reaching each account, highest first."""
    return graph.in_degrees(graph.retweet_edges(_posts(spark, tables_dir)))


IN_DEGREES_SQL = f"""
WITH e AS ({RETWEET_EDGES_SQL})
SELECT dst AS id, count(*) AS in_degree FROM e GROUP BY dst ORDER BY in_degree DESC, id
"""


def retweet_graph(spark: SparkSession, posts: DataFrame, fraction: float = 0.01,
                  seed: int = 42, min_weight: int = 2) -> tuple[DataFrame, DataFrame, str]:
    """Build the sampled graph and write its vertex (id) and edge (src, dst, weight)
    tables to a fresh folder; returns the stored tables and the folder."""
    folder = new_work_dir(spark, "retweet_graph")
    edges = graph.retweet_edges(uniform_sample(posts, fraction, seed), min_weight)
    edges.write.parquet(f"{folder}/edges")
    stored_edges = spark.read.parquet(f"{folder}/edges")
    graph.graph_vertices(stored_edges).write.parquet(f"{folder}/vertices")
    return spark.read.parquet(f"{folder}/vertices"), stored_edges, folder


def retweet_graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the sampled retweet graph, after storing its vertex and edge tables."""
    vertices, edges, _ = retweet_graph(spark, _posts(spark, tables_dir))
    return graph.graph_summary(vertices, edges)


RETWEET_GRAPH_SUMMARY_SQL = f"""
WITH e AS ({SAMPLED_RETWEET_EDGES_SQL}),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)
SELECT (SELECT count(*) FROM v) AS vertices, count(*) AS edges,
       count(*) FILTER (WHERE src = dst) AS self_loops, coalesce(sum(weight), 0)::BIGINT AS total_weight
FROM e
"""


def enrich_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph vertices beside their profile rows, most followed first."""
    vertices = graph.graph_vertices(graph.retweet_edges(_posts(spark, tables_dir)))
    return graph.enrich_vertices(vertices, read_table(spark, tables_dir, "user_profiles"))


ENRICH_VERTICES_SQL = f"""
WITH v AS ({GRAPH_VERTICES_SQL})
SELECT v.id, u.lang, u.tweets, u.total_tweets, u.following, u.followers
FROM v JOIN user_profiles u ON u.id = v.id ORDER BY u.followers DESC NULLS LAST, v.id
"""


def retweet_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of the retweet graph by influence: a retweet by an influential account counts more."""
    return influence(graph.retweet_edges(_posts(spark, tables_dir)))
