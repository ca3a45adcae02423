"""Graph jobs over adjacency text lines: edges, degrees, and hop distances.

A line is a vertex id followed by its out-neighbour ids, separated by single
spaces; a vertex may span several lines.  Empty tokens from trailing or
doubled blanks are not neighbours unless ``count_blank`` asks for the raw
token count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.bfs import bfs_distances, bfs_levels
from strata.operators.influence import influence
from strata.operators.triangles import triangle_counts
from strata.session import checkpoint_root
from strata.sources.files import read_table


def _tokens(column: str = "value"):
    return F.filter(F.split(F.col(column), " "), lambda t: t != "")


def graph_edges(lines: DataFrame, column: str = "value") -> DataFrame:
    """One ``src, dst`` row per neighbour token; a vertex with none gives ``dst`` null."""
    toks = _tokens(column)
    return (lines.select(toks.alias("t")).filter(F.size("t") > 0)
            .select(F.col("t")[0].cast("bigint").alias("src"),
                    F.explode_outer(F.slice("t", 2, F.size("t"))).alias("d"))
            .select("src", F.col("d").cast("bigint").alias("dst")))


def graph_degree(lines: DataFrame, count_blank: bool = False, column: str = "value") -> DataFrame:
    """Neighbour tokens per vertex summed over its lines (not a distinct count)."""
    toks = _tokens(column)
    neighbours = (F.size(F.split(F.col(column), " ")) - 1) if count_blank else (F.size(toks) - 1)
    return (lines.filter(F.size(toks) > 0)
            .groupBy(toks[0].cast("bigint").alias("id"))
            .agg(F.sum(neighbours).cast("bigint").alias("connections")))


def _names(names: DataFrame) -> DataFrame:
    return names.select(F.col("hero_id").alias("id"), "name")


def graph_most_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """The vertex with the most connections (ties: smallest id) and its name."""
    top = degrees.orderBy(F.col("connections").desc(), F.col("id").asc()).limit(1)
    return top.join(_names(names), "id", "left").select("id", "connections", "name")


def graph_with_degree(degrees: DataFrame, degree: int = 1) -> DataFrame:
    """Vertices with exactly ``degree`` connections."""
    return degrees.filter(F.col("connections") == degree)


def graph_least_connected(degrees: DataFrame, names: DataFrame) -> DataFrame:
    """All named vertices at the minimum degree (the minimum is over all vertices).

    The degrees are written once to the checkpoint folder, since both the
    minimum and the filter read them.
    """
    checkpoint_root(degrees.sparkSession)
    degrees = degrees.checkpoint(eager=True)
    lowest = degrees.agg(F.min("connections")).scalar()
    return (degrees.filter(F.col("connections") == lowest)
            .join(_names(names), "id").select("id", "connections", "name"))


def graph_distances(edges: DataFrame, source: int, max_depth: int = 10) -> DataFrame:
    """Least hop count from ``source`` to each vertex reached within ``max_depth``."""
    return bfs_distances(edges, source, max_depth)


def graph_separation(edges: DataFrame, source: int, target: int, max_depth: int = 10) -> DataFrame:
    """One row: the target's distance (null if beyond ``max_depth``) and the number of
    edge rows, duplicates counted, from the previous level into the target."""
    one_row = edges.agg(F.count(F.lit(1)).alias("_n"))
    if source == target:
        return one_row.select(F.lit(0).cast("int").alias("distance"), F.lit(0).cast("bigint").alias("directions"))
    levels = bfs_levels(edges, source, max_depth, stop_at=target)
    depth = len(levels) - 1
    last = levels[-1]
    if depth == 0 or last.filter(F.col("id") == target).isEmpty():
        return one_row.select(F.lit(None).cast("int").alias("distance"), F.lit(0).cast("bigint").alias("directions"))
    previous = levels[depth - 1].select(F.col("id").alias("src"))
    into = edges.filter(F.col("dst") == target).join(previous, "src", "left_semi")
    return into.agg(F.lit(depth).cast("int").alias("distance"), F.count(F.lit(1)).alias("directions"))


def _vertices(edges: DataFrame) -> DataFrame:
    """Every id at either end of an edge, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).filter(F.col("id").isNotNull()).distinct()


def graph_influence(edges: DataFrame, names: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every vertex, with its name (null if it has none).

    Repeated edges count once and self loops not at all, so a vertex that only
    links to itself is an isolated one.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.filter("src != dst").distinct().checkpoint(eager=True)
    scores = influence(_vertices(edges), links, damping)
    return scores.join(_names(names), "id", "left").select("id", "name", "score")


def graph_clustering(edges: DataFrame) -> DataFrame:
    """Per vertex: distinct neighbours, triangles, and the share of its neighbour pairs that know each other."""
    found = _vertices(edges).join(triangle_counts(edges), "id", "left").fillna(0, ["neighbours", "triangles"])
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.select("id", "neighbours", "triangles",
                        F.when(pairs > 0, F.col("triangles") / pairs).otherwise(0.0).alias("clustering"))


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hero_lines")


def _hero_names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "hero_names")


def graph_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_edges(_lines(spark, root))


def graph_degree_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_degree(_lines(spark, root))


def graph_most_connected_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_most_connected(graph_degree(_lines(spark, root)), _hero_names(spark, root))


def graph_with_degree_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_with_degree(graph_degree(_lines(spark, root)), 1)


def graph_least_connected_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_least_connected(graph_degree(_lines(spark, root)), _hero_names(spark, root))


def graph_distances_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_distances(graph_edges(_lines(spark, root)), 5306, 10)


def graph_separation_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_separation(graph_edges(_lines(spark, root)), 5306, 14, 10)


def graph_influence_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_influence(graph_edges(_lines(spark, root)), _hero_names(spark, root))


def graph_clustering_job(spark: SparkSession, root: str) -> DataFrame:
    return graph_clustering(graph_edges(_lines(spark, root)))


TOKENS_CTE = """
WITH toks AS (
  SELECT line_no, list_filter(string_split(value, ' '), lambda t: t <> '') AS t FROM hero_lines),
lines AS (SELECT line_no, CAST(t[1] AS BIGINT) AS src, t[2:] AS nb FROM toks WHERE len(t) > 0),
degrees AS (SELECT src AS id, CAST(sum(len(nb)) AS BIGINT) AS connections FROM lines GROUP BY 1),
edges AS (SELECT src, CAST(unnest(nb) AS BIGINT) AS dst FROM lines)
"""

GRAPH_EDGES_SQL = TOKENS_CTE + """
SELECT src, dst FROM edges
UNION ALL SELECT src, CAST(NULL AS BIGINT) FROM lines WHERE len(nb) = 0
"""

GRAPH_DEGREE_SQL = TOKENS_CTE + "SELECT id, connections FROM degrees"

GRAPH_MOST_CONNECTED_SQL = TOKENS_CTE + """
SELECT d.id, d.connections, n.name
FROM (SELECT * FROM degrees ORDER BY connections DESC, id LIMIT 1) d LEFT JOIN hero_names n ON n.hero_id = d.id
"""

GRAPH_WITH_DEGREE_SQL = TOKENS_CTE + "SELECT id, connections FROM degrees WHERE connections = 1"

GRAPH_LEAST_CONNECTED_SQL = TOKENS_CTE + """
SELECT d.id, d.connections, n.name FROM degrees d JOIN hero_names n ON n.hero_id = d.id
WHERE d.connections = (SELECT min(connections) FROM degrees)
"""

GRAPH_DISTANCES_SQL = """
WITH RECURSIVE toks AS (
  SELECT list_filter(string_split(value, ' '), lambda t: t <> '') AS t FROM hero_lines),
lines AS (SELECT CAST(t[1] AS BIGINT) AS src, t[2:] AS nb FROM toks WHERE len(t) > 0),
edges AS (SELECT DISTINCT src, CAST(unnest(nb) AS BIGINT) AS dst FROM lines),
bfs(id, distance) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION
  SELECT e.dst, b.distance + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.distance < 10)
SELECT id, CAST(min(distance) AS INTEGER) AS distance FROM bfs GROUP BY id
"""

GRAPH_SEPARATION_SQL = """
WITH RECURSIVE toks AS (
  SELECT list_filter(string_split(value, ' '), lambda t: t <> '') AS t FROM hero_lines),
lines AS (SELECT CAST(t[1] AS BIGINT) AS src, t[2:] AS nb FROM toks WHERE len(t) > 0),
raw_edges AS (SELECT src, CAST(unnest(nb) AS BIGINT) AS dst FROM lines),
edges AS (SELECT DISTINCT src, dst FROM raw_edges),
bfs(id, distance) AS (
  SELECT CAST(5306 AS BIGINT), 0
  UNION
  SELECT e.dst, b.distance + 1 FROM bfs b JOIN edges e ON e.src = b.id WHERE b.distance < 10),
dist AS (SELECT id, min(distance) AS distance FROM bfs GROUP BY id),
t AS (SELECT distance FROM dist WHERE id = 14)
SELECT CAST((SELECT distance FROM t) AS INTEGER) AS distance,
       (SELECT count(*) FROM raw_edges e JOIN dist d ON d.id = e.src
        WHERE e.dst = 14 AND d.distance = (SELECT distance FROM t) - 1) AS directions
"""

GRAPH_CLUSTERING_SQL = TOKENS_CTE + """
, v AS (SELECT src AS id FROM lines UNION SELECT dst FROM edges),
n AS (SELECT src AS a, dst AS b FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst),
k AS (SELECT a AS id, count(*) AS neighbours FROM n GROUP BY 1),
t AS (SELECT x.a AS id, count(*) AS triangles FROM n x JOIN n y ON y.a = x.a AND y.b > x.b JOIN n z ON z.a = x.b AND z.b = y.b
      GROUP BY 1)
SELECT v.id, coalesce(k.neighbours, 0) AS neighbours, coalesce(t.triangles, 0) AS triangles,
       CASE WHEN k.neighbours > 1 THEN coalesce(t.triangles, 0) / (k.neighbours * (k.neighbours - 1) / 2.0) ELSE 0.0 END AS clustering
FROM v LEFT JOIN k ON k.id = v.id LEFT JOIN t ON t.id = v.id
"""
