"""Jobs over the link graph: edge normalisation, node degrees and weighted shortest paths.

``links`` holds observed undirected links ``(src, dst, weight, observed_at)``. A pair can be
observed several times, in either direction; the latest observation's weight wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.operators import graph as G
from tablelens.operators.components import connected_components
from tablelens.sources.tables import read_table

# The five shared hub nodes that join the clusters of the link graph.
HUBS = ("hub-north", "hub-east", "hub-south", "hub-west", "hub-core")


def edges(spark: SparkSession, folder: str) -> DataFrame:
    links = read_table(spark, folder, "links")
    return G.undirected_edges(links, "src", "dst", "weight", ["observed_at", "link_id"])


def edge_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """One undirected weighted edge per node pair; the latest observation wins."""
    return edges(spark, folder)


_EDGES_SQL = """
e AS (
  SELECT a, b, weight, n_obs FROM (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, weight,
           count(*) OVER (PARTITION BY least(src, dst), greatest(src, dst)) AS n_obs,
           row_number() OVER (PARTITION BY least(src, dst), greatest(src, dst)
                              ORDER BY observed_at DESC, link_id DESC) AS r
    FROM links WHERE weight IS NOT NULL AND src <> dst
  ) WHERE r = 1
)"""

EDGE_NORMALIZE_SQL = f"WITH {_EDGES_SQL} SELECT * FROM e"


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of an edge with its number of distinct neighbours."""
    return G.nodes_with_degree(edges(spark, folder))


GRAPH_NODES_SQL = f"""WITH {_EDGES_SQL}
SELECT node, count(DISTINCT nbr) AS degree FROM (SELECT a AS node, b AS nbr FROM e UNION ALL SELECT b, a FROM e)
GROUP BY node
"""


def graph_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every node with the least node name of its connected part and that part's number of nodes."""
    parts = connected_components(edges(spark, folder).select("a", "b"))
    sizes = parts.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return parts.join(sizes, "root").select("node", F.col("root").alias("component"), "size")


GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {_EDGES_SQL},
both_ways AS (SELECT a, b FROM e UNION ALL SELECT b, a FROM e),
reach(node, seen) AS (SELECT DISTINCT a, a FROM both_ways UNION SELECT r.node, w.b FROM reach r JOIN both_ways w ON w.a = r.seen),
part AS (SELECT node, min(seen) AS component FROM reach GROUP BY node)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM part
"""


def shortest_distance(spark: SparkSession, folder: str, source: str = "hub-north",
                      target: str = "p00-n000000") -> DataFrame:
    """Weighted shortest-path distance between two named nodes; NULL when there is no path."""
    e = edges(spark, folder)
    origins = spark.createDataFrame([(source,)], "origin string")
    dist = G.shortest_paths(e, origins)
    present = G.nodes_with_degree(e).filter(F.col("node") == target).select(F.col("node").alias("target"))
    pair = present.select(F.lit(source).alias("source"), "target")
    found = dist.filter(F.col("node") == target).select(F.col("origin").alias("source"),
                                                          F.col("node").alias("target"), "distance")
    out = pair.join(found, ["source", "target"], "left")
    query = spark.createDataFrame([(source, target)], "source string, target string")
    return query.join(out, ["source", "target"], "left").select("source", "target", "distance")


def hub_distance_matrix(spark: SparkSession, folder: str, hubs: tuple[str, ...] = HUBS) -> DataFrame:
    """Distance from each hub to every node of the graph; NULL when unreachable, 0 to itself."""
    e = edges(spark, folder)
    origins = spark.createDataFrame([(h,) for h in hubs], "origin string")
    dist = G.shortest_paths(e, origins)
    nodes = G.nodes_with_degree(e).select(F.col("node").alias("target"))
    grid = nodes.select(F.explode(F.array(*[F.lit(h) for h in hubs])).alias("source"), "target")
    found = dist.select(F.col("origin").alias("source"), F.col("node").alias("target"), "distance")
    return grid.join(found, ["source", "target"], "left")


def hub_routes(spark: SparkSession, folder: str, hubs: tuple[str, ...] = HUBS) -> DataFrame:
    """Every node with its nearest hub, the distance and all stops on the way; NULL where no hub can be reached."""
    e = edges(spark, folder)
    routes = G.nearest_routes(e, spark.createDataFrame([(h,) for h in hubs], "origin string"))
    return G.nodes_with_degree(e).select("node").join(routes, "node", "left").select(
        "node", F.col("origin").alias("hub"), "distance", "route")
