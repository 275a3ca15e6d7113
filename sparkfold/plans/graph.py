"""Co-appearance graph jobs over raw adjacency lines and quoted names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.operators import graph as G
from sparkfold.sources.tables import read_table


def _adjacency(spark, folder):
    return G.parse_adjacency(read_table(spark, folder, "hero_links"))


def _names(spark, folder):
    return G.parse_names(read_table(spark, folder, "hero_names"))


def hero_connection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Listed neighbours per vertex over all of its adjacency lines."""
    return G.connection_counts(_adjacency(spark, folder))


def hero_name_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """One name per vertex id from ``id "NAME"`` lines."""
    return _names(spark, folder)


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted neighbour list per vertex."""
    return G.adjacency_lists(_adjacency(spark, folder))


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct directed edges with their listing counts."""
    return G.edge_counts(_adjacency(spark, folder))


def graph_vertices(spark: SparkSession, folder: str, id_limit: int | None = None) -> DataFrame:
    """All vertex ids with a name or the default name."""
    return G.build_vertices(_adjacency(spark, folder), _names(spark, folder), id_limit)


def graph_top_degrees(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` named vertices of highest in-plus-out degree."""
    return G.top_degrees(_adjacency(spark, folder), _names(spark, folder), k)


def most_connected_hero(spark: SparkSession, folder: str) -> DataFrame:
    """The vertex with the most listed connections, with its name."""
    return G.most_connected(_adjacency(spark, folder), _names(spark, folder))


def hero_circles(spark: SparkSession, folder: str) -> DataFrame:
    """How many neighbours each vertex has, and how many pairs of them are neighbours too."""
    adjacency = _adjacency(spark, folder)
    circles = G.build_vertices(adjacency, _names(spark, folder)).join(G.neighbor_triangles(G.edge_counts(adjacency)), "id", "left")
    n = F.coalesce("n_neighbors", F.lit(0))
    return circles.select("id", "name", n.alias("n_neighbors"), F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"),
                          F.when(n > 1, F.col("n_triangles") / (n * (n - 1) / 2)).alias("clustering"))


def degrees_of_separation(spark: SparkSession, folder: str, source: int = 1, target: int = 14,
                          max_hops: int = 10) -> DataFrame:
    """Hops from ``source`` to ``target`` and how many predecessors reach it."""
    edges = G.edge_counts(_adjacency(spark, folder))
    return G.degrees_of_separation(edges, source, target, max_hops)


def graph_shortest_hops(spark: SparkSession, folder: str, root: int = 1,
                        max_hops: int = 10) -> DataFrame:
    """Hop distance from ``root`` to every vertex; NULL when unreachable."""
    adjacency = _adjacency(spark, folder)
    vertices = G.build_vertices(adjacency, _names(spark, folder))
    return G.hop_distances(vertices, G.edge_counts(adjacency), root, max_hops)


def hop_distance_histogram(spark: SparkSession, folder: str, root: int = 1,
                           max_hops: int = 10) -> DataFrame:
    """Vertices per hop distance from ``root`` (NULL counts the unreachable)."""
    return (graph_shortest_hops(spark, folder, root, max_hops)
            .groupBy("distance").agg(F.count(F.lit(1)).alias("n_vertices")))


def hero_influence(spark: SparkSession, folder: str) -> DataFrame:
    """How much influence every vertex receives from those that point to it (PageRank)."""
    adjacency = _adjacency(spark, folder)
    return G.influence(G.build_vertices(adjacency, _names(spark, folder)), G.edge_counts(adjacency))


def hero_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The separate groups of the graph: vertices joined by any chain of edges."""
    adjacency = _adjacency(spark, folder)
    return G.groups(G.build_vertices(adjacency, _names(spark, folder)), G.edge_counts(adjacency))


# Reference SQL (DuckDB).
_PARSED_SQL = r"""
WITH tok AS (
  SELECT line_id, list_filter(regexp_split_to_array(value, '\s+'), lambda t: t <> '') AS t FROM hero_links
), adj AS (
  SELECT TRY_CAST(t[1] AS BIGINT) AS id,
         list_filter(list_transform(t[2:], lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS nb
  FROM tok WHERE len(t) > 0 AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL
), names AS (
  SELECT TRY_CAST(regexp_extract(value, '(?s)^([+-]?\d+)\s+"(.*)"', 1) AS BIGINT) AS id,
         max(regexp_extract(value, '(?s)^([+-]?\d+)\s+"(.*)"', 2)) AS name
  FROM hero_names WHERE regexp_matches(value, '(?s)^([+-]?\d+)\s+"(.*)"')
  GROUP BY 1 HAVING id IS NOT NULL
), edges AS (
  SELECT id AS src, unnest(nb) AS dst FROM adj
)
"""

HERO_CONNECTION_COUNTS_SQL = _PARSED_SQL + """
SELECT id, sum(len(nb))::BIGINT AS connections FROM adj GROUP BY id
"""

HERO_NAME_DICTIONARY_SQL = _PARSED_SQL + "SELECT id, name FROM names"

ADJACENCY_LISTS_SQL = _PARSED_SQL + """
SELECT id, list_sort(flatten(list(nb))) AS neighbors FROM adj GROUP BY id
"""

GRAPH_EDGES_SQL = _PARSED_SQL + "SELECT src, dst, count(*)::BIGINT AS n FROM edges GROUP BY 1, 2"

GRAPH_VERTICES_SQL = _PARSED_SQL + """
, ids AS (SELECT id FROM adj UNION SELECT dst FROM edges UNION SELECT id FROM names)
SELECT ids.id, coalesce(names.name, 'Nobody') AS name FROM ids LEFT JOIN names USING (id)
"""

GRAPH_TOP_DEGREES_SQL = _PARSED_SQL + """
, deg AS (
  SELECT id, count(*)::BIGINT AS degree FROM (SELECT src AS id FROM edges UNION ALL SELECT dst FROM edges)
  GROUP BY id
)
SELECT id, name, degree, rank::INTEGER AS rank FROM (
  SELECT deg.id, names.name, deg.degree, row_number() OVER (ORDER BY degree DESC, deg.id) AS rank
  FROM deg JOIN names USING (id)
) WHERE rank <= 10
"""

MOST_CONNECTED_HERO_SQL = _PARSED_SQL + """
, c AS (SELECT id, sum(len(nb))::BIGINT AS connections FROM adj GROUP BY id)
SELECT c.id, names.name, c.connections FROM
  (SELECT * FROM c ORDER BY connections DESC, id DESC LIMIT 1) c LEFT JOIN names USING (id)
"""

_HOPS_SQL = _PARSED_SQL.replace("WITH tok", "WITH RECURSIVE tok", 1) + """
, verts AS (
  SELECT ids.id, coalesce(names.name, 'Nobody') AS name
  FROM (SELECT id FROM adj UNION SELECT dst FROM edges UNION SELECT id FROM names) ids
  LEFT JOIN names USING (id)
), e AS (SELECT DISTINCT src, dst FROM edges),
bfs AS (
  SELECT 1::BIGINT AS id, 0 AS d WHERE EXISTS (SELECT 1 FROM verts WHERE id = 1)
  UNION
  SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.id WHERE bfs.d < 10
), dist AS (SELECT id, min(d)::INTEGER AS distance FROM bfs GROUP BY id)
"""

GRAPH_SHORTEST_HOPS_SQL = _HOPS_SQL + """
SELECT verts.id, verts.name, dist.distance FROM verts LEFT JOIN dist USING (id)
"""

HOP_DISTANCE_HISTOGRAM_SQL = _HOPS_SQL + """
SELECT dist.distance, count(*)::BIGINT AS n_vertices FROM verts LEFT JOIN dist USING (id) GROUP BY 1
"""

HERO_CIRCLES_SQL = f"""
WITH e AS ({GRAPH_EDGES_SQL}), v AS ({GRAPH_VERTICES_SQL}),
l AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
n AS (SELECT a AS id, count(*) AS n FROM l GROUP BY a),
t AS (SELECT x.a AS id, count(*) AS t FROM l x JOIN l y ON x.a = y.a AND x.b < y.b JOIN l z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT v.id, v.name, coalesce(n, 0)::BIGINT AS n_neighbors, coalesce(t, 0)::BIGINT AS n_triangles,
       CASE WHEN n > 1 THEN coalesce(t, 0) / (n * (n - 1) / 2) END AS clustering
FROM v LEFT JOIN n USING (id) LEFT JOIN t USING (id)
"""
