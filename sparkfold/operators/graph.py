"""Graph analytics over raw adjacency lines and quoted vertex names.

The graph is two DataFrames, ``vertices(id, name)`` and ``edges(src, dst)``.
Searches expand only the newest frontier each round and cut the plan with a
reliable checkpoint, so a round costs a join of the frontier with the edges,
not a pass over everything reached so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfold.operators.ordering import top_k
from sparkfold.session import checkpoint_root

DEFAULT_NAME = "Nobody"
# A usable name line: integer id, white space, then the text between the
# first and the last double quote.
NAME_LINE_PATTERN = r'(?s)^([+-]?\d+)\s+"(.*)"'


def parse_adjacency(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(id, neighbors)`` per usable line of ``id n1 n2 ...`` text.

    Lines are split on runs of white space with empty tokens dropped (so
    leading, trailing and doubled spaces add nothing). The first token must
    be an integer; later tokens that are not integers are ignored.
    """
    tokens = F.filter(F.split(F.col(value_col), r"\s+", -1), lambda t: t != "")
    parsed = lines.select(
        F.get(tokens, 0).try_cast("bigint").alias("id"),
        F.filter(F.transform(F.slice(tokens, 2, F.greatest(F.size(tokens), F.lit(1))),
                             lambda t: t.try_cast("bigint")),
                 lambda t: t.isNotNull()).alias("neighbors"))
    return parsed.filter(F.col("id").isNotNull())


def connection_counts(adjacency: DataFrame) -> DataFrame:
    """Listed neighbours per vertex, summed over all of its lines, repeats included."""
    return adjacency.groupBy("id").agg(
        F.sum(F.size("neighbors")).cast("bigint").alias("connections"))


def adjacency_lists(adjacency: DataFrame) -> DataFrame:
    """One sorted neighbour list per vertex that starts a line (repeats kept)."""
    return adjacency.groupBy("id").agg(
        F.sort_array(F.flatten(F.collect_list("neighbors"))).alias("neighbors"))


def listed_edges(adjacency: DataFrame) -> DataFrame:
    """One ``(src, dst)`` row per listing of a neighbour; repeats and self-loops kept."""
    return adjacency.select(F.col("id").alias("src"),
                            F.explode("neighbors").alias("dst"))


def edge_counts(adjacency: DataFrame) -> DataFrame:
    """Distinct directed edges with the number of times each is listed."""
    return listed_edges(adjacency).groupBy("src", "dst").agg(
        F.count(F.lit(1)).alias("n"))


def parse_names(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``id, name`` dictionary from ``id "NAME"`` lines; one name per id.

    Lines without a leading integer or without two quotes are ignored; an id
    named twice keeps its greatest name in code-point order.
    """
    v = F.col(value_col)
    parsed = lines.select(
        F.regexp_extract(v, NAME_LINE_PATTERN, 1).try_cast("bigint").alias("id"),
        F.regexp_extract(v, NAME_LINE_PATTERN, 2).alias("name"),
        v.rlike(NAME_LINE_PATTERN).alias("_ok"))
    return (parsed.filter(F.col("_ok") & F.col("id").isNotNull())
            .groupBy("id").agg(F.max("name").alias("name")))


def build_vertices(adjacency: DataFrame, names: DataFrame, id_limit: int | None = None,
                   default_name: str = DEFAULT_NAME) -> DataFrame:
    """Every line id, neighbour id and kept named id, with a name or the default.

    Names whose id is ``>= id_limit`` are dropped when a limit is given.
    """
    kept = names if id_limit is None else names.filter(F.col("id") < F.lit(id_limit))
    ids = (adjacency.select("id")
           .unionByName(adjacency.select(F.explode("neighbors").alias("id")))
           .unionByName(kept.select("id"))
           .distinct())
    return (ids.join(kept, "id", "left")
            .select("id", F.coalesce(F.col("name"), F.lit(default_name)).alias("name")))


def degrees(adjacency: DataFrame) -> DataFrame:
    """In-degree plus out-degree of every vertex, counting every listing."""
    edges = listed_edges(adjacency)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy("id").agg(F.count(F.lit(1)).alias("degree"))


def top_degrees(adjacency: DataFrame, names: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named vertices of highest degree, ties by ascending id."""
    named = degrees(adjacency).join(names, "id")
    best = top_k(named, [F.col("degree").desc(), F.col("id").asc()], k)
    return best.select("id", "name", "degree", F.col("rank").cast("int").alias("rank"))


def most_connected(adjacency: DataFrame, names: DataFrame) -> DataFrame:
    """The vertex with the most listed connections (ties to the highest id), named."""
    counts = connection_counts(adjacency)
    best = counts.agg(F.max(F.struct("connections", "id")).alias("_best")).select(
        F.col("_best.id").alias("id"), F.col("_best.connections").alias("connections"))
    best = best.filter(F.col("id").isNotNull())
    return best.join(names, "id", "left").select("id", "name", "connections")


def _prepare_edges(edges: DataFrame) -> DataFrame:
    # Distinct (src, dst), kept for all rounds. They stay spread by the pair,
    # not by source, so a hub's out-edges are not one partition: a small
    # frontier is broadcast to them, a large one meets them in a shuffle join
    # that adaptive execution can split when a hub is skewed.
    return edges.select("src", "dst").distinct().persist()


def _freeze(df: DataFrame) -> DataFrame:
    # A reliable checkpoint in the shared checkpoint folder cuts the lineage of
    # each round, so a lost executor recomputes from the last round only.
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def hop_distances(vertices: DataFrame, edges: DataFrame, root: int,
                  max_hops: int = 10) -> DataFrame:
    """Fewest directed edges from ``root`` to every vertex (NULL if none within max_hops).

    Breadth-first: each round joins the newest frontier to the edges, removes
    already-reached vertices with an anti join, and stops when the frontier is
    empty or ``max_hops`` rounds have run. A root that is not a vertex reaches
    nothing.
    """
    adj = _prepare_edges(edges)
    frontier = _freeze(vertices.filter(F.col("id") == F.lit(root)).select(
        "id", F.lit(0).alias("distance")))
    layers = [frontier]
    reached = frontier
    for hop in range(1, max_hops + 1):
        step = (frontier.join(adj, frontier["id"] == adj["src"])
                .select(F.col("dst").alias("id")).distinct()
                .join(reached.select("id"), "id", "left_anti")
                .select("id", F.lit(hop).alias("distance")))
        step = _freeze(step)
        if step.isEmpty():
            break
        layers.append(step)
        reached = reached.unionByName(step)
        frontier = step
    adj.unpersist()
    found = layers[0]
    for layer in layers[1:]:
        found = found.unionByName(layer)
    return (vertices.join(found, "id", "left")
            .select("id", "name", F.col("distance").cast("int").alias("distance")))


def degrees_of_separation(edges: DataFrame, source: int, target: int,
                          max_hops: int = 10) -> DataFrame:
    """One row ``(distance, directions)`` for a directed search from source to target.

    ``distance`` is the first round that reaches ``target``; ``directions`` is
    how many distinct vertices of the previous round have an edge to it. The
    search stops in that round. A miss gives ``(NULL, 0)``; source equal to
    target gives ``(0, 0)``.
    """
    spark = edges.sparkSession
    schema = "distance int, directions bigint"
    if source == target:
        return spark.createDataFrame([(0, 0)], schema)
    adj = _prepare_edges(edges)
    frontier = _freeze(adj.select(F.col("src").alias("id"))
                       .unionByName(adj.select(F.col("dst").alias("id")))
                       .filter(F.col("id") == F.lit(source)).distinct())
    reached = frontier
    result = None
    for hop in range(1, max_hops + 1):
        step = _freeze(frontier.join(adj, frontier["id"] == adj["src"])
                       .select(F.col("dst").alias("id")).distinct()
                       .join(reached.select("id"), "id", "left_anti"))
        seen = step.agg(F.count(F.lit(1)).alias("n"),
                        F.max((F.col("id") == F.lit(target)).cast("int")).alias("hit")).first()
        if seen["hit"]:
            into_target = (frontier.join(adj, frontier["id"] == adj["src"])
                           .filter(F.col("dst") == F.lit(target)))
            result = _freeze(into_target.agg(F.count_distinct("src").cast("bigint").alias("directions"))
                             .select(F.lit(hop).cast("int").alias("distance"), "directions"))
            break
        if not seen["n"]:
            break
        reached = reached.unionByName(step)
        frontier = step
    adj.unpersist()
    if result is None:
        return spark.createDataFrame([(None, 0)], schema)
    return result


def influence(vertices: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """``id, name, influence``: PageRank over edges ``(src, dst, n)`` weighted by ``n``; the values sum to 1.

    Each vertex keeps ``1 - damping`` and passes the rest on. What vertices without
    outgoing edges hold would be dealt to all alike, which only scales the values, so
    it is left to the final division by their sum. Rounds go on until five of them
    change no value by more than ``tolerance`` of itself.
    """
    out = edges.groupBy("src").agg(F.sum("n").alias("_out"))
    shares = edges.join(out, "src").select("src", "dst", (damping * F.col("n") / F.col("_out")).alias("_share")).persist()
    ranks = _freeze(vertices.select("id", F.lit(1.0).alias("score")))
    kept = ranks.select("id", F.lit(1 - damping).alias("score"))
    changed = True
    while changed:
        before = ranks
        for _ in range(5):
            passed = ranks.join(shares, F.col("id") == F.col("src")).select(F.col("dst").alias("id"), (F.col("score") * F.col("_share")).alias("score"))
            ranks = kept.unionByName(passed).groupBy("id").agg(F.sum("score").alias("score"))
        ranks = _freeze(ranks)
        change = F.max(F.abs(F.col("score") / F.col("_before") - 1))
        changed = (ranks.join(before.withColumnRenamed("score", "_before"), "id").agg(change).first()[0] or 0) > tolerance
    shares.unpersist()
    total = ranks.agg(F.sum("score")).first()[0]
    return vertices.join(ranks, "id").select("id", "name", (F.col("score") / F.lit(total)).alias("influence"))


def linked_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every id in the links ``(a, b)``; the component is its smallest id.

    Each round ties every id's neighbours to the smallest of them, first those above
    the id and then those below, until all ids of a component hang on its smallest
    one. The rounds grow with the logarithm of a component's diameter.
    """
    edges = _freeze(links.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state, before = None, ()
    while state != before:
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        above = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        below = above.join(above.groupBy("u").agg(F.min("v").alias("m")), "u")
        edges = _freeze(below.select("u", F.col("m").alias("v"))
                        .unionByName(below.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
    ends = edges.select(F.explode(F.array("u", "v")).alias("id"), F.col("v").alias("component"))
    return ends.distinct()


def groups(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Every vertex with its group, vertices joined by edges of any direction, and the group's size."""
    found = linked_components(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    named = vertices.join(found, "id", "left").select("id", "name", F.coalesce("component", "id").alias("group_id"))
    return named.join(named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")), "group_id").select("id", "name", "group_id", "group_size")


def neighbor_triangles(edges: DataFrame) -> DataFrame:
    """``id, n_neighbors, n_triangles`` of every vertex with a neighbour, whatever the direction of edges.

    Each edge points to its end with more neighbours. Then even a hub has few outgoing
    edges, and pairing those of each vertex finds every triangle once.
    """
    links = edges.filter("src != dst").select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")).distinct()
    counts = links.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_neighbors"))
    ends = links.join(counts.toDF("u", "_nu"), "u").join(counts.toDF("v", "_nv"), "v")
    low, high = F.struct(F.col("_nu").alias("n"), F.col("u").alias("id")), F.struct(F.col("_nv").alias("n"), F.col("v").alias("id"))
    checkpoint_root(edges.sparkSession)
    pointed = ends.select(F.least(low, high)["id"].alias("a"), F.greatest(low, high)["id"].alias("b")).checkpoint(eager=True)
    wedges = pointed.join(pointed.withColumnRenamed("b", "c"), "a").filter("b < c")
    closed = pointed.select(F.least("a", "b").alias("b"), F.greatest("a", "b").alias("c"))
    triangles = wedges.join(closed, ["b", "c"]).select(F.explode(F.array("a", "b", "c")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n_triangles"))
    return counts.join(triangles, "id", "left").select("id", "n_neighbors", F.coalesce("n_triangles", F.lit(0)).alias("n_triangles"))
