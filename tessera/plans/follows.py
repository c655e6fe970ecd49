"""Jobs over the follower graph: an edge-list export plus a user file.

``follow_lines`` holds ``SRC<ws>DST`` lines and ``user_lines`` holds
``ID,USERNAME[,...]`` lines.  The jobs load them into typed tables, compute
keyed statistics (degrees, two-step paths, orderings), build the property
graph and run PageRank, connected components and triangle counts.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph, keyed
from tessera.sources.lines import edge_list, id_names
from tessera.sources.tables import read_table

DEFAULT_NAME = "John Doe"
KNOWN, MISSING = "Known", "Missing"
QUANTILE_PROBABILITIES = (0.5, 0.9, 0.99, 0.999, 1.0)


def edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return edge_list(read_table(spark, data_dir, "follow_lines"))


def user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return id_names(read_table(spark, data_dir, "user_lines"))


# ------------------------------------------------------------------ loading

def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ``(src, dst)`` edges; duplicates and loops kept, bad lines fail."""
    return edges(spark, data_dir)


def user_names_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(id, username)`` from the first two comma-separated fields."""
    return user_names(spark, data_dir)


# ------------------------------------------------------------------ keyed statistics

def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follows made per account: (src, 1) pairs reduced per key."""
    pairs = keyed.to_pairs(edges(spark, data_dir), "src")
    return keyed.reduce_by_key(pairs, name="follows").select(
        F.col("key").alias("src"), F.col("follows").cast("bigint").alias("follows"))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followers per followed account, by counting rows per key."""
    return keyed.count_by_key(edges(spark, data_dir), "dst", "followers")


def followees_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account each follower follows, duplicates kept, sorted."""
    return keyed.group_by_key(edges(spark, data_dir), "src", "dst", "followees")


def two_hop_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-step paths (a, b), (b, c) per start a.

    The count of pairs joined on b equals the sum, over a's edges to b, of b's
    out-degree, so the plan joins edge counts to out-degrees instead of
    materialising m x n pairs around popular accounts.
    """
    e = graph.materialize_edges(edges(spark, data_dir))
    first_step = e.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    onward = graph.degrees(e, "src", "onward").withColumnRenamed("src", "dst")
    return (keyed.join_per_key(first_step, onward, "dst")
            .groupBy("src").agg(F.sum(F.col("n") * F.col("onward")).cast("bigint").alias("paths")))


def edges_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """All edges in ascending (src, dst) order, numbered 1..N."""
    return keyed.sorted_with_sequence(edges(spark, data_dir), [F.col("src"), F.col("dst")])


def first_edge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The edge with the smallest src, then dst; no row without edges."""
    return keyed.first_rows(edges(spark, data_dir), [F.col("src"), F.col("dst")], 1, position=None)


def first_edges(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` edges in (src, dst) order with their position."""
    top = keyed.first_rows(edges(spark, data_dir), [F.col("src"), F.col("dst")], n)
    return top.select("position", "src", "dst")


def top_followed(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-followed accounts; ties go to the smaller id."""
    counts = in_degree(spark, data_dir)
    top = keyed.first_rows(counts, [F.col("followers").desc(), F.col("dst").asc()], k)
    return top.select("position", "dst", "followers")


def edge_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of edge rows, duplicates and loops included."""
    return keyed.count_rows(edges(spark, data_dir), "edges")


def edge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The src of every edge row."""
    return edges(spark, data_dir).select("src")


def edge_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dst of every edge row."""
    return edges(spark, data_dir).select("dst")


def approx_in_degree_quantiles(spark: SparkSession, data_dir: str,
                               probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10_000) -> DataFrame:
    """Quantiles of in-degree over followed accounts from a mergeable sketch.

    ``percentile_approx`` keeps a bounded-size summary per task (rank error at
    most N / accuracy); the maximum is taken exactly alongside it.
    """
    counts = keyed.count_by_key(edges(spark, data_dir), "dst", "in_degree")
    summary = counts.agg(
        F.percentile_approx("in_degree", list(probabilities), accuracy).alias("values"),
        F.max("in_degree").alias("top"))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return summary.select(F.explode(F.arrays_zip(probs.alias("p"), F.col("values").alias("value"))).alias("q"),
                          "top").select(
        F.col("q.p").alias("p"),
        F.when(F.col("q.p") >= 1.0, F.col("top")).otherwise(F.col("q.value")).cast("bigint").alias("value"))


def edge_parquet_round_trip(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the typed edges as Parquet (replacing earlier output) and read them back.

    The stored schema is the typed one, so later readers get column pruning and
    pushed-down filters on src and dst.  Without ``output`` a new folder below
    the session's checkpoint folder is used.
    """
    from tessera.session import scratch_path
    from tessera.sources.tables import write_parquet
    path = output or scratch_path(spark, "edges-parquet")
    write_parquet(edges(spark, data_dir), path, mode="overwrite")
    return spark.read.parquet(path)


def follow_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account: distinct accounts it follows, how many follow it back, and the share.

    Loops are ignored and repeated edges count once.  Pairs are matched with
    their reverses by a join on both ends, so no hub concentrates the work.
    """
    pairs = (edges(spark, data_dir).where(F.col("src") != F.col("dst"))
             .select("src", "dst").distinct())
    reverse = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    mutual = pairs.join(reverse, ["src", "dst"], "left_semi").withColumn("m", F.lit(1))
    flagged = pairs.join(mutual, ["src", "dst"], "left")
    return (flagged.groupBy("src")
            .agg(F.count(F.lit(1)).alias("follows"), F.count("m").alias("followed_back"))
            .select("src", "follows", "followed_back",
                    (F.col("followed_back") / F.col("follows")).alias("share")))


# ------------------------------------------------------------------ property graph

def _vertices(spark: SparkSession, data_dir: str, materialize: bool = False) -> tuple[DataFrame, DataFrame]:
    """Property-graph vertices and the edges; optionally both written once for reuse."""
    e = edges(spark, data_dir)
    if materialize:
        e = graph.materialize_edges(e)
    known = user_names(spark, data_dir).withColumn("position", F.lit(KNOWN))
    vertices = graph.property_graph_vertices(known, e, {"username": DEFAULT_NAME, "position": MISSING})
    if materialize:
        vertices = vertices.checkpoint(eager=True)
    return vertices, e


def follow_property_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """User rows marked Known plus a default row per endpoint without a user line."""
    vertices, _ = _vertices(spark, data_dir)
    return vertices.select("id", "username", "position")


def dangling_follow_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Endpoint ids with no user line and how often they occur as src and dst."""
    e = edges(spark, data_dir)
    ends = F.explode(F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("s"), F.lit(0).alias("d")),
                             F.struct(F.col("dst").alias("id"), F.lit(0).alias("s"), F.lit(1).alias("d"))))
    uses = (e.select(ends.alias("u")).select("u.*")
            .groupBy("id").agg(F.sum("s").cast("bigint").alias("as_src"), F.sum("d").cast("bigint").alias("as_dst")))
    return uses.join(user_names(spark, data_dir).select("id"), "id", "left_anti")


def follow_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every edge with username and position of both endpoints."""
    vertices, e = _vertices(spark, data_dir, materialize=True)
    return graph.triplets(vertices, e).select(
        "src", "src_username", "src_position", "dst", "dst_username", "dst_position")


def describe_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each triplet as 'A is the follower of B'."""
    t = follow_triplets(spark, data_dir)
    return t.select("src", "dst", F.format_string("%s is the %s of %s", "src_username", F.lit("follower"),
                                                  "dst_username").alias("sentence"))


def follow_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known accounts and the edges between them, as kind-tagged rows."""
    vertices, e = _vertices(spark, data_dir)
    kept, kept_edges = graph.subgraph(vertices, e, F.col("position") != MISSING)
    vertex_rows = kept.select(F.lit("vertex").alias("kind"), "id", F.lit(None).cast("bigint").alias("dst"),
                              "username")
    edge_rows = kept_edges.select(F.lit("edge").alias("kind"), F.col("src").alias("id"), "dst",
                                  F.lit(None).cast("string").alias("username"))
    return vertex_rows.unionByName(edge_rows)


# ------------------------------------------------------------------ algorithms

def vertex_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank at tolerance 0.0001, ranks summing to the vertex count."""
    return graph.pagerank(edges(spark, data_dir), tol=1e-4, reset=0.15)


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames joined to ranks; one row per matching user line."""
    return user_names(spark, data_dir).join(vertex_pagerank(spark, data_dir), "id").select("id", "username", "rank")


def vertex_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest vertex id of each vertex's undirected component."""
    return graph.connected_components(edges(spark, data_dir))


def user_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames joined to component labels."""
    return (user_names(spark, data_dir).join(vertex_components(spark, data_dir), "id")
            .select("id", "username", "component"))


def vertex_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph."""
    return graph.triangle_counts(edges(spark, data_dir))


def user_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usernames joined to triangle counts."""
    return (user_names(spark, data_dir).join(vertex_triangles(spark, data_dir), "id")
            .select("id", "username", "triangles"))


def top_ranked_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` highest-ranked vertices, then their smallest username if any.

    Vertices are chosen before names are attached, so a missing user line
    never changes the selection; the name lookup is reduced to one row per id
    first and touches only the chosen ids.
    """
    ranks = vertex_pagerank(spark, data_dir)
    top = keyed.first_rows(ranks, [F.col("rank").desc(), F.col("id").asc()], k)
    names = (user_names(spark, data_dir).join(F.broadcast(top.select("id")), "id", "left_semi")
             .groupBy("id").agg(F.min("username").alias("username")))
    return top.join(names, "id", "left").select("position", "id", "rank", "username")


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edge rows per component, largest first."""
    e = edges(spark, data_dir)
    labels = graph.connected_components(e).checkpoint(eager=True)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("vertices"))
    edge_rows = (e.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
                 .join(labels.withColumnRenamed("id", "src"), "src")
                 .groupBy("component").agg(F.sum("n").alias("edges")))
    return (sizes.join(edge_rows, "component", "left")
            .select("component", "vertices", F.coalesce("edges", F.lit(0)).cast("bigint").alias("edges"))
            .orderBy(F.col("vertices").desc(), F.col("component")))


# ------------------------------------------------------------------ side effects

def log_user_group(row) -> None:
    """Default per-group side effect: one log line on the executor."""
    logging.getLogger("tessera.notify").info("user %s: %s", row["id"], row["usernames"])


def user_lines_foreach_notify(spark: SparkSession, data_dir: str, notify=log_user_group) -> DataFrame:
    """Group user lines by id and run ``notify`` once per group on the executors.

    Groups are as large as an id's repeated or renamed lines.  The side effect
    runs in no set order; an accumulator counts the calls.  Returns the groups
    that were notified.
    """
    groups = (user_names(spark, data_dir).groupBy("id")
              .agg(F.sort_array(F.collect_list("username")).alias("usernames"),
                   F.count(F.lit(1)).alias("lines")))
    calls = spark.sparkContext.accumulator(0)

    def run(rows) -> None:
        for row in rows:
            notify(row)
            calls.add(1)

    groups.foreachPartition(run)
    logging.getLogger(__name__).info("notified %d user groups", calls.value)
    return groups


def hops_to_landmarks(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """How many follows separate each account from the ``k`` most-followed ones."""
    return graph.hops_to(edges(spark, data_dir), top_followed(spark, data_dir, k).select(F.col("dst").alias("id")))


def follow_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Whom each account might follow next: those whom most of the accounts it follows already follow."""
    return graph.shared_contacts(edges(spark, data_dir), k)


def account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account on one row: reach, PageRank, component and how tightly its contacts are connected.

    The edge lines are parsed once and stored, and so are the distinct pairs of accounts that they join.  All graph
    algorithms start from these two tables.
    """
    follows = graph.materialize_edges(edges(spark, data_dir))
    ends = F.array(F.struct(F.col("src").alias("id"), F.lit(0).alias("in"), F.lit(1).alias("out")),
                   F.struct(F.col("dst").alias("id"), F.lit(1).alias("in"), F.lit(0).alias("out")))
    reach = (follows.select(F.inline(ends)).groupBy("id")
             .agg(F.sum("in").alias("followers"), F.sum("out").alias("follows")).checkpoint(eager=True))
    joined = graph.simple_undirected(follows).checkpoint(eager=True)
    contacts = graph.contact_counts(joined).checkpoint(eager=True)
    components = (reach.select("id").join(graph.component_links(joined), "id", "left")
                  .select("id", F.coalesce("component", "id").alias("component")).checkpoint(eager=True))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    components = keyed.join_per_key(components, sizes, "component")  # one component holds nearly everyone
    names = user_names(spark, data_dir).groupBy("id").agg(F.min("username").alias("username"))
    pairs = F.col("contacts") * (F.col("contacts") - 1) / 2
    rows = (reach.join(graph.pagerank(follows), "id").join(components, "id")
            .join(graph.triangle_corners(joined, contacts), "id", "left").join(contacts, "id", "left")
            .withColumn("triangles", F.coalesce("triangles", F.lit(0)))
            .withColumn("clustering", F.when(F.col("contacts") > 1, F.col("triangles") / pairs).otherwise(0.0)))
    return rows.join(names, "id", "full").select(
        "id", "username", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("followers", "follows")],
        F.col("rank").alias("page_rank"), "component", "component_size",
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"), "clustering")


# ------------------------------------------------------------------ reference SQL (DuckDB)

# Typed edges and user names, shared by the statements below.
EDGES_CTE = r"""edges AS (
  SELECT CAST(f[1] AS BIGINT) AS src, CAST(f[2] AS BIGINT) AS dst
  FROM (SELECT regexp_split_to_array(line, '\s+') AS f FROM follow_lines
        WHERE line <> '' AND substr(line, 1, 1) <> '#') t)"""
USERS_CTE = r"""users AS (
  SELECT CAST(f[1] AS BIGINT) AS id, f[2] AS username
  FROM (SELECT string_split(line, ',') AS f FROM user_lines) t)"""

EDGE_LIST_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges"
USER_NAMES_SQL = f"WITH {USERS_CTE} SELECT id, username FROM users"
OUT_DEGREE_SQL = f"WITH {EDGES_CTE} SELECT src, CAST(count(*) AS BIGINT) AS follows FROM edges GROUP BY src"
IN_DEGREE_SQL = f"WITH {EDGES_CTE} SELECT dst, CAST(count(*) AS BIGINT) AS followers FROM edges GROUP BY dst"
FOLLOWEES_SQL = f"WITH {EDGES_CTE} SELECT src, list_sort(list(dst)) AS followees FROM edges GROUP BY src"
TWO_HOP_SQL = f"""WITH {EDGES_CTE}
SELECT a.src, CAST(count(*) AS BIGINT) AS paths FROM edges a JOIN edges b ON a.dst = b.src GROUP BY a.src"""
EDGES_SORTED_SQL = f"""WITH {EDGES_CTE}
SELECT CAST(row_number() OVER (ORDER BY src, dst) AS BIGINT) AS seq, src, dst FROM edges"""
FIRST_EDGE_SQL = f"WITH {EDGES_CTE} SELECT src, dst FROM edges ORDER BY src, dst LIMIT 1"
FIRST_EDGES_SQL = f"""WITH {EDGES_CTE}
SELECT CAST(row_number() OVER (ORDER BY src, dst) AS INTEGER) AS position, src, dst
FROM edges ORDER BY src, dst LIMIT 2"""
TOP_FOLLOWED_SQL = f"""WITH {EDGES_CTE}, c AS (SELECT dst, count(*) AS followers FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY followers DESC, dst) AS INTEGER) AS position, dst,
       CAST(followers AS BIGINT) AS followers
FROM c ORDER BY followers DESC, dst LIMIT 10"""
EDGE_COUNT_SQL = f"WITH {EDGES_CTE} SELECT CAST(count(*) AS BIGINT) AS edges FROM edges"
EDGE_SOURCES_SQL = f"WITH {EDGES_CTE} SELECT src FROM edges"
EDGE_TARGETS_SQL = f"WITH {EDGES_CTE} SELECT dst FROM edges"
PROPERTY_GRAPH_SQL = f"""WITH {EDGES_CTE}, {USERS_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT id, username, 'Known' AS position FROM users
UNION ALL
SELECT id, 'John Doe', 'Missing' FROM ends WHERE id NOT IN (SELECT id FROM users)"""
DANGLING_SQL = f"""WITH {EDGES_CTE}, {USERS_CTE},
uses AS (SELECT src AS id, 1 AS s, 0 AS d FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
SELECT id, CAST(sum(s) AS BIGINT) AS as_src, CAST(sum(d) AS BIGINT) AS as_dst FROM uses
WHERE id NOT IN (SELECT id FROM users) GROUP BY id"""
TRIPLETS_SQL = f"""WITH {EDGES_CTE}, {USERS_CTE},
ends AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
v AS (SELECT id, username, 'Known' AS position FROM users
      UNION ALL SELECT id, 'John Doe', 'Missing' FROM ends WHERE id NOT IN (SELECT id FROM users))
SELECT e.src, s.username AS src_username, s.position AS src_position,
       e.dst, d.username AS dst_username, d.position AS dst_position
FROM edges e JOIN v s ON e.src = s.id JOIN v d ON e.dst = d.id"""
DESCRIBE_SQL = f"""WITH t AS ({TRIPLETS_SQL})
SELECT src, dst, src_username || ' is the follower of ' || dst_username AS sentence FROM t"""
SUBGRAPH_SQL = f"""WITH {EDGES_CTE}, {USERS_CTE}
SELECT 'vertex' AS kind, id, CAST(NULL AS BIGINT) AS dst, username FROM users
UNION ALL
SELECT 'edge', src, dst, CAST(NULL AS VARCHAR) FROM edges
WHERE src IN (SELECT id FROM users) AND dst IN (SELECT id FROM users)"""
TRIANGLES_SQL = f"""WITH {EDGES_CTE},
s AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM edges WHERE src <> dst),
t AS (SELECT x.a AS p, x.b AS q, y.b AS r FROM s x JOIN s y ON x.b = y.a JOIN s z ON z.a = x.a AND z.b = y.b),
c AS (SELECT p AS id FROM t UNION ALL SELECT q FROM t UNION ALL SELECT r FROM t),
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)
SELECT v.id, CAST(count(c.id) AS BIGINT) AS triangles FROM v LEFT JOIN c ON v.id = c.id GROUP BY v.id"""
USER_TRIANGLES_SQL = f"""WITH {USERS_CTE}, tri AS ({TRIANGLES_SQL})
SELECT u.id, u.username, tri.triangles FROM users u JOIN tri ON u.id = tri.id"""
RECIPROCITY_SQL = f"""WITH {EDGES_CTE},
p AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst)
SELECT a.src, CAST(count(*) AS BIGINT) AS follows, CAST(count(b.src) AS BIGINT) AS followed_back,
       count(b.src) / count(*) AS share
FROM p a LEFT JOIN p b ON a.src = b.dst AND a.dst = b.src GROUP BY a.src"""

SUGGESTIONS_SQL = f"""WITH {EDGES_CTE}, pairs AS (SELECT DISTINCT src, dst FROM edges WHERE src <> dst),
paths AS (
  SELECT a.src AS id, b.dst AS suggested, count(*) AS mutuals
  FROM pairs a JOIN pairs b ON a.dst = b.src WHERE a.src <> b.dst GROUP BY ALL),
fresh AS (SELECT p.* FROM paths p ANTI JOIN pairs e ON p.id = e.src AND p.suggested = e.dst)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY mutuals DESC, suggested) AS INTEGER) AS position,
       suggested, mutuals
FROM fresh QUALIFY position <= 10"""
HOPS_SQL = f"""WITH RECURSIVE {EDGES_CTE}, pairs AS (SELECT DISTINCT src, dst FROM edges),
landmarks AS (SELECT dst AS id FROM edges GROUP BY dst ORDER BY count(*) DESC, dst LIMIT 3),
walks AS (
  SELECT id, id AS landmark, 0 AS hops FROM landmarks
  UNION SELECT p.src, w.landmark, w.hops + 1 FROM walks w JOIN pairs p ON p.dst = w.id WHERE w.hops < 30)
SELECT id, landmark, min(hops) AS hops FROM walks GROUP BY id, landmark"""
