"""Property graphs and graph algorithms as iterated DataFrame plans.

A graph is two DataFrames: ``vertices(id, ...)`` and ``edges(src, dst, ...)``.
Iterative algorithms keep their per-round data small, persist it, and cut the
lineage in the session's checkpoint folder so a lost executor only repeats
work since the last checkpoint.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.keyed import join_per_key
from tessera.session import checkpoint_root

log = logging.getLogger(__name__)


# ---------------------------------------------------------------- structure

def endpoint_ids(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids used by any edge, loops included (one pass over the edges)."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def materialize_edges(edges: DataFrame) -> DataFrame:
    """Write ``(src, dst)`` once to the checkpoint folder before an algorithm reads it many times.

    Parsing or deriving the edges again for every reference costs more than
    one write of the typed pairs, and the written copy also cuts the lineage.
    """
    checkpoint_root(edges.sparkSession)
    return edges.select("src", "dst").checkpoint(eager=True)


def property_graph_vertices(vertices: DataFrame, edges: DataFrame, defaults: dict) -> DataFrame:
    """Vertex rows plus one default row for each endpoint that has no vertex row.

    ``vertices`` keeps all of its rows (repeated ids stay repeated).  Default
    attributes are added with a left anti join, so an existing null attribute
    is never overwritten.
    """
    missing = endpoint_ids(edges).join(vertices.select("id").distinct(), "id", "left_anti")
    filled = missing.select("id", *[F.lit(v).alias(k) for k, v in defaults.items()])
    return vertices.unionByName(filled)


def triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with the attributes of both endpoints (``src_*`` and ``dst_*``)."""
    attrs = [c for c in vertices.columns if c != "id"]
    src_side = vertices.select(F.col("id").alias("src"), *[F.col(c).alias(f"src_{c}") for c in attrs])
    dst_side = vertices.select(F.col("id").alias("dst"), *[F.col(c).alias(f"dst_{c}") for c in attrs])
    return edges.join(src_side, "src").join(dst_side, "dst")


def subgraph(vertices: DataFrame, edges: DataFrame, keep) -> tuple[DataFrame, DataFrame]:
    """Keep vertices matching ``keep`` and the edges whose two ends are kept."""
    kept = vertices.where(keep)
    kept_ids = kept.select("id")
    kept_edges = (edges.join(kept_ids.withColumnRenamed("id", "src"), "src", "left_semi")
                  .join(kept_ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, kept_edges.select(*edges.columns)


def degrees(edges: DataFrame, side: str, name: str) -> DataFrame:
    """Edge rows per ``side`` endpoint (``src`` or ``dst``); duplicates count."""
    return edges.groupBy(side).agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------- PageRank

#: PageRank cuts its lineage in the checkpoint folder after so many rounds.
CHECKPOINT_ROUNDS = 10


def _own_block(block: int) -> int:
    """Blocks of vertices are numbered like the partitions that hold them."""
    return block


def _spread_sources(edges: DataFrame, edge_count: int, parts: int) -> DataFrame:
    """Sources with more than half a partition's share of the edges: ``id, out_degree, copies``.

    There are fewer than ``2 * parts`` of them, so the list is small by construction.
    """
    hot = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
           .where(F.col("out_degree") * (2 * parts) > edge_count)
           .select(F.col("src").alias("id"), "out_degree",
                   F.least(F.ceil(F.col("out_degree") * (2 * parts) / edge_count), F.lit(parts)).alias("copies")))
    return edges.sparkSession.createDataFrame(hot.collect(), "id long, out_degree long, copies long")


def _pack_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each two blocks: sources in order of their targets, the targets, and where each one's sources begin.

    An edge to a vertex with copies comes once for each; ``counts`` tells which one is in the out-degree.
    """
    def packed() -> pa.RecordBatch:
        src, dst, copy = (np.concatenate(c) for c in zip(*pieces))
        starts = np.flatnonzero(np.diff(dst, prepend=dst[0] - 1))
        return pa.RecordBatch.from_arrays(
            [pa.array([own], pa.int32()), pa.array([other], pa.int32())]
            + [pa.array([c.tobytes()], pa.binary()) for c in (src, dst[starts], starts, copy == 0)],
            names=["own", "other", "sources", "targets", "starts", "counts"])

    pieces, own, other = [], None, None
    for batch in batches:
        src, dst, owns, copies, others = (c.to_numpy() for c in batch.columns)
        cuts = np.flatnonzero(np.diff(others)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(src)]):
            if start == end:
                continue
            if pieces and others[start] != other:
                yield packed()
                pieces = []
            own, other = int(owns[start]), int(others[start])
            pieces.append(tuple(c[start:end].copy() for c in (src, dst, copies)))
    if pieces:
        yield packed()


def _edge_blocks(edges: DataFrame, edge_count: int, parts: int) -> tuple[RDD, RDD, RDD]:
    """The graph in ``parts`` blocks of vertices: their ids, their edges out, and where edges from each block lead.

    Vertices are dealt over blocks by a hash.  Of a source with very many edges
    several blocks hold a copy, each with some of its edges out and all of those in.
    """
    hot = _spread_sources(edges, edge_count, parts)
    spread = hot.select("id", "out_degree", F.pmod(F.hash("id"), F.lit(parts)).alias("home")).collect()
    copies = F.broadcast(hot.select("id", "copies"))
    copy = F.pmod(F.xxhash64("dst"), F.coalesce("from.copies", F.lit(1)))
    places = (edges.alias("e").join(copies.alias("from"), F.col("src") == F.col("from.id"), "left")
              .join(copies.alias("to"), F.col("dst") == F.col("to.id"), "left")
              .select("src", "dst", F.pmod(F.hash("src") + copy, F.lit(parts)).cast("int").alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("to.copies", F.lit(1)) - 1)).alias("copy"))
              .select("src", "dst", "own", "copy", F.pmod(F.hash("dst") + F.col("copy"), F.lit(parts)).cast("int").alias("other")))
    packed = (places.repartitionById(parts, "own").sortWithinPartitions("own", "other", "dst")
              .mapInArrow(_pack_edges, "own int, other int, sources binary, targets binary, starts binary, "
                                          "counts binary"))

    def both_ends(row) -> Iterator[tuple]:
        yield row.own, ("out", row.other, row.sources, (row.starts, row.counts))
        yield row.other, ("in", row.own, row.targets, None)

    def lay_out(block: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Replace ids by places among the block's sorted ids."""
        lists = [(kind, other, np.frombuffer(ids, np.int64), more) for _, (kind, other, ids, more) in rows]
        at_home = np.array([row.id for row in spread if row.home == block], np.int64)
        ids = np.unique(np.concatenate([at_home, *(np.unique(own) for _, _, own, _ in lists)]))
        degree = np.zeros(len(ids), np.int64)
        edges_out = []
        for kind, other, own, more in lists:
            at = np.searchsorted(ids, own).astype(np.int32)
            if kind == "in":
                yield block, ("in", other, at)
            else:
                starts, counts = np.frombuffer(more[0], np.int64), np.frombuffer(more[1], bool)
                degree += np.bincount(at[counts], minlength=len(ids))
                edges_out.append((block, ("out", other, (at, starts.astype(np.int32)))))
        for row in spread:
            degree[ids == row.id] = row.out_degree  # here is only a part of its edges
        yield block, ("ids", block, (ids, degree))
        yield from edges_out

    laid = (packed.rdd.flatMap(both_ends).partitionBy(parts, _own_block)
            .mapPartitionsWithIndex(lay_out, preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK))
    found = tuple(laid.filter(lambda row, kind=kind: row[1][0] == kind).mapValues(lambda value: value[1:])
                  .persist(StorageLevel.MEMORY_AND_DISK) for kind in ("ids", "out", "in"))
    for rows in found:
        rows.count()
    laid.unpersist()
    return found


def _unpack_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, ids, ranks in zip(*batch.columns):
            own = np.frombuffer(ids.as_py(), np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(own), block.as_py(), np.int32)), pa.array(own),
                 pa.array(np.frombuffer(ranks.as_py(), np.float64))], names=["block", "id", "rank"])


def pagerank(edges: DataFrame, tol: float = 1e-4, reset: float = 0.15,
             max_rounds: int = 10_000, edges_per_partition: int = 10_000_000) -> DataFrame:
    """Tolerance-driven PageRank; ranks are scaled to sum to the vertex count.

    Every vertex starts with rank = delta = ``reset``.  Each round, vertices
    whose delta exceeds ``tol`` send ``delta / out_degree`` along each out-edge
    (duplicate edges and loops count); a receiver's new delta is
    ``(1 - reset) * sum`` and is added to its rank, and non-receivers go quiet.
    Rounds stop when nothing is sent.

    Nearly all vertices send in each of some fifty rounds, so what a message
    weighs decides the cost.  The graph is therefore cut into blocks of vertices
    once, and each block keeps its edges out, ordered by the block and vertex they
    lead to.  In a round it sends every other block one array of sums, eight bytes
    for each vertex reached there, whose order both know from the start; no ids
    travel.  Edges and ranks stay where they are.  A lost executor repeats at most
    ``CHECKPOINT_ROUNDS`` rounds.

    There are as many blocks as the default parallelism, or more if a block
    would have over ``edges_per_partition`` edges.
    """
    spark = edges.sparkSession
    edges = materialize_edges(edges)
    edge_count = edges.count()
    parts = max(spark.sparkContext.defaultParallelism, -(-edge_count // edges_per_partition), 1)
    vertices, edges_out, edges_in = _edge_blocks(edges, edge_count, parts)

    def start(value: tuple) -> tuple:
        _, (ids, degree) = value
        return np.full(len(ids), float(reset)), np.full(len(ids), float(reset)), np.maximum(degree, 1)

    def send(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The block's state comes first, then its edges."""
        block, (delta, _, degree) = next(rows)
        given = np.where(delta > tol, delta / degree, 0.0)
        if given.any():
            for _, (other, (sources, starts)) in rows:
                yield other, (block, np.add.reduceat(given[sources], starts))

    def receive(rows: Iterator[tuple]) -> Iterator[tuple]:
        """The block's state comes first, then the places that each block's sums are for, then the sums."""
        block, (_, rank, degree) = next(rows)
        places, total = {}, np.zeros(len(rank))
        for _, (other, values) in rows:
            if other in places:
                total[places[other]] += values
            else:
                places[other] = values
        delta = (1.0 - reset) * total
        yield block, (delta, rank + delta, degree)

    state = vertices.mapValues(start).persist(StorageLevel.MEMORY_AND_DISK)
    for round_no in range(1, max_rounds + 1):
        started = time.perf_counter()
        sent = (state.union(edges_out).mapPartitions(send).partitionBy(parts, _own_block)
                .mapPartitions(iter, preservesPartitioning=True))  # serialized as the others are, so they stay as they are
        following = (state.union(edges_in).union(sent).mapPartitions(receive, preservesPartitioning=True)
                     .persist(StorageLevel.MEMORY_AND_DISK))
        if round_no % CHECKPOINT_ROUNDS == 0:
            following.checkpoint()
        active = following.map(lambda row: int(np.count_nonzero(row[1][0] > tol))).sum()
        state.unpersist()
        state = following
        log.debug("pagerank round %d: %.3fs", round_no, time.perf_counter() - started)
        if not active:
            log.info("pagerank converged after %d rounds", round_no)
            break
    else:
        raise RuntimeError(f"pagerank did not converge within {max_rounds} rounds")

    def with_ids(rows: Iterator[tuple]) -> Iterator[tuple]:
        block, (_, (ids, _)) = next(rows)
        _, (_, rank, _) = next(rows)
        yield block, ids.tobytes(), rank.tobytes()

    packed = spark.createDataFrame(vertices.union(state).mapPartitions(with_ids), "block int, ids binary, ranks binary")
    # Of a vertex with copies in several blocks, the one in its own block counts.
    ranks = (packed.mapInArrow(_unpack_ranks, "block int, id long, rank double")
             .where(F.col("block") == F.pmod(F.hash("id"), F.lit(parts))).select("id", "rank").checkpoint(eager=True))
    for rows in (vertices, edges_out, edges_in, state):
        rows.unpersist()
    vertex_count, total = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
    scale = vertex_count / total if total else 1.0
    return ranks.select("id", (F.col("rank") * F.lit(scale)).alias("rank"))


# ---------------------------------------------------------------- components

def _large_star(pairs: DataFrame) -> DataFrame:
    """Link every larger neighbour of x to the smallest id around x."""
    both = pairs.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
        pairs.select(F.col("v").alias("x"), F.col("u").alias("y")))
    smallest = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
    return (join_per_key(both.where(F.col("y") > F.col("x")), smallest, "x")
            .select(F.col("y").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link u and each of its smaller neighbours to the smallest of them."""
    smallest = pairs.groupBy("u").agg(F.min("v").alias("m"))
    return (join_per_key(pairs, smallest, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"),
                    F.col("m").alias("v")).distinct())


def _is_star_forest(pairs: DataFrame) -> bool:
    """True when every component is a star centred on its smallest id."""
    roles = pairs.select(F.col("u").alias("x"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
        pairs.select(F.col("v").alias("x"), F.lit(0).alias("leaf"), F.lit(1).alias("centre")))
    per_vertex = roles.groupBy("x").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    broken = per_vertex.where((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("centre") >= 1)))
    return broken.isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label each vertex with the smallest id of its undirected component (see ``component_links``)."""
    edges = materialize_edges(edges)
    links = component_links(simple_undirected(edges).checkpoint(eager=True), max_rounds)
    return (endpoint_ids(edges).join(links, "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def component_links(simple: DataFrame, max_rounds: int = 200) -> DataFrame:
    """The smallest id of its component for every other vertex: ``id, component``.

    ``simple`` is the stored result of ``simple_undirected``.
    Uses alternating large-star and small-star contraction (Kiveris et al.,
    SoCC 2014), which needs O(log^2 n) rounds whatever the graph's depth.  Each
    undirected edge is held once as ``(u, v)`` with ``u > v``; the loop ends
    when the edges form stars centred on each component's minimum.
    """
    pairs = simple.select(F.col("b").alias("u"), F.col("a").alias("v"))
    for round_no in range(1, max_rounds + 1):
        pairs = _small_star(_large_star(pairs).checkpoint(eager=True)).checkpoint(eager=True)
        if _is_star_forest(pairs):
            log.info("components converged after %d rounds", round_no)
            break
    else:
        raise RuntimeError(f"components did not converge within {max_rounds} rounds")
    return pairs.select(F.col("u").alias("id"), F.col("v").alias("component"))


# ---------------------------------------------------------------- triangles

def simple_undirected(edges: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(a, b)`` with ``a < b``; loops removed."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
            .distinct())


def contact_counts(simple: DataFrame) -> DataFrame:
    """Neighbours of each vertex, ``id, contacts``, from the result of ``simple_undirected``."""
    return (simple.select(F.explode(F.array("a", "b")).alias("id"))
            .groupBy("id").agg(F.count(F.lit(1)).alias("contacts")))


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the simple undirected graph, zeros included (see ``triangle_corners``)."""
    edges = materialize_edges(edges)
    simple = simple_undirected(edges).checkpoint(eager=True)
    return (endpoint_ids(edges).join(triangle_corners(simple, contact_counts(simple)), "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def triangle_corners(simple: DataFrame, contacts: DataFrame) -> DataFrame:
    """Triangles through each vertex that is in any: ``id, triangles``.

    ``simple`` is the stored result of ``simple_undirected``, ``contacts`` that of ``contact_counts``.
    Edges are oriented from the lower to the higher (degree, id) end, so every
    vertex has at most sqrt(2m) out-neighbours and a hub's many neighbours
    point at it rather than from it (Suri and Vassilvitskii, WWW 2011).  Each
    oriented edge p -> q then meets the out-neighbour lists of both ends; their
    intersection holds exactly the triangles whose two lowest corners are p and
    q, so every triangle is found once and no candidate pairs are generated.
    """
    da = contacts.select(F.col("id").alias("a"), F.col("contacts").alias("da"))
    db = contacts.select(F.col("id").alias("b"), F.col("contacts").alias("db"))
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = (simple.join(da, "a").join(db, "b")
                .select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("p"),
                        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("q")))
    # Out-neighbour lists: at most sqrt(2m) ids each because of the orientation.
    out_lists = oriented.groupBy("p").agg(F.collect_list("q").alias("out")).checkpoint(eager=True)
    # The lowest corner of a triangle has two out-neighbours, the second one has one, so other edges stay out.
    sides = out_lists.where(F.size("out") > 1).select("p", F.explode("out").alias("q"))
    closed = (join_per_key(sides, out_lists.select(F.col("p").alias("q"), F.col("out").alias("out_q")), "q")
              .join(out_lists.select("p", F.col("out").alias("out_p")), "p")
              .select("p", "q", F.array_intersect("out_p", "out_q").alias("r"))
              .where(F.size("r") > 0))

    def corner(vertex, triangles):
        return F.struct(vertex.alias("id"), triangles.cast("bigint").alias("n"))

    found = F.size("r")
    corners = F.concat(F.array(corner(F.col("p"), found), corner(F.col("q"), found)),
                       F.transform("r", lambda third: corner(third, F.lit(1))))
    return closed.select(F.inline(corners)).groupBy("id").agg(F.sum("n").alias("triangles"))


# ---------------------------------------------------------------- distances

#: A frontier of up to so many rows is sent to all tasks; a larger one is joined by vertex.
SMALL_FRONTIER = 200_000


def hops_to(edges: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Fewest edges from each vertex to each of a few landmarks that it can reach: ``id, landmark, hops``.

    Breadth-first search from all ``landmarks(id)`` at once, against the
    direction of the edges.  Each round extends only the rows found in the round
    before, so the work shrinks with them.  Every time the number of rounds has
    doubled, edges into vertices that know all landmarks are dropped: nothing
    new can be found there.  A round's rows are counted, and sent to all tasks
    only while they are few; otherwise hot vertices are split over tasks.
    """
    checkpoint_root(edges.sparkSession)
    back = (edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("id"), F.col("src").alias("next"))
            .distinct().checkpoint(eager=True))
    frontier = landmarks.select("id", F.col("id").alias("landmark"), F.lit(0).alias("hops")).distinct().checkpoint()
    reached, size, targets = frontier, frontier.count(), frontier.count()
    key, rounds = ["id", "landmark"], 0
    while size:
        rounds += 1
        if size <= SMALL_FRONTIER:
            steps = back.join(F.broadcast(frontier), "id")
        else:
            by_vertex = frontier.groupBy("id").agg(F.collect_list(F.struct("landmark", "hops")).alias("known"))
            steps = join_per_key(back, by_vertex, "id").select("next", F.inline("known"))
        found = (steps.select(F.col("next").alias("id"), "landmark", (F.col("hops") + 1).alias("hops")).distinct()
                 .join(reached.select(*key), key, "left_anti").checkpoint(eager=True))
        frontier, size = found, found.count()
        reached = reached.union(found)
        if rounds & (rounds - 1) == 0 or rounds % 32 == 0:
            reached = reached.checkpoint(eager=True)  # keeps the plan short
            done = reached.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == targets)
            back = back.join(done.select(F.col("id").alias("next")), "next", "left_anti").select(
                "id", "next").checkpoint(eager=True)
    return reached


# ---------------------------------------------------------------- suggestions

#: Longest piece of an account's list of contacts that travels as one row.
LIST_PIECE = 10_000
#: So many listed contacts are counted at once.
CONTACTS_AT_ONCE = 2_000_000
#: An existing edge takes this off a count, which no number of paths makes up for.
KNOWN = 1 << 48


def _most_listed(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` most listed contacts of each ``(src, piece)``; rows come in that order, and its own lists rule contacts out."""
    def counted(*columns: np.ndarray) -> list[np.ndarray]:
        src, piece, suggested, n = (c[np.lexsort(columns[2::-1])] for c in columns)
        first = np.ones(len(src), bool)
        first[1:] = (np.diff(src) != 0) | (np.diff(piece) != 0) | (np.diff(suggested) != 0)
        at = np.flatnonzero(first)
        return [src[at], piece[at], suggested[at], np.add.reduceat(n, at) if len(at) else n]

    def best(src: np.ndarray, piece: np.ndarray, suggested: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        new = (n > 0) & (suggested != src)
        src, piece, suggested, n = (c[new] for c in (src, piece, suggested, n))
        order = np.lexsort((suggested, -n, piece, src))
        src, piece, suggested, n = (c[order] for c in (src, piece, suggested, n))
        first = np.ones(len(src), bool)
        first[1:] = (np.diff(src) != 0) | (np.diff(piece) != 0)
        place = np.arange(len(src))
        top = place - np.maximum.accumulate(np.where(first, place, 0)) < k
        return pa.RecordBatch.from_arrays([pa.array(c[top]) for c in (src, suggested, n)],
                                          names=["src", "suggested", "mutuals"])

    open_group = [np.zeros(0, np.int64)] * 4  # the last one read may go on
    for batch in batches:
        src, piece, weight = (batch.column(i).to_numpy() for i in range(3))
        ends = np.cumsum(batch.column(3).value_lengths().to_numpy())
        start = 0
        while start < len(src):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + CONTACTS_AT_ONCE, "right")))
            rows, sizes = slice(start, end), np.diff(ends[start:end], prepend=before)
            fresh = [np.repeat(src[rows], sizes), np.repeat(piece[rows], sizes),
                     batch.column(3)[rows].flatten().to_numpy(), np.repeat(weight[rows], sizes)]
            found = counted(*(np.concatenate(c) for c in zip(open_group, fresh)))
            goes_on = (found[0] == src[end - 1]) & (found[1] == piece[end - 1])
            yield best(*(c[~goes_on] for c in found))
            open_group = [c[goes_on] for c in found]
            start = end
    yield best(*open_group)


def shared_contacts(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each vertex the ``k`` vertices that most of its own targets point to: ``id, position, suggested, mutuals``.

    Neither the vertex itself nor its targets are suggested; ties go to the
    smaller id.  Repeated edges count once and loops not at all.

    There are many more two-step paths than edges, and hardly two alike arise in
    one task.  So each vertex is sent its targets' whole lists, eight bytes for a
    path, and the paths are counted where they arrive.  Vertices that very many
    point to, and those with very long lists, are split over tasks.
    """
    edges = materialize_edges(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    sizes = (edges.groupBy("src").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LIST_PIECE)
             .select("src", F.ceil(F.col("n") / LIST_PIECE).alias("pieces")))
    edges = (edges.join(sizes, "src", "left").select("src", "dst", F.coalesce("pieces", F.lit(1)).alias("pieces"))
             .checkpoint(eager=True))

    def piece_of(target) -> Column:
        return F.pmod(F.xxhash64(target), F.col("pieces"))

    lists = edges.groupBy("src", piece_of("dst").alias("piece")).agg(F.collect_list("dst").alias("targets"))
    offered = join_per_key(edges, lists.select(F.col("src").alias("dst"), "targets"), "dst")
    whole = offered.where("pieces = 1").select("src", F.lit(0).cast("long").alias("piece"), "targets")
    split = (offered.where("pieces > 1")
             .select("src", "pieces", "targets", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"))
             .select("src", "piece", F.filter("targets", lambda t: piece_of(t) == F.col("piece")).alias("targets")))
    weighted = [rows.select("src", "piece", F.lit(weight).cast("long").alias("weight"), "targets")
                for rows, weight in ((whole, 1), (split, 1), (lists, -KNOWN))]
    best = (reduce(DataFrame.union, weighted).repartition("src", "piece").sortWithinPartitions("src", "piece")
            .mapInArrow(lambda batches: _most_listed(batches, k), "src long, suggested long, mutuals long"))
    order = Window.partitionBy("src").orderBy(F.desc("mutuals"), "suggested")
    return (best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
            .select(F.col("src").alias("id"), "position", "suggested", "mutuals"))
