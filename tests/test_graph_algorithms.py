"""PageRank, components and triangles on small graphs and against brute force."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import pytest

from tessera.operators import graph
from tessera.plans import follows
from tests.conftest import duck, plan_text

# Spark's sample follower graph: 2->1, 4->1, 1->2, 6->3, 7->3, 7->6, 6->7, 3->7.
SAMPLE_EDGES = [(2, 1), (4, 1), (1, 2), (6, 3), (7, 3), (7, 6), (6, 7), (3, 7)]
SAMPLE_RANKS = {1: 1.459623, 2: 1.390756, 3: 0.999852, 4: 0.150076, 6: 0.701716, 7: 1.297977}
SAMPLE_COMPONENTS = {1: 1, 2: 1, 4: 1, 3: 3, 6: 3, 7: 3}
SAMPLE_TRIANGLES = {1: 0, 2: 0, 4: 0, 3: 1, 6: 1, 7: 1}

# A duplicate edge, a loop and sinks.
ODD_EDGES = [(10, 11), (10, 11), (11, 12), (12, 10), (11, 10), (12, 12), (12, 13), (20, 21), (22, 21)]
ODD_RANKS = {10: 1.456817, 11: 1.601633, 12: 1.456817, 13: 0.776220, 20: 0.363513, 21: 0.981486, 22: 0.363513}
ODD_COMPONENTS = {10: 10, 11: 10, 12: 10, 13: 10, 20: 20, 21: 20, 22: 20}
ODD_TRIANGLES = {10: 1, 11: 1, 12: 1, 13: 0, 20: 0, 21: 0, 22: 0}


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src bigint, dst bigint")


@pytest.mark.parametrize("pairs,ranks", [(SAMPLE_EDGES, SAMPLE_RANKS), (ODD_EDGES, ODD_RANKS)])
def test_pagerank_fixture(spark, pairs, ranks):
    got = {r.id: r.rank for r in graph.pagerank(_edges(spark, pairs)).collect()}
    assert got.keys() == ranks.keys()
    for k, v in ranks.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(len(got))


@pytest.mark.parametrize("pairs,labels", [(SAMPLE_EDGES, SAMPLE_COMPONENTS), (ODD_EDGES, ODD_COMPONENTS)])
def test_components_fixture(spark, pairs, labels):
    got = {r.id: r.component for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert got == labels


@pytest.mark.parametrize("pairs,counts", [(SAMPLE_EDGES, SAMPLE_TRIANGLES), (ODD_EDGES, ODD_TRIANGLES)])
def test_triangles_fixture(spark, pairs, counts):
    got = {r.id: r.triangles for r in graph.triangle_counts(_edges(spark, pairs)).collect()}
    assert got == counts


def test_components_of_a_long_path(spark):
    """A 300-hop path with shuffled ids converges to one label, exactly."""
    ids = [(i * 7919) % 1000 + 5 for i in range(301)]
    pairs = list(zip(ids, ids[1:]))
    got = {r.id: r.component for r in graph.connected_components(_edges(spark, pairs)).collect()}
    assert set(got.values()) == {min(ids)}
    assert len(got) == len(set(ids))


def test_graph_with_no_edges(spark):
    empty = _edges(spark, [])
    assert graph.connected_components(empty).count() == 0
    assert graph.triangle_counts(empty).count() == 0
    assert graph.pagerank(empty).count() == 0


def _brute_edges(data_dir):
    return duck(data_dir).execute(follows.EDGE_LIST_SQL).fetchall()


def _brute_pagerank(pairs, tol=1e-4, reset=0.15):
    out = defaultdict(int)
    for s, _ in pairs:
        out[s] += 1
    vertices = {v for e in pairs for v in e}
    rank = {v: reset for v in vertices}
    delta = dict(rank)
    while True:
        msgs = defaultdict(float)
        sent = False
        for s, d in pairs:
            if delta.get(s, 0.0) > tol:
                msgs[d] += delta[s] / out[s]
                sent = True
        if not sent:
            break
        delta = {v: (1 - reset) * m for v, m in msgs.items()}
        for v, x in delta.items():
            rank[v] += x
    total = sum(rank.values())
    return {v: r * len(vertices) / total for v, r in rank.items()}


def _brute_components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d in pairs:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return {v: find(v) for v in parent}


def test_pagerank_matches_brute_force(spark, sf001):
    want = _brute_pagerank(_brute_edges(sf001))
    got = {r.id: r.rank for r in follows.vertex_pagerank(spark, sf001).collect()}
    assert got.keys() == want.keys()
    worst = max(abs(got[k] - want[k]) for k in want)
    assert worst < 1e-9


def test_components_match_union_find(spark, sf001):
    want = _brute_components(_brute_edges(sf001))
    got = {r.id: r.component for r in follows.vertex_components(spark, sf001).collect()}
    assert got == want


def test_component_sizes_laws(spark, sf001):
    rows = follows.component_sizes(spark, sf001).collect()
    n_edges = follows.edge_count(spark, sf001).first().edges
    n_vertices = follows.vertex_components(spark, sf001).count()
    assert sum(r.vertices for r in rows) == n_vertices
    assert sum(r.edges for r in rows) == n_edges
    assert [r.vertices for r in rows] == sorted((r.vertices for r in rows), reverse=True)


def test_top_ranked_users(spark, sf001):
    ranks = sorted(((r.rank, r.id) for r in follows.vertex_pagerank(spark, sf001).collect()),
                   key=lambda t: (-t[0], t[1]))[:10]
    rows = follows.top_ranked_users(spark, sf001).orderBy("position").collect()
    assert [r.id for r in rows] == [i for _, i in ranks]
    assert [r.position for r in rows] == list(range(1, 11))


def test_in_degree_quantiles_within_bounds(spark, sf001):
    counts = sorted(c for (c,) in duck(sf001).execute(
        f"WITH {follows.EDGES_CTE} SELECT count(*) FROM edges GROUP BY dst").fetchall())
    n = len(counts)
    for r in follows.approx_in_degree_quantiles(spark, sf001).collect():
        target = max(1, -(-int(r.p * n * 1e6) // int(1e6)))
        ok = [i + 1 for i, c in enumerate(counts) if c == r.value]
        assert ok and min(abs(i - target) for i in ok) <= 0.001 * n + 1
    assert follows.approx_in_degree_quantiles(spark, sf001).where("p = 1.0").first().value == counts[-1]


def test_data_dir_env_is_used():
    assert os.environ["TEST_DATA_DIR"]


def test_pagerank_with_a_hot_source(spark):
    """One account makes a third of all follows; ranks still match brute force."""
    pairs = [(1, d) for d in range(2, 302)] + [(d, (d * 7) % 300 + 2) for d in range(2, 302)] + \
        [(d, 1) for d in range(2, 302, 3)] + [(1, 5), (1, 5)]
    want = _brute_pagerank(pairs)
    got = {r.id: r.rank for r in graph.pagerank(_edges(spark, pairs)).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-9


def _brute_hops(pairs, landmarks):
    back = defaultdict(set)
    for s, d in pairs:
        back[d].add(s)
    out = {}
    for mark in landmarks:
        layer, hops = {mark}, 0
        while layer:
            out.update({(v, mark): hops for v in layer})
            hops += 1
            layer = {s for v in layer for s in back[v] if (s, mark) not in out}
    return out


@pytest.mark.parametrize("small", [0, 1_000])
def test_hops_match_breadth_first_search(spark, monkeypatch, small):
    """A hub, a dense core and accounts that no landmark knows of, with frontiers joined in both ways."""
    monkeypatch.setattr(graph, "SMALL_FRONTIER", small)
    pairs = [(v, 1) for v in range(2, 400)] + [(v, v * 7 % 90) for v in range(200)] + [(1, 500), (500, 501), (501, 501)]
    marks = [1, 7, 501]
    found = graph.hops_to(_edges(spark, pairs), spark.createDataFrame([(m,) for m in marks], "id bigint")).collect()
    assert {(r.id, r.landmark): r.hops for r in found} == _brute_hops(pairs, marks)
    assert len(found) == len({(r.id, r.landmark) for r in found})


def test_hops_along_a_long_path(spark):
    pairs = [(v, v + 1) for v in range(150)]
    found = graph.hops_to(_edges(spark, pairs), spark.createDataFrame([(150,)], "id bigint")).collect()
    assert {r.id: r.hops for r in found} == {v: 150 - v for v in range(151)}


def test_suggestions_around_a_hub(spark, monkeypatch):
    """One account follows and is followed by most others; its list of contacts travels in pieces."""
    monkeypatch.setattr(graph, "LIST_PIECE", 20)
    pairs = [(0, v) for v in range(1, 200)] + [(v, 0) for v in range(1, 200, 2)] + \
        [(v, v * 3 % 200) for v in range(200)] + [(5, 6), (5, 6), (7, 7)]
    targets = defaultdict(set)
    for s, d in pairs:
        if s != d:
            targets[s].add(d)
    want = set()
    for a, own in list(targets.items()):
        mutuals = defaultdict(int)
        for b in own:
            for c in targets.get(b, ()):
                mutuals[c] += c != a and c not in own
        best = sorted((-n, c) for c, n in mutuals.items() if n)[:4]
        want |= {(a, i, c, -n) for i, (n, c) in enumerate(best, 1)}
    assert {tuple(r) for r in graph.shared_contacts(_edges(spark, pairs), k=4).collect()} == want


def test_account_report_matches_brute_force(spark, odd):
    """Every account once, with the same figures as plain Python finds."""
    con = duck(odd)
    pairs, names = _brute_edges(odd), defaultdict(list)
    for i, name in con.execute(follows.USER_NAMES_SQL).fetchall():
        names[i].append(name)
    near, into, out = defaultdict(set), defaultdict(int), defaultdict(int)
    for s, d in pairs:
        into[d] += 1
        out[s] += 1
        if s != d:
            near[s].add(d)
            near[d].add(s)
    groups, ranks = _brute_components(pairs), _brute_pagerank(pairs)
    sizes = defaultdict(int)
    for g in groups.values():
        sizes[g] += 1
    rows = follows.account_report(spark, odd).collect()
    assert len(rows) == len({r.id for r in rows}) and {r.id for r in rows} == set(groups) | set(names)
    for r in rows:
        assert r.username == (min(names[r.id], key=str.encode) if r.id in names else None)
        assert (r.followers, r.follows) == (into[r.id], out[r.id])
        if r.id not in groups:
            assert (r.page_rank, r.component, r.component_size, r.triangles, r.clustering) == (None, None, None, 0, None)
            continue
        n = len(near[r.id])
        triangles = sum(len(near[r.id] & near[b]) for b in near[r.id]) // 2
        assert (r.component, r.component_size, r.triangles) == (groups[r.id], sizes[groups[r.id]], triangles)
        assert r.clustering == pytest.approx(triangles / (n * (n - 1) / 2) if n > 1 else 0.0)
        assert r.page_rank == pytest.approx(ranks[r.id], abs=1e-9)


def test_suggestions_are_counted_where_lists_arrive(spark):
    """Two-step paths far outnumber edges, so none travels as a row of its own."""
    plan = plan_text(graph.shared_contacts(_edges(spark, [(1, 2), (2, 3), (3, 1)])))
    assert "hashpartitioning(src" in plan and not re.search(r"hashpartitioning\(src#\d+L?, suggested", plan)


def test_pagerank_seldom_writes_its_state(spark):
    """Some fifty rounds leave a few checkpoints, not one each."""
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    graph.pagerank(_edges(spark, SAMPLE_EDGES))
    assert 0 < len(set(os.listdir(folder)) - before) < 12
