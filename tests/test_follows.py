"""Follower-graph jobs against their reference SQL, plus graph laws."""

from __future__ import annotations

import pytest

from tessera.operators import graph
from tessera.plans import follows
from tests.conftest import assert_same_rows, duck, plan_text

ORACLE_CASES = [
    (follows.edge_list_load, follows.EDGE_LIST_SQL),
    (follows.user_names_load, follows.USER_NAMES_SQL),
    (follows.out_degree, follows.OUT_DEGREE_SQL),
    (follows.in_degree, follows.IN_DEGREE_SQL),
    (follows.followees_by_user, follows.FOLLOWEES_SQL),
    (follows.two_hop_counts, follows.TWO_HOP_SQL),
    (follows.edges_sorted, follows.EDGES_SORTED_SQL),
    (follows.first_edge, follows.FIRST_EDGE_SQL),
    (follows.first_edges, follows.FIRST_EDGES_SQL),
    (follows.top_followed, follows.TOP_FOLLOWED_SQL),
    (follows.edge_count, follows.EDGE_COUNT_SQL),
    (follows.edge_sources, follows.EDGE_SOURCES_SQL),
    (follows.edge_targets, follows.EDGE_TARGETS_SQL),
    (follows.follow_property_graph, follows.PROPERTY_GRAPH_SQL),
    (follows.dangling_follow_endpoints, follows.DANGLING_SQL),
    (follows.follow_triplets, follows.TRIPLETS_SQL),
    (follows.describe_follows, follows.DESCRIBE_SQL),
    (follows.follow_subgraph, follows.SUBGRAPH_SQL),
    (follows.follow_reciprocity, follows.RECIPROCITY_SQL),
    (follows.vertex_triangles, follows.TRIANGLES_SQL),
    (follows.user_triangles, follows.USER_TRIANGLES_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("job,sql", ORACLE_CASES[:14], ids=[j.__name__ for j, _ in ORACLE_CASES[:14]])
def test_matches_reference_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)


def test_parquet_round_trip_and_pushdown(spark, sf001, tmp_path):
    back = follows.edge_parquet_round_trip(spark, sf001, str(tmp_path / "edges"))
    assert_same_rows(back, duck(sf001), follows.EDGE_LIST_SQL)
    assert dict(back.dtypes) == {"src": "bigint", "dst": "bigint"}
    plan = plan_text(back.where("src = 5").select("dst"))
    assert "PushedFilters: [IsNotNull(src), EqualTo(src,5)]" in plan
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan


def test_top_k_is_planned_without_full_sort(spark, sf001):
    plan = plan_text(follows.first_edges(spark, sf001))
    assert "TakeOrderedAndProject" in plan


def test_no_python_udfs_or_cartesian_products(spark, sf001):
    for job in (follows.two_hop_counts, follows.follow_triplets, follows.dangling_follow_endpoints):
        plan = plan_text(job(spark, sf001))
        assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_odd_edge_lines_fail_loudly(spark):
    from pyspark.errors import PySparkException
    from tessera.sources.lines import edge_list
    for bad in [" 1 2", "1", "1 x", "1\t"]:
        with pytest.raises(PySparkException):
            edge_list(spark.createDataFrame([(bad,)], "line string")).collect()
    ok = edge_list(spark.createDataFrame([("# c",), ("",), ("1\t2 x\r",), ("3   3",)], "line string")).collect()
    assert sorted(tuple(r) for r in ok) == [(1, 2), (3, 3)]


def test_notify_runs_once_per_group(spark, odd, tmp_path):
    import os
    import uuid as _uuid
    folder = str(tmp_path)

    def notify(row):
        with open(os.path.join(folder, _uuid.uuid4().hex), "w") as f:
            f.write(str(row["id"]))

    groups = follows.user_lines_foreach_notify(spark, odd, notify)
    ids = sorted(open(os.path.join(folder, n)).read() for n in os.listdir(folder))
    assert ids == sorted(str(r.id) for r in groups.collect())
    assert len(ids) == len(set(ids))


def test_account_report_finds_the_joined_pairs_once(spark, sf0001, monkeypatch):
    calls, find = [], graph.simple_undirected
    monkeypatch.setattr(graph, "simple_undirected", lambda edges: calls.append(edges) or find(edges))
    assert follows.account_report(spark, sf0001).count() > 0
    assert len(calls) == 1
