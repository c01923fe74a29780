"""Trip network operators on the hand-worked graph and against unrolled SQL."""

import pytest

from cabspark.operators import graph
from cabspark.plans import graph as graph_jobs
from tests.helpers import check_against_sql

# The worked graph: A->B twice, A->C, B->C, C->A, C->E, D->A.
TRIPS = [("A", "B"), ("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "E"), ("D", "A")]


@pytest.fixture()
def routes(spark):
    return graph.route_counts(spark.createDataFrame(TRIPS, "src string, dst string"))


def test_degrees_and_ratio(spark, routes):
    ratio = {r.id: r.degree_ratio for r in graph.degree_ratio(routes).collect()}
    assert set(ratio) == {"A", "B", "C"}
    assert abs(ratio["A"] - 2 / 3) < 1e-9 and ratio["B"] == 2.0 and ratio["C"] == 1.0
    assert {r.id: r.in_degree for r in graph.in_degrees(routes).collect()} == {"A": 2, "B": 2, "C": 2, "E": 1}


def test_one_round_of_pagerank(spark, routes):
    ranks = {r.id: r.pagerank for r in graph.pagerank(routes, rounds=1, normalize=False).collect()}
    expected = {"A": 1.425, "B": 0.716667, "C": 1.283333, "D": 0.15, "E": 0.575}
    assert all(abs(ranks[k] - v) < 1e-6 for k, v in expected.items())


def test_pagerank_normalises_to_vertex_count(spark, routes):
    ranks = [r.pagerank for r in graph.pagerank(routes).collect()]
    assert len(ranks) == 5 and abs(sum(ranks) - 5.0) < 1e-9


def test_one_round_of_label_propagation(spark, routes):
    labels = {r.id: r.label for r in graph.label_propagation(routes, rounds=1).collect()}
    assert labels == {"A": "B", "B": "A", "C": "A", "D": "A", "E": "C"}


def test_self_loop_votes_twice(spark):
    routes = graph.route_counts(spark.createDataFrame([("X", "X"), ("X", "Y"), ("Z", "X")], "src string, dst string"))
    labels = {r.id: r.label for r in graph.label_propagation(routes, rounds=1).collect()}
    assert labels["X"] == "X"


SQL_JOBS = [
    (graph_jobs.top_routes, graph_jobs.TOP_ROUTES_SQL),
    (graph_jobs.top_k_routes, graph_jobs.TOP_K_ROUTES_SQL),
    (graph_jobs.route_detours, graph_jobs.ROUTE_DETOURS_SQL),
    (graph_jobs.degree_ratio, graph_jobs.DEGREE_RATIO_SQL),
    (graph_jobs.top_origin_ratio, graph_jobs.TOP_ORIGIN_RATIO_SQL),
    (graph_jobs.pagerank, graph_jobs.PAGERANK_SQL),
    (graph_jobs.chicago_pagerank, graph_jobs.CHICAGO_PAGERANK_SQL),
    (graph_jobs.label_propagation, graph_jobs.LABEL_PROPAGATION_SQL),
    (graph_jobs.chicago_community_sizes, graph_jobs.CHICAGO_COMMUNITY_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_JOBS, ids=[j.__name__ for j, _ in SQL_JOBS])
def test_network_jobs_match_sql(spark, odd, job, sql):
    check_against_sql(spark, job, sql, odd)


def test_community_sizes_sum_to_vertices(spark, odd):
    sizes = graph_jobs.community_sizes(spark, odd)
    assert sum(r.vertices for r in sizes.collect()) == graph_jobs.location_vertices(spark, odd).count()


def test_top_pagerank_locations_are_the_top_of_the_full_ranking(spark, odd):
    from tests.helpers import duck_rows

    top = graph_jobs.top_pagerank_locations(spark, odd).collect()
    full = sorted(duck_rows(graph_jobs.PAGERANK_SQL, odd, ["id", "pagerank"]), key=lambda r: (-r[1], r[0]))
    assert len(top) == min(10, len(full))
    tenth = full[len(top) - 1][1]
    for row in top:
        assert row.pagerank >= tenth - 1e-9
    assert [r.id for r in top[:5]] == [r[0] for r in full[:5]]
