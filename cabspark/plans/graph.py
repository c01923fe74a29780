"""Network jobs on NYC and Chicago trips: routes, degrees, PageRank, communities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cabspark.operators import costs, graph
from cabspark.plans.common import chicago_trips, yellow_trips
from cabspark.plans.trips import CHICAGO_TRIP_TABLE_SQL

# NYC network trips: positive latitudes and both 3-decimal cells known (DuckDB SQL).
NYC_NETWORK_SQL = r"""
SELECT * FROM (
  SELECT
    CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(38,16)), 3) AS VARCHAR) || ',' ||
      CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(38,16)), 3) AS VARCHAR) AS src,
    CAST(round(TRY_CAST(dropoff_latitude AS DECIMAL(38,16)), 3) AS VARCHAR) || ',' ||
      CAST(round(TRY_CAST(dropoff_longitude AS DECIMAL(38,16)), 3) AS VARCHAR) AS dst
  FROM yellow_2015
  WHERE TRY_CAST(pickup_latitude AS DOUBLE) > 0 AND TRY_CAST(dropoff_latitude AS DOUBLE) > 0
) WHERE src IS NOT NULL AND dst IS NOT NULL
"""

# Chicago network trips on 1-decimal cells.
CHICAGO_NETWORK_SQL = r"""
SELECT * FROM (
  SELECT
    CAST(round(TRY_CAST(pickup_centroid_latitude AS DECIMAL(38,16)), 1) AS VARCHAR) || ',' ||
      CAST(round(TRY_CAST(pickup_centroid_longitude AS DECIMAL(38,16)), 1) AS VARCHAR) AS src,
    CAST(round(TRY_CAST(dropoff_centroid_latitude AS DECIMAL(38,16)), 1) AS VARCHAR) || ',' ||
      CAST(round(TRY_CAST(dropoff_centroid_longitude AS DECIMAL(38,16)), 1) AS VARCHAR) AS dst
  FROM chicago_trips
  WHERE TRY_CAST(pickup_centroid_latitude AS DOUBLE) > 0 AND TRY_CAST(dropoff_centroid_latitude AS DOUBLE) > 0
) WHERE src IS NOT NULL AND dst IS NOT NULL
"""


def _routes_sql(network: str) -> str:
    return f"SELECT src, dst, count(*) AS trips FROM ({network}) GROUP BY ALL"


def pagerank_sql(network: str, rounds: int = 10, reset: float = 0.15) -> str:
    """PageRank unrolled into one CTE per round, scaled to sum to the vertex count."""
    ctes = [
        f"e AS ({_routes_sql(network)})",
        "o AS (SELECT src, sum(trips) AS w FROM e GROUP BY src)",
        "ne AS (SELECT e.src, e.dst, CAST(e.trips AS DOUBLE) / o.w AS p FROM e JOIN o USING (src))",
        "v AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "r0 AS (SELECT id, 1.0::DOUBLE AS rank FROM v)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"r{i} AS (SELECT v.id, {reset} + {1 - reset} * coalesce(c.s, 0) AS rank FROM v LEFT JOIN "
            f"(SELECT ne.dst, sum(r.rank * ne.p) AS s FROM ne JOIN r{i - 1} r ON ne.src = r.id GROUP BY ne.dst) c "
            f"ON v.id = c.dst)"
        )
    return (
        "WITH " + ",\n".join(ctes)
        + f"\nSELECT id, rank * (SELECT count(*) FROM v) / (SELECT sum(rank) FROM r{rounds}) AS pagerank FROM r{rounds}"
    )


def label_propagation_sql(network: str, rounds: int = 5) -> str:
    """Label propagation unrolled into one CTE per round."""
    ctes = [
        f"e AS ({_routes_sql(network)})",
        "nb AS (SELECT v, n, sum(trips) AS w FROM (SELECT dst AS v, src AS n, trips FROM e "
        "UNION ALL SELECT src AS v, dst AS n, trips FROM e) GROUP BY ALL)",
        "vx AS (SELECT src AS id FROM e UNION SELECT dst FROM e)",
        "l0 AS (SELECT id, id AS label FROM vx)",
    ]
    for i in range(1, rounds + 1):
        ctes.append(
            f"l{i} AS (SELECT v AS id, label FROM (SELECT nb.v, l.label, sum(nb.w) AS votes FROM nb "
            f"JOIN l{i - 1} l ON nb.n = l.id GROUP BY ALL) "
            f"QUALIFY row_number() OVER (PARTITION BY v ORDER BY votes DESC, label ASC) = 1)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id, label FROM l{rounds}"


LOCATION_VERTICES_SQL = f"SELECT src AS id FROM ({NYC_NETWORK_SQL}) UNION SELECT dst FROM ({NYC_NETWORK_SQL})"
TOP_ROUTES_SQL = _routes_sql(NYC_NETWORK_SQL)
TOP_K_ROUTES_SQL = f"{TOP_ROUTES_SQL} ORDER BY trips DESC, src, dst LIMIT 10"
CHICAGO_TOP_ROUTES_SQL = _routes_sql(CHICAGO_NETWORK_SQL)
IN_DEGREES_SQL = f"SELECT dst AS id, count(*) AS in_degree FROM ({NYC_NETWORK_SQL}) GROUP BY dst"
OUT_DEGREES_SQL = f"SELECT src AS id, count(*) AS out_degree FROM ({NYC_NETWORK_SQL}) GROUP BY src"
DEGREE_RATIO_SQL = (
    f"SELECT id, in_degree, out_degree, CAST(in_degree AS DOUBLE) / out_degree AS degree_ratio "
    f"FROM ({IN_DEGREES_SQL}) JOIN ({OUT_DEGREES_SQL}) USING (id)"
)
TOP_DESTINATION_RATIO_SQL = f"{DEGREE_RATIO_SQL} ORDER BY degree_ratio DESC, id LIMIT 10"
TOP_ORIGIN_RATIO_SQL = f"{DEGREE_RATIO_SQL} ORDER BY degree_ratio ASC, id LIMIT 10"
PAGERANK_SQL = pagerank_sql(NYC_NETWORK_SQL)
CHICAGO_PAGERANK_SQL = pagerank_sql(CHICAGO_NETWORK_SQL)
LABEL_PROPAGATION_SQL = label_propagation_sql(NYC_NETWORK_SQL)
COMMUNITY_SIZES_SQL = f"SELECT label, count(*) AS vertices FROM ({LABEL_PROPAGATION_SQL}) GROUP BY label"
CHICAGO_COMMUNITY_SIZES_SQL = (
    f"SELECT label, count(*) AS vertices FROM ({label_propagation_sql(CHICAGO_NETWORK_SQL)}) GROUP BY label"
)

# Mean drive between two Chicago cells against the straight line between them.
ROUTE_DETOURS_SQL = f"""
WITH t AS (
  SELECT src, dst, count(*) AS trips, avg(CAST(trip_distance AS DOUBLE)) AS mean_miles FROM ({CHICAGO_TRIP_TABLE_SQL})
  WHERE pickup_latitude > 0 AND dropoff_latitude > 0 AND src IS NOT NULL AND dst IS NOT NULL AND trip_distance > 0 GROUP BY ALL
), p AS (
  SELECT *, radians(CAST(split_part(src, ',', 1) AS DOUBLE)) AS a, radians(CAST(split_part(src, ',', 2) AS DOUBLE)) AS b,
    radians(CAST(split_part(dst, ',', 1) AS DOUBLE)) AS c, radians(CAST(split_part(dst, ',', 2) AS DOUBLE)) AS d FROM t
), s AS (
  SELECT *, 2 * 3958.8 * asin(sqrt(pow(sin((c - a) / 2), 2) + cos(a) * cos(c) * pow(sin((d - b) / 2), 2))) AS straight_miles FROM p
)
SELECT src, dst, trips, mean_miles, straight_miles, mean_miles / NULLIF(straight_miles, 0) AS detour FROM s
"""


def nyc_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted NYC edges from the per-mile cost rows (zero-mile and negative-fare trips included)."""
    per_mile = costs.per_mile_costs(yellow_trips(spark, data_dir))
    return graph.route_counts(graph.network_trips(per_mile))


def chicago_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted Chicago edges between 1-decimal area cells."""
    return graph.route_counts(graph.network_trips(chicago_trips(spark, data_dir)))


def location_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct NYC cells that start or end a network trip: the vertices."""
    return graph.vertices(nyc_routes(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC trips per origin and destination cell, most travelled first."""
    return graph.top_routes(nyc_routes(spark, data_dir))


def top_k_routes(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most travelled NYC cell pairs."""
    return graph.top_routes(nyc_routes(spark, data_dir)).limit(k)


def chicago_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago trips per origin and destination area cell, most travelled first."""
    return graph.top_routes(chicago_routes(spark, data_dir))


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much longer Chicago taxis drive between two area cells than the straight line."""
    return graph.route_detours(graph.network_trips(chicago_trips(spark, data_dir)))


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips arriving at each NYC cell, largest first."""
    return graph.in_degrees(nyc_routes(spark, data_dir)).orderBy("in_degree", "id", ascending=[False, True])


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips departing from each NYC cell, largest first."""
    return graph.out_degrees(nyc_routes(spark, data_dir)).orderBy("out_degree", "id", ascending=[False, True])


def degree_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals over departures per NYC cell: high marks destinations, low marks origins."""
    return graph.degree_ratio(nyc_routes(spark, data_dir))


def top_destination_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten NYC cells receiving the most trips relative to those they send."""
    return graph.top_k(degree_ratio(spark, data_dir), "degree_ratio", 10, ascending=False)


def top_origin_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten NYC cells sending the most trips relative to those they receive."""
    return graph.top_k(degree_ratio(spark, data_dir), "degree_ratio", 10, ascending=True)


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC cells ranked by 10 rounds of PageRank (reset 0.15)."""
    return graph.pagerank(nyc_routes(spark, data_dir))


def top_pagerank_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten NYC cells with the highest PageRank."""
    return graph.top_k(pagerank(spark, data_dir), "pagerank", 10)


def chicago_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago area cells ranked by 10 rounds of PageRank (reset 0.15)."""
    return graph.pagerank(chicago_routes(spark, data_dir))


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC cell communities after 5 rounds of label propagation."""
    return graph.label_propagation(nyc_routes(spark, data_dir))


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC cells per label-propagation community, largest first."""
    return graph.community_sizes(label_propagation(spark, data_dir))


def chicago_community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chicago cells per community after 5 rounds of label propagation."""
    return graph.community_sizes(graph.label_propagation(chicago_routes(spark, data_dir)))
