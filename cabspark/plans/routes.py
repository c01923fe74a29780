"""Travel-time jobs: requests, answers, results tables, summaries and exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.operators import modes, routes, sampling
from cabspark.operators.lineage import cut_lineage, staged
from cabspark.plans.common import yellow_trips
from cabspark.plans.sampling import (
    COMBINE_FLEETS_SQL,
    QUOTA_BATCHES_SQL,
    VALID_ORDERED_SQL,
    combined_samples,
    ordered_valid_trips,
)
from cabspark.schema import TRAVEL_MODES
from cabspark.session import feed_key, work_path
from cabspark.sources.catalog import clone_table, define_table, replace_table, save_table
from cabspark.sources.feeds import read_feed
from cabspark.sources.files import export_tables
from cabspark.sources.jdbc import read_jdbc, write_jdbc

RESULTS_TABLE = "travel_times"
BACKUP_TABLE = "travel_times_backup"
ATTEMPT_LOG_TABLE = "route_attempt_log"
CAMPAIGN_LOG_TABLE = "campaign_attempt_log"
CAMPAIGN_RESULTS_TABLE = "campaign_travel_times"
DEFAULT_JDBC_URL = "jdbc:derby:memory:cabspark_trips;create=true"

# Requests: four per valid trip, departures moved into the future (DuckDB SQL).
ROUTE_REQUESTS_SQL = f"""
WITH v AS ({VALID_ORDERED_SQL}), m AS (SELECT unnest(['driving', 'transit', 'bicycling', 'walking']) AS mode)
SELECT trip_id, mode, pickup_latitude AS origin_latitude, pickup_longitude AS origin_longitude,
  dropoff_latitude AS destination_latitude, dropoff_longitude AS destination_longitude,
  CASE WHEN mode = 'transit' THEN pickup_datetime + to_weeks(CAST(floor(
         trunc((epoch_us(TIMESTAMP '2017-03-01 00:00:00') - epoch_us(pickup_datetime)) / 86400000000.0) / 7) + 2 AS INTEGER))
       ELSE pickup_datetime + to_weeks(156) END AS departure_time
FROM v CROSS JOIN m
"""

# Metrics of each distinct logged lookup.
ROUTE_METRICS_SQL = """
WITH a AS (
  SELECT * FROM route_responses
  QUALIFY row_number() OVER (PARTITION BY trip_id, mode, requested_at) = 1
), p AS (
  SELECT trip_id, mode, requested_at, error,
    CASE WHEN json_valid(response) THEN TRY_CAST(json_extract_string(response, '$.rows[0].elements[0].distance.value') AS BIGINT) END AS distance_m,
    CASE WHEN json_valid(response) THEN TRY_CAST(json_extract_string(response, '$.rows[0].elements[0].duration.value') AS BIGINT) END AS duration_s,
    CASE WHEN json_valid(response) THEN TRY_CAST(json_extract_string(response, '$.rows[0].elements[0].duration_in_traffic.value') AS BIGINT) END AS duration_in_traffic_s
  FROM a
)
SELECT trip_id, mode, requested_at, distance_m, duration_s, duration_in_traffic_s,
  distance_m IS NOT NULL AS ok, error
FROM p
"""

# One row per valid trip with at least one answered mode.
TRAVEL_TIMES_WIDE_SQL = f"""
WITH v AS ({VALID_ORDERED_SQL}), m AS ({ROUTE_METRICS_SQL}),
b AS (
  SELECT trip_id, mode, arg_max_null(distance_m, requested_at) AS d, arg_max_null(duration_s, requested_at) AS t,
    arg_max_null(duration_in_traffic_s, requested_at) AS tt
  FROM m WHERE ok GROUP BY trip_id, mode
), w AS (
  SELECT trip_id,
    max(d) FILTER (WHERE mode = 'driving') AS driving_distance,
    max(t) FILTER (WHERE mode = 'driving') AS driving_duration,
    max(tt) FILTER (WHERE mode = 'driving') AS driving_duration_in_traffic,
    max(d) FILTER (WHERE mode = 'transit') AS transit_distance,
    max(t) FILTER (WHERE mode = 'transit') AS transit_duration,
    max(d) FILTER (WHERE mode = 'bicycling') AS cycling_distance,
    max(t) FILTER (WHERE mode = 'bicycling') AS cycling_duration,
    max(d) FILTER (WHERE mode = 'walking') AS walking_distance,
    max(t) FILTER (WHERE mode = 'walking') AS walking_duration
  FROM b GROUP BY trip_id
)
SELECT v.trip_id, v.pickup_latitude AS origin_latitude, v.pickup_longitude AS origin_longitude,
  v.dropoff_latitude AS destination_latitude, v.dropoff_longitude AS destination_longitude,
  driving_distance, driving_duration, driving_duration_in_traffic, transit_distance, transit_duration,
  cycling_distance, cycling_duration, walking_distance, walking_duration,
  v.pickup_datetime + to_weeks(156) AS projected_time,
  v.pickup_datetime + to_weeks(CAST(floor(trunc((epoch_us(TIMESTAMP '2017-03-01 00:00:00')
    - epoch_us(v.pickup_datetime)) / 86400000000.0) / 7) + 2 AS INTEGER)) AS projected_transit_time
FROM v JOIN w USING (trip_id)
WHERE coalesce(driving_distance, transit_distance, cycling_distance, walking_distance) IS NOT NULL
"""

# Valid trips never looked up, with their lookup position.
PENDING_TRIPS_SQL = f"""
SELECT trip_id, fleet, position FROM ({VALID_ORDERED_SQL}) v
WHERE NOT EXISTS (SELECT 1 FROM route_responses r WHERE r.trip_id = v.trip_id)
"""

# Requests for the next daily batch of pending trips.
ENRICH_NEXT_BATCH_SQL = f"""
WITH p AS ({PENDING_TRIPS_SQL} ORDER BY position LIMIT 625), r AS ({ROUTE_REQUESTS_SQL})
SELECT r.* FROM r JOIN p USING (trip_id)
"""

# Pairs whose latest lookup has no distance.
RETRY_CANDIDATES_SQL = f"""
WITH m AS ({ROUTE_METRICS_SQL})
SELECT trip_id, mode, count(*) AS attempts, max(requested_at) AS last_requested_at,
  arg_max_null(error, requested_at) AS last_error
FROM m GROUP BY trip_id, mode HAVING NOT arg_max_null(ok, requested_at)
"""

# One current row per (trip, mode).
ROUTE_ATTEMPT_MERGE_SQL = f"""
WITH m AS ({ROUTE_METRICS_SQL})
SELECT trip_id, mode, count(*) AS attempts, min(requested_at) AS first_requested_at,
  max(requested_at) AS last_requested_at,
  CASE WHEN bool_or(ok) THEN 'ok' ELSE 'failed' END AS status,
  arg_max_null(distance_m, requested_at) FILTER (WHERE ok) AS distance_m,
  arg_max_null(duration_s, requested_at) FILTER (WHERE ok) AS duration_s,
  arg_max_null(duration_in_traffic_s, requested_at) FILTER (WHERE ok) AS duration_in_traffic_s
FROM m GROUP BY trip_id, mode
"""

# Per mode: lookups, failures, trips answered and valid trips lacking an answer.
LOOKUP_SUMMARY_SQL = f"""
WITH m AS ({ROUTE_METRICS_SQL}), v AS ({VALID_ORDERED_SQL}),
modes AS (SELECT unnest(['driving', 'transit', 'bicycling', 'walking']) AS mode)
SELECT modes.mode,
  (SELECT count(*) FROM m WHERE m.mode = modes.mode) AS attempts,
  (SELECT count(*) FROM m WHERE m.mode = modes.mode AND NOT ok) AS failed,
  (SELECT count(DISTINCT trip_id) FROM m WHERE m.mode = modes.mode AND ok) AS trips_answered,
  (SELECT count(*) FROM v WHERE NOT EXISTS (
     SELECT 1 FROM m WHERE m.trip_id = v.trip_id AND m.mode = modes.mode AND m.ok)) AS trips_missing
FROM modes
"""

# Lines written per exported table: one per row.
TABLES_EXPORT_SQL = f"""
SELECT 'taxis' AS table_name, count(*) AS rows FROM ({COMBINE_FLEETS_SQL})
UNION ALL SELECT 'trips', count(*) FROM ({TRAVEL_TIMES_WIDE_SQL})
UNION ALL SELECT 'green_sample', count(*) FROM green_sample
UNION ALL SELECT 'yellow_sample', count(*) FROM yellow_sample
"""

FAILED_LOOKUP_CLEANUP_SQL = f"SELECT * FROM ({TRAVEL_TIMES_WIDE_SQL}) WHERE driving_distance IS NOT NULL"
RESULTS_BACKUP_SQL = TRAVEL_TIMES_WIDE_SQL
SAMPLE_DATABASE_EXPORT_SQL = COMBINE_FLEETS_SQL

MODE_TIME_SUMMARY_SQL = f"""
WITH w AS ({TRAVEL_TIMES_WIDE_SQL}),
l AS (
  SELECT 'driving' AS mode, driving_distance AS d, driving_duration AS t FROM w
  UNION ALL SELECT 'transit', transit_distance, transit_duration FROM w
  UNION ALL SELECT 'cycling', cycling_distance, cycling_duration FROM w
  UNION ALL SELECT 'walking', walking_distance, walking_duration FROM w
), modes AS (SELECT unnest(['driving', 'transit', 'cycling', 'walking']) AS mode),
s AS (SELECT mode, count(*) AS trips, avg(t) AS mean_duration_s, avg(d) AS mean_distance_m,
        3.6 * sum(d) / NULLIF(sum(t), 0) AS speed_kmh
      FROM l WHERE d IS NOT NULL AND t IS NOT NULL GROUP BY mode)
SELECT modes.mode, coalesce(s.trips, 0) AS trips, s.mean_duration_s, s.mean_distance_m, s.speed_kmh
FROM modes LEFT JOIN s USING (mode)
"""

MODE_TIME_RATIOS_SQL = f"""
SELECT trip_id,
  CAST(transit_duration AS DOUBLE) / driving_duration AS transit_ratio,
  CAST(cycling_duration AS DOUBLE) / driving_duration AS cycling_ratio,
  CAST(walking_duration AS DOUBLE) / driving_duration AS walking_ratio,
  CAST(driving_duration_in_traffic AS DOUBLE) / driving_duration AS traffic_ratio
FROM ({TRAVEL_TIMES_WIDE_SQL}) WHERE driving_duration > 0
"""

# Each daily run of the campaign, answered by the first logged lookup of each pair.
ENRICHMENT_CAMPAIGN_SQL = f"""
WITH b AS ({QUOTA_BATCHES_SQL}), m AS ({ROUTE_METRICS_SQL}),
f AS (
  SELECT r.trip_id, r.mode, r.response IS NOT NULL AS answered, m.ok
  FROM (SELECT * FROM route_responses QUALIFY row_number() OVER (PARTITION BY trip_id, mode ORDER BY requested_at) = 1) r
  JOIN m USING (trip_id, mode, requested_at)
), t AS (
  SELECT b.batch, b.trip_id, coalesce(bool_or(ok), false) AS stored,
    coalesce(bool_or(answered) FILTER (WHERE mode = 'driving'), false) AS driving,
    coalesce(bool_or(answered) FILTER (WHERE mode = 'transit'), false) AS transit,
    coalesce(bool_or(answered) FILTER (WHERE mode = 'bicycling'), false) AS cycling,
    coalesce(bool_or(answered) FILTER (WHERE mode = 'walking'), false) AS walking
  FROM b LEFT JOIN f USING (trip_id) GROUP BY b.batch, b.trip_id
)
SELECT batch AS run, DATE '2017-03-01' + (batch - 1) AS run_date, count(*) AS trips, 4 * count(*) AS requests,
  count(*) FILTER (WHERE NOT driving) AS driving_faults, count(*) FILTER (WHERE NOT transit) AS transit_faults,
  count(*) FILTER (WHERE NOT cycling) AS cycling_faults, count(*) FILTER (WHERE NOT walking) AS walking_faults,
  count(*) FILTER (WHERE stored) AS stored_trips, 2500 - 4 * count(*) AS remaining_quota
FROM t GROUP BY batch
"""

# Whether each logged request asked for its trip's projected departure.
DEPARTURE_CHECK_SQL = f"""
WITH q AS (
  SELECT * FROM lookup_requests QUALIFY row_number() OVER (PARTITION BY trip_id, mode, requested_at) = 1
), e AS (
  SELECT q.*, CASE WHEN mode = 'transit' THEN pickup_datetime + to_weeks(CAST(floor(
      trunc((epoch_us(requested_at) - epoch_us(pickup_datetime)) / 86400000000.0) / 7) + 2 AS INTEGER))
    ELSE pickup_datetime + to_weeks(156) END AS expected_departure
  FROM q LEFT JOIN ({COMBINE_FLEETS_SQL}) c USING (trip_id)
)
SELECT e.trip_id, e.mode, e.requested_at, departure_time, expected_departure,
  CASE WHEN departure_time IS NULL OR expected_departure IS NULL THEN 'unknown'
    WHEN departure_time = expected_departure THEN 'exact'
    WHEN dayofweek(departure_time) = dayofweek(expected_departure)
      AND CAST(departure_time AS TIME) = CAST(expected_departure AS TIME) THEN 'comparable'
    ELSE 'wrong' END AS verdict,
  coalesce(m.ok, false) AS answered
FROM e LEFT JOIN ({ROUTE_METRICS_SQL}) m USING (trip_id, mode, requested_at)
"""

# Per pickup hour and mode: looked-up journeys against the real taxi ride.
TAXI_TIME_COMPARISON_SQL = f"""
WITH r AS (
  SELECT id AS trip_id, try_strptime(pickup_datetime, '%m/%d/%Y %I:%M:%S %p') AS p,
    try_strptime(Lpep_dropoff_datetime, '%m/%d/%Y %I:%M:%S %p') AS d FROM green_sample
  UNION ALL
  SELECT id, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') FROM yellow_sample
), w AS (
  UNPIVOT (SELECT trip_id, driving_duration AS driving, transit_duration AS transit, cycling_duration AS cycling,
    walking_duration AS walking FROM ({TRAVEL_TIMES_WIDE_SQL}))
  ON driving, transit, cycling, walking INTO NAME mode VALUE duration
)
SELECT hour(p) AS hour, mode, count(*) AS trips, count(*) FILTER (WHERE duration < epoch(d) - epoch(p)) AS faster_trips,
  count(*) FILTER (WHERE duration < epoch(d) - epoch(p)) / count(*) AS faster_share,
  avg(duration - (epoch(d) - epoch(p))) / 60 AS mean_extra_minutes
FROM w JOIN r USING (trip_id) WHERE d > p GROUP BY 1, 2
"""

# Pickup areas by the hours that all their riders would lose by transit.
TRANSIT_GAP_AREAS_SQL = f"""
WITH s AS (
  SELECT CAST(round(CAST(origin_latitude AS DECIMAL(38,16)), 2) AS VARCHAR) || ','
      || CAST(round(CAST(origin_longitude AS DECIMAL(38,16)), 2) AS VARCHAR) AS area,
    count(*) AS sampled_trips, avg(transit_duration - driving_duration) / 60 AS mean_extra_minutes
  FROM ({TRAVEL_TIMES_WIDE_SQL}) WHERE transit_duration IS NOT NULL AND driving_duration IS NOT NULL GROUP BY 1
), y AS (
  SELECT CAST(round(TRY_CAST(pickup_latitude AS DECIMAL(38,16)), 2) AS VARCHAR) || ','
      || CAST(round(TRY_CAST(pickup_longitude AS DECIMAL(38,16)), 2) AS VARCHAR) AS area, count(*) AS trips
  FROM yellow_2015 GROUP BY 1
)
SELECT area, sampled_trips, mean_extra_minutes, coalesce(trips, 0) AS trips, coalesce(trips, 0) * mean_extra_minutes / 60 AS extra_hours
FROM s LEFT JOIN y USING (area) WHERE area IS NOT NULL ORDER BY extra_hours DESC, area
"""


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "route_responses")


def _metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.route_metrics(_log(spark, data_dir))


def _mode_table(spark: SparkSession, names: list[str]) -> DataFrame:
    # The fixed list of travel modes, as a one-column dimension table.
    return spark.createDataFrame([(m,) for m in names], "mode string")


def wide_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return routes.travel_times_wide(
        sampling.valid_trips(combined_samples(spark, data_dir)), _metrics(spark, data_dir)
    )


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four lookup requests per valid sampled trip."""
    return routes.route_requests(sampling.valid_trips(combined_samples(spark, data_dir)))


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance and durations of every distinct logged lookup."""
    return _metrics(spark, data_dir)


def travel_times_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The travel-time results table: one row per answered sampled trip, saved."""
    return save_table(wide_results(spark, data_dir), RESULTS_TABLE)


def pending_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid sampled trips with no logged lookup."""
    ordered = ordered_valid_trips(spark, data_dir)
    return routes.pending_trips(ordered, _log(spark, data_dir)).select("trip_id", "fleet", "position")


def enrich_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the next daily batch (625 trips, four modes each) and return its requests.

    Stands in for a day with a routing service: lookups already logged for the
    same route and mode answer the requests. The attempt log belongs to the
    data folder and is kept, so each call goes on with the following trips.
    """
    log_table = f"{ATTEMPT_LOG_TABLE}_{feed_key(data_dir)}"
    trips = combined_samples(spark, data_dir)
    log = _log(spark, data_dir)
    define_table(spark, log_table, routes.ATTEMPT_LOG_DDL)
    requests = cut_lineage(routes.route_requests(routes.next_batch(_never_tried(spark, data_dir, log_table))), "lookup-requests")
    report = run_enrichment_day(
        spark, data_dir, routes.known_answer, log_table=log_table, results_table=f"{RESULTS_TABLE}_{feed_key(data_dir)}",
        prepare=lambda batch: routes.add_known_answers(batch, trips, log),
    )
    logging.getLogger(__name__).info("lookups sent: %(requests_sent)s, quota left: %(quota_left)s", report)
    return requests


def _never_tried(spark: SparkSession, data_dir: str, log_table: str) -> DataFrame:
    """Valid trips without an attempt in the feed's lookup log or in ``log_table``."""
    tried = _log(spark, data_dir).select("trip_id").unionByName(spark.table(log_table).select("trip_id"))
    return routes.pending_trips(ordered_valid_trips(spark, data_dir), tried)


def run_enrichment_day(
    spark: SparkSession,
    data_dir: str,
    provider,
    log_table: str = ATTEMPT_LOG_TABLE,
    quota: int = 2500,
    as_of: str = routes.AS_OF,
    results_table: str = RESULTS_TABLE,
    group: int = 125,
    prepare=None,
) -> dict[str, int]:
    """The daily enrichment job against a lookup ``provider``.

    Creates the typed attempt log and results tables when absent and picks
    the next pending trips: valid ones with no attempt in the feed's lookup
    log nor in the attempt log. Four requests per trip are sent, within
    ``quota``, in groups of ``group`` trips; each group's attempts (answers
    or errors) are appended before the next one is sent, so a stop loses one
    group at most and a re-run resumes with the trips after it. The results
    table is then rebuilt from both logs. ``prepare`` may add columns to the
    requests for the provider. Reports the requests sent and the quota left.
    """
    define_table(spark, log_table, routes.ATTEMPT_LOG_DDL)
    define_table(spark, results_table, routes.RESULTS_DDL)
    columns = spark.table(log_table).columns
    known = _log(spark, data_dir).select(columns)
    pending = _never_tried(spark, data_dir, log_table)
    # The batch is small (at most quota / modes trips); keeping it apart from
    # the log means that appending answers cannot change it.
    with staged(routes.next_batch(pending, quota, len(TRAVEL_MODES)), "lookup-batch") as batch:
        places = [row[0] for row in batch.select("position").orderBy("position").collect()]
        for start in range(0, len(places), group):
            part = batch.where(F.col("position").isin(places[start:start + group]))
            requests = routes.route_requests(part, as_of)
            attempts = routes.call_provider(prepare(requests) if prepare else requests, provider)
            attempts.select(columns).write.mode("append").insertInto(log_table)
    every = known.unionByName(spark.table(log_table))
    valid = sampling.valid_trips(combined_samples(spark, data_dir))
    save_table(routes.travel_times_wide(valid, routes.route_metrics(every)), results_table)
    sent = len(places) * len(TRAVEL_MODES)
    return {"requests_sent": sent, "quota_left": max(0, quota - sent)}


def enrichment_campaign(spark: SparkSession, data_dir: str, runs: int | None = None) -> DataFrame:
    """The daily lookup runs needed until no sampled trip is pending, answered from the lookup log.

    Each valid trip belongs to the daily run that the quota gives it. Requests
    not yet in the campaign's own attempt log are answered and appended in
    one step, for the next ``runs`` days or all; as the log decides what is
    left, a stopped campaign resumes where it was and a finished one sends
    nothing. Trips with a distance go to the campaign's travel-time table.
    Both tables belong to one data folder.
    """
    log_table = f"{CAMPAIGN_LOG_TABLE}_{feed_key(data_dir)}"
    results_table = f"{CAMPAIGN_RESULTS_TABLE}_{feed_key(data_dir)}"
    define_table(spark, log_table, routes.ATTEMPT_LOG_DDL)
    define_table(spark, results_table, routes.RESULTS_DDL)
    ordered = ordered_valid_trips(spark, data_dir)
    batches = sampling.quota_batches(ordered)
    logged = spark.table(log_table).select("trip_id", "mode")
    due = batches
    if runs is not None:
        started = batches.join(logged, "trip_id", "left_semi").agg(F.max("batch")).first()[0] or 0
        due = batches.where(F.col("batch") <= started + runs)
    trips = ordered.join(due.select("trip_id"), "trip_id", "left_semi")
    requests = routes.route_requests(trips).join(logged, ["trip_id", "mode"], "left_anti")
    attempts = routes.replay_answers(requests, _log(spark, data_dir))
    attempts.select(spark.table(log_table).columns).write.mode("append").insertInto(log_table)
    attempts = spark.table(log_table)
    save_table(routes.travel_times_wide(ordered, routes.route_metrics(attempts)), results_table)
    done = batches.join(attempts, "trip_id", "left_semi")
    return routes.campaign_report(done, attempts, routes.AS_OF[:10])


def departure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each logged lookup asked for its trip's projected departure, and was answered."""
    requests = read_feed(spark, data_dir, "lookup_requests")
    return routes.departure_check(requests, combined_samples(spark, data_dir), _metrics(spark, data_dir))


def taxi_time_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real taxi rides against looked-up journeys by driving, transit, cycling and walking, per pickup hour."""
    rides = sampling.ride_times(read_feed(spark, data_dir, "green_sample"), read_feed(spark, data_dir, "yellow_sample"))
    return modes.taxi_time_comparison(wide_results(spark, data_dir), rides)


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(trip, mode) pairs whose latest lookup failed or held no distance."""
    return routes.retry_candidates(_metrics(spark, data_dir))


def route_attempt_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold the lookup log into the per-(trip, mode) results store."""
    return routes.merge_attempts(spark, work_path(spark, "tables", "route_attempts", feed_key(data_dir)), _log(spark, data_dir))


def lookup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mode: lookups, failures, trips answered and trips still missing."""
    valid = sampling.valid_trips(combined_samples(spark, data_dir))
    return routes.lookup_summary(_metrics(spark, data_dir), valid, _mode_table(spark, TRAVEL_MODES))


def failed_lookup_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop results whose driving lookup failed by writing a replacement table."""
    travel_times_wide(spark, data_dir)
    kept = spark.table(RESULTS_TABLE).where(F.col("driving_distance").isNotNull())
    return replace_table(spark, kept, RESULTS_TABLE)


def results_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the results table, schema and rows, to the backup table."""
    travel_times_wide(spark, data_dir)
    return clone_table(spark, RESULTS_TABLE, BACKUP_TABLE)


def tables_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless CSV exports of the sampled-trip, results and fleet-sample tables."""
    tables = {
        "taxis": combined_samples(spark, data_dir),
        "trips": wide_results(spark, data_dir),
        "green_sample": read_feed(spark, data_dir, "green_sample"),
        "yellow_sample": read_feed(spark, data_dir, "yellow_sample"),
    }
    return export_tables(spark, tables, work_path(spark, "exports", "database_backup"))


def sample_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the combined samples into a relational database table and read it back.

    The connection comes from the session settings ``spark.cabspark.jdbc.url``
    (plus optional ``.user`` / ``.password``); without them an in-process
    Derby database is used, which only this process can see.
    """
    conf = spark.conf
    url = conf.get("spark.cabspark.jdbc.url", DEFAULT_JDBC_URL)
    props = {"driver": conf.get("spark.cabspark.jdbc.driver", "org.apache.derby.iapi.jdbc.AutoloadedDriver")}
    for key in ("user", "password"):
        value = conf.get(f"spark.cabspark.jdbc.{key}", None)
        if value:
            props[key] = value
    table = conf.get("spark.cabspark.jdbc.table", "TAXIS")
    combined = combined_samples(spark, data_dir)
    write_jdbc(combined, url, table, props, column_types="fleet VARCHAR(16)", partitions=4)
    low, high = combined.agg(F.min("trip_id"), F.max("trip_id")).first()
    back = read_jdbc(spark, url, table, props, "trip_id", low or 0, (high or 0) + 1, partitions=8)
    return back.select([F.col(c.upper() if c.upper() in back.columns else c).alias(c) for c in combined.columns])


def mode_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips answered, mean duration and distance, and speed per travel mode."""
    return modes.mode_time_summary(wide_results(spark, data_dir), _mode_table(spark, modes.WIDE_LABELS))


def mode_time_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip, transit, cycling and walking time relative to driving."""
    return modes.mode_time_ratios(wide_results(spark, data_dir))


def mode_time_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted per-mode durations for valid trips that were never looked up.

    A per-mode line of duration on straight-line miles is fitted on the
    answered lookups and applied to the pending trips.
    """
    valid = sampling.valid_trips(combined_samples(spark, data_dir))
    model = modes.fit_mode_durations(valid, _metrics(spark, data_dir))
    pending = valid.join(_log(spark, data_dir).select("trip_id"), "trip_id", "left_anti")
    return modes.predict_mode_durations(pending, model)


def transit_gap_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """NYC pickup areas whose taxi riders would lose most time by transit, over all yellow-cab trips."""
    return modes.transit_gap_areas(wide_results(spark, data_dir), yellow_trips(spark, data_dir))
