"""Travel-time enrichment of sampled trips: requests, answers and results.

Lookups are logged one row per attempt (trip, mode, time). Everything here
is derived from that log by keyed aggregation, so re-running a step, or
feeding the log in any order or split, gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabspark.functions import cell_key, elapsed_micros, format_point, shift_near, shift_weeks
from cabspark.schema import TRAVEL_MODES

AS_OF = "2017-03-01 00:00:00"
# Output names of the modes in the wide results table.
MODE_LABELS = {"driving": "driving", "transit": "transit", "bicycling": "cycling", "walking": "walking"}

RESPONSE_SCHEMA = (
    "struct<rows: array<struct<elements: array<struct<"
    "distance: struct<value: bigint>, duration: struct<value: bigint>, "
    "duration_in_traffic: struct<value: bigint>>>>>>"
)
ATTEMPT_LOG_DDL = "trip_id BIGINT, mode STRING, requested_at TIMESTAMP_NTZ, response STRING, error STRING"
RESULTS_DDL = (
    "trip_id BIGINT, origin_latitude DOUBLE, origin_longitude DOUBLE, destination_latitude DOUBLE, "
    "destination_longitude DOUBLE, driving_distance BIGINT, driving_duration BIGINT, "
    "driving_duration_in_traffic BIGINT, transit_distance BIGINT, transit_duration BIGINT, "
    "cycling_distance BIGINT, cycling_duration BIGINT, walking_distance BIGINT, walking_duration BIGINT, "
    "projected_time TIMESTAMP_NTZ, projected_transit_time TIMESTAMP_NTZ"
)
REQUEST_COLUMNS = [
    "trip_id", "mode", "origin_latitude", "origin_longitude",
    "destination_latitude", "destination_longitude", "departure_time",
]


def route_requests(valid: DataFrame, as_of: str = AS_OF, modes: list[str] = TRAVEL_MODES) -> DataFrame:
    """One request per trip and mode, departures moved into the future.

    Driving, cycling and walking depart 156 weeks after pickup (same weekday
    and clock time); transit departs at the same weekday and time in the
    second week after ``as_of``.
    """
    mode = F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode")
    return valid.select("*", mode).select(
        "trip_id",
        "mode",
        F.col("pickup_latitude").alias("origin_latitude"),
        F.col("pickup_longitude").alias("origin_longitude"),
        F.col("dropoff_latitude").alias("destination_latitude"),
        F.col("dropoff_longitude").alias("destination_longitude"),
        F.when(F.col("mode") == "transit", shift_near("pickup_datetime", as_of))
        .otherwise(shift_weeks("pickup_datetime", 156))
        .alias("departure_time"),
    )


def route_metrics(log: DataFrame) -> DataFrame:
    """Distance, duration and duration in traffic of every logged lookup.

    Repeated log rows collapse. Values come from the first element of the
    first row of the answer; each is NULL on its own when missing, and all
    are NULL for a failed, empty or unreadable answer.
    """
    parsed = F.from_json(F.col("response"), RESPONSE_SCHEMA)
    first = F.get(F.get(parsed.getField("rows"), 0).getField("elements"), 0)
    distance = first.getField("distance").getField("value")
    metrics = log.select(
        "trip_id",
        "mode",
        "requested_at",
        distance.alias("distance_m"),
        first.getField("duration").getField("value").alias("duration_s"),
        first.getField("duration_in_traffic").getField("value").alias("duration_in_traffic_s"),
        distance.isNotNull().alias("ok"),
        "error",
    )
    # Repeats go after parsing: the few numbers are shuffled, not the answers.
    return metrics.dropDuplicates(["trip_id", "mode", "requested_at"])


def current_results(metrics: DataFrame) -> DataFrame:
    """One row per (trip, mode): attempts, first/last times, status and the latest good answer."""
    answer = F.struct("distance_m", "duration_s", "duration_in_traffic_s")
    good_time = F.when(F.col("ok"), F.col("requested_at"))
    merged = metrics.groupBy("trip_id", "mode").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.max(F.col("ok").cast("int")).alias("_any_ok"),
        F.max_by(answer, good_time).alias("_answer"),
    )
    ok = F.col("_any_ok") == 1
    return merged.select(
        "trip_id",
        "mode",
        "attempts",
        "first_requested_at",
        "last_requested_at",
        F.when(ok, "ok").otherwise("failed").alias("status"),
        *[F.when(ok, F.col(f"_answer.{c}")).alias(c) for c in ("distance_m", "duration_s", "duration_in_traffic_s")],
    )


def departure_check(requests: DataFrame, trips: DataFrame, metrics: DataFrame) -> DataFrame:
    """Whether each logged request asked for its trip's projected departure, and was answered.

    ``exact`` requests did; ``comparable`` ones fall on the same weekday and
    clock time, which is what travel time depends on; others are ``wrong``,
    or ``unknown`` when either time is missing. Repeated requests collapse.
    """
    key = ["trip_id", "mode", "requested_at"]
    expected = F.when(F.col("mode") == "transit", shift_near("pickup_datetime", F.col("requested_at"))).otherwise(
        shift_weeks("pickup_datetime", 156)
    )
    apart = elapsed_micros("expected_departure", "departure_time")
    verdict = (
        F.when(apart.isNull(), "unknown")
        .when(apart == 0, "exact")
        .when(apart % (7 * 86_400_000_000) == 0, "comparable")
        .otherwise("wrong")
    )
    answered = metrics.where("ok").select(*key, F.lit(True).alias("_ok"))
    return (
        requests.dropDuplicates(key)
        .join(trips.select("trip_id", "pickup_datetime"), "trip_id", "left")
        .withColumn("expected_departure", expected)
        .join(answered, key, "left")
        .select(*key, "departure_time", "expected_departure", verdict.alias("verdict"),
                F.coalesce("_ok", F.lit(False)).alias("answered"))
    )


def retry_candidates(metrics: DataFrame) -> DataFrame:
    """(trip, mode) pairs whose latest lookup has no usable distance."""
    latest = F.max_by(F.struct("ok", "error"), "requested_at")
    pairs = metrics.groupBy("trip_id", "mode").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("requested_at").alias("last_requested_at"),
        latest.alias("_last"),
    )
    return pairs.where(~F.col("_last.ok")).select(
        "trip_id", "mode", "attempts", "last_requested_at", F.col("_last.error").alias("last_error")
    )


def travel_times_wide(valid: DataFrame, metrics: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """One row per valid trip with an answer: coordinates, four modes' metrics, projected times."""
    answer = F.struct("distance_m", "duration_s", "duration_in_traffic_s")
    best = (
        metrics.where(F.col("ok"))
        .groupBy("trip_id")
        .pivot("mode", TRAVEL_MODES)
        .agg(F.max_by(answer, "requested_at"))
    )
    joined = valid.join(best, "trip_id", "inner")
    cols = [
        "trip_id",
        F.col("pickup_latitude").alias("origin_latitude"),
        F.col("pickup_longitude").alias("origin_longitude"),
        F.col("dropoff_latitude").alias("destination_latitude"),
        F.col("dropoff_longitude").alias("destination_longitude"),
    ]
    for mode in TRAVEL_MODES:
        label = MODE_LABELS[mode]
        cols.append(F.col(f"`{mode}`.distance_m").alias(f"{label}_distance"))
        cols.append(F.col(f"`{mode}`.duration_s").alias(f"{label}_duration"))
        if mode == "driving":
            cols.append(F.col(f"`{mode}`.duration_in_traffic_s").alias("driving_duration_in_traffic"))
    cols.append(shift_weeks("pickup_datetime", 156).alias("projected_time"))
    cols.append(shift_near("pickup_datetime", as_of).alias("projected_transit_time"))
    distances = [F.col(f"{MODE_LABELS[m]}_distance") for m in TRAVEL_MODES]
    return joined.select(*cols).where(F.coalesce(*distances).isNotNull())


def pending_trips(ordered: DataFrame, log: DataFrame) -> DataFrame:
    """Valid trips (with lookup position) that have no logged attempt in any mode."""
    return ordered.join(log.select("trip_id"), "trip_id", "left_anti")


def next_batch(pending: DataFrame, quota: int = 2500, modes: int = 4) -> DataFrame:
    """The first ``quota // modes`` pending trips in lookup order."""
    return pending.orderBy("position").limit(quota // modes)


def lookup_summary(metrics: DataFrame, valid: DataFrame, modes: DataFrame) -> DataFrame:
    """Per mode: lookups, failures, trips answered and valid trips without an answer.

    ``modes`` is a one-column table of the mode names to report (every mode
    appears, even with no attempts).
    """
    per_mode = metrics.groupBy("mode").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.count_distinct(F.when(F.col("ok"), F.col("trip_id"))).alias("trips_answered"),
    )
    answered = metrics.where(F.col("ok")).select("trip_id", "mode").distinct()
    valid_pairs = valid.select("trip_id", F.explode(F.array(*[F.lit(m) for m in TRAVEL_MODES])).alias("mode"))
    missing = (
        valid_pairs.join(answered, ["trip_id", "mode"], "left_anti")
        .groupBy("mode")
        .agg(F.count(F.lit(1)).alias("trips_missing"))
    )
    out = modes.join(per_mode, "mode", "left").join(missing, "mode", "left")
    return out.select(
        "mode",
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        F.coalesce("failed", F.lit(0)).alias("failed"),
        F.coalesce("trips_answered", F.lit(0)).alias("trips_answered"),
        F.coalesce("trips_missing", F.lit(0)).alias("trips_missing"),
    )


def call_provider(
    requests: DataFrame,
    provider: Callable[[dict], str],
    partitions: int = 8,
    clock: Callable[[], pd.Timestamp] | None = None,
) -> DataFrame:
    """Send each request to ``provider`` and return one attempt-log row per request.

    ``provider`` takes a request as a dict (with ``origin`` and
    ``destination`` as ``"lat,lon"`` text) and returns the answer as JSON
    text; an exception is recorded in ``error`` and never stops the run.
    Requests are spread over ``partitions`` tasks, which bounds how many
    calls run at once. A retried task may call the provider again.
    """
    now = clock or (lambda: pd.Timestamp.now(tz="UTC").tz_localize(None))
    requests = requests.select(
        "*",
        format_point("origin_latitude", "origin_longitude").alias("origin"),
        format_point("destination_latitude", "destination_longitude").alias("destination"),
    )

    def lookups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for req in batch.to_dict("records"):
                stamp = now()
                try:
                    out.append((req["trip_id"], req["mode"], stamp, provider(req), None))
                except Exception as exc:  # recorded per request
                    out.append((req["trip_id"], req["mode"], stamp, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["trip_id", "mode", "requested_at", "response", "error"])

    return requests.repartition(partitions).mapInPandas(lookups, ATTEMPT_LOG_DDL)


def add_known_answers(requests: DataFrame, trips: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``known_answer`` to ``requests``: the first logged answer for the same mode between the same two areas, if any.

    ``trips`` gives the ends of the logged trips.
    """
    def route(start: str, end: str) -> list:
        areas = [cell_key(f"{start}_latitude", f"{start}_longitude", 1), cell_key(f"{end}_latitude", f"{end}_longitude", 1)]
        return [area.alias(name) for area, name in zip(areas, ("_from", "_to"))]

    ends = trips.select("trip_id", *route("pickup", "dropoff"))
    known = log.where("response is not null").join(ends, "trip_id").groupBy("mode", "_from", "_to").agg(
        F.min_by("response", F.struct("requested_at", "trip_id")).alias("known_answer")
    )
    return requests.select("*", *route("origin", "destination")).join(known, ["mode", "_from", "_to"], "left").drop("_from", "_to")


def known_answer(request: dict) -> str:
    """A lookup provider that answers from ``known_answer`` of the request."""
    if not isinstance(request["known_answer"], str):
        raise LookupError("no lookup is known for this route")
    return request["known_answer"]


def replay_answers(requests: DataFrame, log: DataFrame) -> DataFrame:
    """Attempt-log rows for ``requests``, answered by the first logged lookup of each (trip, mode).

    Stands in for a routing service when a campaign is repeated from its log.
    A request the log never answered gets an error.
    """
    pair = ["trip_id", "mode"]
    first = log.groupBy(*pair).agg(F.min_by(F.struct("requested_at", "response", "error"), "requested_at").alias("_first"))
    return requests.select(*pair).join(first, pair, "left").select(
        *pair,
        F.coalesce("_first.requested_at", F.lit(AS_OF).cast("timestamp_ntz")).alias("requested_at"),
        "_first.response",
        F.when(F.col("_first").isNull(), "not in the log").otherwise(F.col("_first.error")).alias("error"),
    )


def campaign_report(batches: DataFrame, attempts: DataFrame, first_day: str, quota: int = 2500) -> DataFrame:
    """Each daily run's trips, requests, faults per mode, trips with a distance and quota left.

    ``batches`` gives the run of each trip, ``attempts`` the one logged
    attempt per trip and mode; an attempt without an answer is a fault.
    """
    metrics = route_metrics(attempts).select("trip_id", "mode", "ok")
    answered = attempts.where(F.col("response").isNotNull()).select("trip_id", "mode", F.lit(True).alias("_answered"))
    outcome = metrics.join(answered, ["trip_id", "mode"], "left")
    trips = batches.select("trip_id", "batch").join(
        outcome.groupBy("trip_id").agg(
            F.max("ok").alias("_stored"),
            *[F.max(F.when(F.col("mode") == m, F.col("_answered"))).alias(f"_{m}") for m in TRAVEL_MODES],
        ),
        "trip_id",
        "left",
    )
    runs = trips.groupBy(F.col("batch").alias("run")).agg(
        F.count(F.lit(1)).alias("trips"),
        *[F.count_if(F.col(f"_{m}").isNull()).alias(f"{MODE_LABELS[m]}_faults") for m in TRAVEL_MODES],
        F.count_if("_stored").alias("stored_trips"),
    )
    requests = F.col("trips") * len(TRAVEL_MODES)
    return runs.select(
        "run",
        F.date_add(F.lit(first_day).cast("date"), F.col("run") - 1).alias("run_date"),
        "trips",
        requests.alias("requests"),
        *[f"{MODE_LABELS[m]}_faults" for m in TRAVEL_MODES],
        "stored_trips",
        (quota - requests).alias("remaining_quota"),
    )


def merge_attempts(spark, store: str, log_rows: DataFrame, buckets: int = 64) -> DataFrame:
    """Fold new attempt-log rows into the attempt store and the per-(trip, mode) results.

    Attempts are kept once per (trip, mode, time) in ``store/attempts``,
    bucketed by (trip, mode); the results in ``store/results`` are rebuilt
    for the touched buckets only. Folding the same rows again, or the log
    in any order or split, yields the same results.
    """
    from cabspark.operators.lineage import staged
    from cabspark.sources.merge import BUCKET_COLUMN, bucket_of, merge_latest, overwrite_buckets, touched_buckets

    attempts_path = f"{store.rstrip('/')}/attempts"
    results_path = f"{store.rstrip('/')}/results"
    pair = ["trip_id", "mode"]
    with staged(route_metrics(log_rows), "attempts") as metrics:
        touched = touched_buckets(metrics.withColumn(BUCKET_COLUMN, bucket_of(pair, buckets)))
        merge_latest(
            spark, attempts_path, metrics, key=["trip_id", "mode", "requested_at"],
            version="requested_at", buckets=buckets, bucket_by=pair,
        )
    affected = spark.read.parquet(attempts_path).where(F.col(BUCKET_COLUMN).isin(touched)).drop(BUCKET_COLUMN)
    overwrite_buckets(current_results(affected).withColumn(BUCKET_COLUMN, bucket_of(pair, buckets)), results_path)
    return spark.read.parquet(results_path).drop(BUCKET_COLUMN)
