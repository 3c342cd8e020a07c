"""Rail transit: one integrated table from three feeds, and the questions on it.

The three landed feeds (stop-level predictions from two systems, a
minutes-to-arrival platform board and vehicle positions) are conformed into a
15-column table.  Conforming is a narrow projection of each feed followed by a
union, so it never shuffles; every report below is a plan over that union that
Catalyst prunes to the columns it needs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.time import day_type, time_period, utc_date, whole_minutes, whole_seconds
from sluice.operators.aggregates import sketch_quantiles, value_sketch
from sluice.session import use_utc
from sluice.sources.tables import read_table

INTEGRATED_COLUMNS = (
    "transit_system", "route_id", "station_id", "station_name", "vehicle_id", "direction_id",
    "arrival_time", "departure_time", "status", "prediction_id", "latitude", "longitude",
    "heading", "data_type", "recorded_at",
)


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def _flag(col: str, label: str) -> Column:
    return F.when(F.col(col) == "1", F.lit(label)).otherwise(F.lit(""))


def conform_transit(stop_predictions: DataFrame, platform_minutes: DataFrame,
                    train_positions: DataFrame, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Conform the three raw feeds into the integrated transit schema.

    * mbta stop predictions that carry a prediction id;
    * the platform board, source spelled exactly ``wmata``: ``ARR``/``BRD`` mean
      the arrival is now, digits mean now plus that many minutes;
    * cta stop predictions, status built from the approaching/scheduled flags;
    * cta vehicle positions, with text coordinates read leniently as doubles.

    Repeated input rows stay repeated.  ``passthrough`` names extra feed
    columns to carry along (NULL for a feed that lacks one), which is how
    optional columns added to later feed files reach the table.
    """
    feeds = (stop_predictions, platform_minutes, train_positions)
    extra_types = {}
    for name in passthrough:
        found = [df.schema[name].dataType for df in feeds if name in df.columns]
        extra_types[name] = found[0].simpleString() if found else "string"

    def extras(df: DataFrame) -> list[Column]:
        return [(F.col(n) if n in df.columns else _null(t)).alias(n) for n, t in extra_types.items()]

    # Both prediction systems share the stop-predictions feed: one scan, with
    # the per-system differences as conditional columns.
    src = F.col("source")
    is_mbta = src == "mbta"
    stops = stop_predictions.where((is_mbta & F.col("prediction_id").isNotNull()) | (src == "cta")).select(
        F.when(is_mbta, F.lit("mbta")).otherwise(F.lit("cta")).alias("transit_system"), "route_id",
        F.col("stop_id").alias("station_id"),
        F.when(~is_mbta, F.col("station_name")).alias("station_name"), "vehicle_id", "direction_id",
        "arrival_time", F.when(is_mbta, F.col("departure_time")).alias("departure_time"),
        F.when(is_mbta, F.col("status"))
        .otherwise(F.concat(_flag("is_approaching", "Approaching;"), _flag("is_scheduled", "Scheduled;")))
        .alias("status"),
        F.when(is_mbta, F.col("prediction_id")).alias("prediction_id"), _null("double").alias("latitude"),
        _null("double").alias("longitude"), _null("string").alias("heading"),
        F.lit("prediction").alias("data_type"), "recorded_at", *extras(stop_predictions))

    minutes = F.col("minutes_to_arrival")
    board_arrival = (F.when(minutes.isin("ARR", "BRD"), F.col("recorded_at"))
                     .otherwise(F.timestamp_add("MINUTE", minutes.try_cast("bigint"),
                                                F.col("recorded_at"))))
    wmata = platform_minutes.where(F.col("source") == "wmata").select(
        F.lit("wmata").alias("transit_system"), F.col("train_line").alias("route_id"),
        F.col("station_code").alias("station_id"), "station_name",
        _null("string").alias("vehicle_id"), _null("bigint").alias("direction_id"),
        board_arrival.alias("arrival_time"), _null("timestamp").alias("departure_time"),
        _null("string").alias("status"), "prediction_id", _null("double").alias("latitude"),
        _null("double").alias("longitude"), _null("string").alias("heading"),
        F.lit("prediction").alias("data_type"), "recorded_at", *extras(platform_minutes))

    cta_positions = train_positions.where(F.col("source") == "cta").select(
        F.lit("cta").alias("transit_system"), "route_id",
        F.col("next_station_id").alias("station_id"),
        F.col("next_station_name").alias("station_name"), "vehicle_id",
        F.col("direction").alias("direction_id"),
        F.col("predicted_arrival_time").alias("arrival_time"),
        _null("timestamp").alias("departure_time"),
        F.concat(_flag("is_approaching", "Approaching;"), _flag("is_delayed", "Delayed;"))
        .alias("status"),
        _null("string").alias("prediction_id"),
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"), "heading",
        F.lit("position").alias("data_type"), "recorded_at", *extras(train_positions))

    return stops.unionByName(wmata).unionByName(cta_positions)


def integrate_transit_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The integrated transit table built from the feeds under ``base_dir``."""
    use_utc(spark)
    return conform_transit(read_table(spark, base_dir, "stop_predictions"),
                           read_table(spark, base_dir, "platform_minutes"),
                           read_table(spark, base_dir, "train_positions"))


def write_integrated_transit(integrated: DataFrame, path: str, rows_per_file: int = 2_000_000) -> None:
    """Replace the integrated table at ``path``: one folder per recorded date,
    rows clustered by system and route inside each file.

    Range partitioning on (date, system, route) gives every task a contiguous,
    similarly sized slice, so each writes few files per date even when one
    station or day is far busier than the rest.
    """
    out = integrated.withColumn("recorded_date", utc_date("recorded_at"))
    (out.repartitionByRange("recorded_date", "transit_system", "route_id")
        .sortWithinPartitions("recorded_date", "transit_system", "route_id")
        .write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
        .partitionBy("recorded_date").parquet(path))


def analysis_view(integrated: DataFrame) -> DataFrame:
    """Rows with a known arrival, plus calendar fields, peak period and whole-minute wait."""
    hour = F.hour("recorded_at")
    dow = F.dayofweek("recorded_at")
    return (integrated.where(F.col("arrival_time").isNotNull())
            .withColumn("recorded_date", utc_date("recorded_at"))
            .withColumn("hour_of_day", hour)
            .withColumn("day_of_week", dow)
            .withColumn("day_type", day_type(dow))
            .withColumn("time_period", time_period(hour))
            .withColumn("predicted_wait_minutes",
                        whole_minutes("recorded_at", "arrival_time").cast("bigint")))


def transit_analysis_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integrated rows with a known arrival and their calendar and wait fields."""
    return analysis_view(integrate_transit_feeds(spark, base_dir))


def _upcoming(view: DataFrame, max_minutes: int = 60) -> DataFrame:
    """Future arrivals whose whole-minute wait lies in 0..max_minutes."""
    return view.where((F.col("arrival_time") > F.col("recorded_at"))
                      & F.col("predicted_wait_minutes").between(0, max_minutes))


def wait_times(view: DataFrame) -> DataFrame:
    """Count, mean, extremes and sample deviation of waits per system and period."""
    w = F.col("predicted_wait_minutes")
    return (_upcoming(view).groupBy("transit_system", "time_period")
            .agg(F.count(F.lit(1)).alias("total_predictions"),
                 F.avg(w).alias("avg_wait_minutes"),
                 F.min(w).alias("min_wait_minutes"),
                 F.max(w).alias("max_wait_minutes"),
                 F.stddev_samp(w).alias("stddev_wait_minutes")))


def transit_wait_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wait-time statistics per system and peak period, arrivals within the hour."""
    return wait_times(transit_analysis_view(spark, base_dir))


def wait_time_quartiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate first and third quartile of the wait per system and period.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a group of any size costs the same memory; the rank error is
    at most ``1/accuracy`` of the group size.
    """
    view = transit_analysis_view(spark, base_dir)
    q = F.percentile_approx("predicted_wait_minutes", [0.25, 0.75], accuracy)
    return (_upcoming(view).groupBy("transit_system", "time_period").agg(q.alias("q"))
            .select("transit_system", "time_period",
                    F.col("q")[0].cast("bigint").alias("q1"),
                    F.col("q")[1].cast("bigint").alias("q3")))


def delay_band(minutes: Column) -> Column:
    """Delay band of a whole-minute wait."""
    return (F.when(minutes <= 1, F.lit("On Time (<=1 min)"))
            .when(minutes.between(2, 5), F.lit("Minor Delay (2-5 min)"))
            .when(minutes.between(6, 10), F.lit("Moderate Delay (6-10 min)"))
            .otherwise(F.lit("Significant Delay (>10 min)")))


def on_time(view: DataFrame) -> DataFrame:
    """Share of future predictions per delay band and system, with routes seen per band."""
    rows = (view.where((F.col("data_type") == "prediction")
                       & (F.col("arrival_time") > F.col("recorded_at")))
            .withColumn("delay_category", delay_band(F.col("predicted_wait_minutes"))))
    bands = rows.groupBy("transit_system", "delay_category").agg(
        F.count_distinct("route_id").alias("route_count"),
        F.count(F.lit(1)).alias("total_predictions"))
    # One row per (system, band): the share is a window over a handful of rows.
    system_total = F.sum("total_predictions").over(Window.partitionBy("transit_system"))
    return bands.withColumn(
        "percentage", F.round(F.col("total_predictions") * 100.0 / system_total, 2))


def transit_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay-band shares of future predictions per system."""
    return on_time(transit_analysis_view(spark, base_dir))


def vehicle_status(status: Column) -> Column:
    """Readable vehicle state from the flag text."""
    return (F.when(F.contains(status, F.lit("Approaching")), F.lit("Approaching Station"))
            .when(F.contains(status, F.lit("Delayed")), F.lit("Delayed"))
            .otherwise(F.lit("In Transit")))


def latest_positions(integrated: DataFrame) -> DataFrame:
    """Position rows at each vehicle's latest recorded time (over all its rows).

    The latest time is a grouped maximum (partially aggregated before the
    shuffle, so a very busy vehicle costs one row per task) and is joined back
    on (system, vehicle, time); ties and repeats at that time are all kept.
    """
    vehicles = integrated.where(F.col("vehicle_id").isNotNull())
    latest = vehicles.groupBy("transit_system", "vehicle_id").agg(
        F.max("recorded_at").alias("recorded_at"))
    positions = vehicles.where((F.col("data_type") == "position")
                               & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return positions.join(latest, ["transit_system", "vehicle_id", "recorded_at"], "left_semi").select(
        "transit_system", "route_id", "vehicle_id", F.col("station_name").alias("nearest_station"),
        "latitude", "longitude", vehicle_status(F.col("status")).alias("vehicle_status"),
        F.struct(F.col("longitude").alias("longitude"), F.col("latitude").alias("latitude"))
        .alias("geo_point"),
        "recorded_at")


def vehicle_latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vehicle's position rows at its latest time, with a status and a map point."""
    return latest_positions(integrate_transit_feeds(spark, base_dir))


DEFAULT_BUSY_AS_OF = dt.datetime(2025, 4, 28, tzinfo=dt.timezone.utc)


def busy_stations(spark: SparkSession, base_dir: str,
                  as_of: dt.datetime = DEFAULT_BUSY_AS_OF, top: int = 5,
                  hours: tuple[int, ...] = (8, 12, 17), days: int = 7) -> DataFrame:
    """Busiest stations per system, day type and hour over the days before ``as_of``.

    Vehicles are the sum of per-day distinct counts; ranks leave gaps after ties.
    """
    view = transit_analysis_view(spark, base_dir)
    start = as_of - dt.timedelta(days=days)
    rows = view.where(F.col("station_id").isNotNull()
                      & (F.col("recorded_at") > F.lit(start))
                      & (F.col("recorded_at") <= F.lit(as_of))
                      & F.col("hour_of_day").isin(*hours))
    daily = rows.groupBy("transit_system", "station_id", "station_name", "hour_of_day",
                         "day_of_week", "day_type").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("vehicle_id").alias("v"))
    totals = daily.groupBy("transit_system", "station_id", "station_name", "hour_of_day",
                           "day_type").agg(
        F.sum("n").alias("total_predictions"), F.sum("v").alias("total_vehicles"))
    rank = F.rank().over(Window.partitionBy("transit_system", "day_type", "hour_of_day")
                         .orderBy(F.col("total_predictions").desc()))
    return (totals.withColumn("rank", rank).where(F.col("rank") <= top)
            .select("transit_system", "station_name", "day_type", "hour_of_day",
                    "total_predictions", "total_vehicles",
                    F.concat_ws("-", "transit_system", "station_id").alias("station_code")))


def reliability_band(cv: Column) -> Column:
    """Reliability class of a coefficient of variation; NULL counts as unreliable."""
    return (F.when(cv < 0.1, F.lit("Very Reliable"))
            .when(cv < 0.25, F.lit("Reliable"))
            .when(cv < 0.5, F.lit("Moderately Reliable"))
            .when(cv < 1.0, F.lit("Less Reliable"))
            .otherwise(F.lit("Unreliable")))


def prediction_reliability(spark: SparkSession, base_dir: str, min_rows: int = 10) -> DataFrame:
    """Variability of predicted waits per system, day type and hour, banded."""
    view = transit_analysis_view(spark, base_dir)
    w = F.col("predicted_wait_minutes")
    stats = (_upcoming(view.where(F.col("data_type") == "prediction"))
             .groupBy("transit_system", "hour_of_day", "day_type")
             .agg(F.count(F.lit(1)).alias("n"), F.avg(w).alias("mean"),
                  F.stddev_samp(w).alias("sd"))
             .where(F.col("n") > min_rows)
             .withColumn("cv", F.try_divide(F.col("sd"), F.col("mean"))))
    return stats.select(
        "transit_system", "day_type", "hour_of_day", F.col("n").alias("prediction_count"),
        F.round("mean", 2).alias("avg_wait_minutes"), F.round("sd", 2).alias("stddev_wait_minutes"),
        F.round("cv", 4).alias("prediction_variability"),
        reliability_band(F.col("cv")).alias("reliability_category"))


def recent_transit(spark: SparkSession, base_dir: str) -> DataFrame:
    """All integrated rows, newest recorded first."""
    return integrate_transit_feeds(spark, base_dir).orderBy(F.col("recorded_at").desc())


def daily_volume(integrated: DataFrame) -> DataFrame:
    """Rows, prediction rows and distinct vehicles per system and UTC day."""
    return (integrated.groupBy("transit_system", utc_date("recorded_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("data_type") == "prediction").alias("predictions"),
                 F.count_distinct("vehicle_id").alias("vehicles")))


def transit_daily_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integrated rows per system and calendar day."""
    return daily_volume(integrate_transit_feeds(spark, base_dir))


def at_or_below_percentile(per_day: DataFrame, value: str, p: float = 0.1) -> DataFrame:
    """Rows of a one-row-per-day frame whose ``value`` is at or below its exact percentile.

    The input holds one row per calendar day, so the global percentile runs
    over a few thousand rows at most however large the underlying data is.
    """
    pct = F.percentile(F.col(value), p).over(Window.partitionBy())
    return (per_day.withColumn(f"p{int(round(p * 100))}", pct)
            .where(F.col(value) <= F.col(f"p{int(round(p * 100))}")))


def quiet_transit_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days whose integrated row count is at or below the exact 10th percentile."""
    per_day = (daily_volume(integrate_transit_feeds(spark, base_dir))
               .groupBy("day").agg(F.sum("rows").alias("rows")))
    return at_or_below_percentile(per_day, "rows", 0.1).select("day", "rows", "p10")


def station_wait_deviation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's mean wait minus the network mean over the same upcoming arrivals."""
    view = transit_analysis_view(spark, base_dir)
    per_station = (_upcoming(view).groupBy("transit_system", "station_id")
                   .agg(F.count(F.lit(1)).alias("rows"),
                        F.sum("predicted_wait_minutes").alias("total")))
    # One row per station: the network totals are a window over a small frame.
    everything = Window.partitionBy()
    network_mean = F.sum("total").over(everything) / F.sum("rows").over(everything)
    return (per_station.withColumn("network_mean", network_mean)
            .where(F.col("station_id").isNotNull())
            .select("transit_system", "station_id", "rows",
                    (F.col("total") / F.col("rows")).alias("station_mean"),
                    (F.col("total") / F.col("rows") - F.col("network_mean")).alias("deviation")))


def nearest_position(predictions: DataFrame, positions: DataFrame) -> DataFrame:
    """For each prediction, the same vehicle's position observation nearest in time.

    Candidates lie on the prediction's UTC date or the next day.  Ties go to
    the earlier position, then to the smaller next station id.

    This is an as-of join done with windows instead of a pairwise join:
    predictions and positions of one vehicle and day are merged in time order,
    the nearest earlier position is the last one seen so far, and the nearest
    later one is the first one still to come (or the first of the next day).
    Work per vehicle-day is a sort, never all pairs.
    """
    pred = predictions.select("vehicle_id", "stop_id", "recorded_at").distinct()
    pos = positions.select(
        "vehicle_id", F.col("recorded_at").alias("t"), "next_station_id", "latitude", "longitude")
    point = F.struct(F.col("t").alias("t"), "next_station_id", "latitude", "longitude")

    merged = (pred.select("vehicle_id", "stop_id", F.col("recorded_at").alias("t"),
                          F.lit(None).cast(pos.schema["next_station_id"].dataType).alias("next_station_id"),
                          F.lit(None).cast("string").alias("latitude"),
                          F.lit(None).cast("string").alias("longitude"), F.lit(1).alias("kind"))
              .unionByName(pos.select("vehicle_id", F.lit(None).cast("string").alias("stop_id"),
                                      "t", "next_station_id", "latitude", "longitude",
                                      F.lit(0).alias("kind")))
              .withColumn("day", utc_date("t")))
    pos_point = F.when(F.col("kind") == 0, point)
    by_vehicle_day = Window.partitionBy("vehicle_id", "day")
    # Earlier side: positions sort before predictions at equal time, and among
    # positions at one time the smallest station comes last.
    before = F.last(pos_point, ignorenulls=True).over(
        by_vehicle_day.orderBy(F.col("t"), F.col("kind"), F.col("next_station_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # Later side, from the day's end: positions again sort before predictions at
    # equal time, and the smallest station comes last.
    after = F.last(pos_point, ignorenulls=True).over(
        by_vehicle_day.orderBy(F.col("t").desc(), F.col("kind"), F.col("next_station_id").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    located = (merged.withColumn("before", before).withColumn("after", after)
               .where(F.col("kind") == 1)
               .select("vehicle_id", "stop_id", F.col("t").alias("recorded_at"), "day",
                       "before", "after"))

    first_of_day = (pos.groupBy("vehicle_id", F.date_sub(utc_date("t"), 1).alias("day"))
                    .agg(F.min(point).alias("next_first")))
    joined = located.join(first_of_day, ["vehicle_id", "day"], "left")
    later = F.coalesce(F.col("after"), F.col("next_first"))
    before_micros = F.unix_micros(F.col("recorded_at")) - F.unix_micros(F.col("before.t"))
    after_micros = F.unix_micros(later["t"]) - F.unix_micros(F.col("recorded_at"))
    best = (F.when(F.col("before").isNull(), later)
            .when(later.isNull(), F.col("before"))
            .when(before_micros <= after_micros, F.col("before"))
            .otherwise(later))
    return joined.select(
        "vehicle_id", "stop_id", "recorded_at",
        best["t"].alias("position_recorded_at"), best["next_station_id"].alias("next_station_id"),
        best["latitude"].alias("latitude"), best["longitude"].alias("longitude"),
        whole_seconds(F.col("recorded_at"), best["t"]).cast("bigint").alias("gap_seconds"))


def nearest_position_for_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each cta prediction with a vehicle, that vehicle's nearest-in-time position."""
    use_utc(spark)
    predictions = (read_table(spark, base_dir, "stop_predictions")
                   .where((F.col("source") == "cta") & F.col("vehicle_id").isNotNull()))
    positions = read_table(spark, base_dir, "train_positions")
    return nearest_position(predictions, positions)


def station_headway(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per system, station and route: the gaps in minutes between consecutive
    predicted arrivals, with their count, mean and sample deviation.

    Consecutive means next in arrival order among the distinct predicted
    arrival times of the same system, station, route and UTC day, so a busy
    hub station is spread over its days instead of one window over all time.
    """
    view = transit_analysis_view(spark, base_dir).where(F.col("station_id").isNotNull())
    arrivals = view.select("transit_system", "station_id", "route_id", "arrival_time",
                           utc_date("arrival_time").alias("arrival_day")).distinct()
    w = Window.partitionBy("transit_system", "station_id", "route_id", "arrival_day").orderBy("arrival_time")
    gap = (F.unix_micros("arrival_time") - F.unix_micros(F.lag("arrival_time").over(w))) / 60_000_000.0
    gaps = arrivals.withColumn("gap_minutes", gap).where(F.col("gap_minutes").isNotNull())
    return (gaps.groupBy("transit_system", "station_id", "route_id")
            .agg(F.count(F.lit(1)).alias("gaps"), F.avg("gap_minutes").alias("mean_headway_minutes"),
                 F.stddev_samp("gap_minutes").alias("headway_stddev_minutes")))


def station_visits(positions: DataFrame) -> DataFrame:
    """The stations that each vehicle heads for: when it first approached one
    (NULL if it was never seen to) and when it headed for the next (NULL for
    its last).

    A visit is a run of positions with the same next station.  Positions are
    put in order within each vehicle and day.  Only the first and the last run
    of a day can go on in another, so two rows of each day are enough to join
    the days of a vehicle.
    """
    positions = positions.select("vehicle_id", "next_station_id", "recorded_at", "is_approaching",
                                 utc_date("recorded_at").alias("day")).distinct()
    in_order = Window.partitionBy("vehicle_id", "day").orderBy("recorded_at", "next_station_id")
    moved = ~F.col("next_station_id").eqNullSafe(F.lag("next_station_id").over(in_order))
    by_run = Window.partitionBy("vehicle_id", "day").orderBy("run")
    runs = (positions.withColumn("moved", moved.cast("int"))
            .withColumn("run", F.sum("moved").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("vehicle_id", "day", "run")
            .agg(F.first("next_station_id").alias("station_id"), F.min("recorded_at").alias("started_at"),
                 F.min(F.when(F.col("is_approaching") == "1", F.col("recorded_at"))).alias("approached_at"))
            .withColumn("departed_at", F.lead("started_at").over(by_run)))
    opens, closes = F.col("run") == 1, F.col("departed_at").isNull()

    by_day = Window.partitionBy("vehicle_id").orderBy("day", "run")
    goes_on = opens & F.lag(closes).over(by_day) & F.col("station_id").eqNullSafe(F.lag("station_id").over(by_day))
    over_days = (runs.where(opens | closes).withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
                 .withColumn("visit", F.sum("new").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("vehicle_id", "visit")
                 .agg(F.first("station_id").alias("station_id"), F.min("started_at").alias("started_at"),
                      F.min("approached_at").alias("approached_at"), F.max("departed_at").alias("left_at"))
                 .withColumn("departed_at", F.coalesce("left_at", F.lead("started_at").over(
                     Window.partitionBy("vehicle_id").orderBy("visit")))))
    columns = ["vehicle_id", "station_id", "approached_at", "departed_at"]
    return runs.where(~opens & ~closes).select(*columns).union(over_days.select(*columns))


def _minutes_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 60_000_000.0


def _cta_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_visits(read_table(spark, base_dir, "train_positions").where(F.col("source") == "cta"))


def vehicle_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each cta train takes from approaching a station until it heads
    for the next one."""
    use_utc(spark)
    return (_cta_visits(spark, base_dir).where(F.col("approached_at").isNotNull())
            .withColumn("dwell_minutes", _minutes_between("approached_at", "departed_at")))


def with_arrivals(predictions: DataFrame, visits: DataFrame, within_minutes: int = 120) -> DataFrame:
    """``predictions`` with ``arrived_at``: when the vehicle was first seen to
    have left the station after ``recorded_at``, within so many minutes; else NULL.

    Departures are listed per vehicle, station and stretch of that length, and
    again with the stretch before, so each prediction meets one short list.
    """
    stretch = lambda at: F.floor(F.unix_seconds(at) / (60 * within_minutes))
    left = (visits.where(F.col("departed_at").isNotNull())
            .select("vehicle_id", "station_id", "departed_at",
                    F.explode(F.array(stretch("departed_at") - 1, stretch("departed_at"))).alias("__stretch"))
            .groupBy("vehicle_id", "station_id", "__stretch").agg(F.collect_set("departed_at").alias("__left")))
    latest = F.col("recorded_at") + F.make_dt_interval(mins=F.lit(within_minutes))
    arrived = F.array_min(F.filter("__left", lambda at: (at > F.col("recorded_at")) & (at <= latest)))
    return (predictions.withColumn("__stretch", stretch("recorded_at"))
            .join(left, ["vehicle_id", "station_id", "__stretch"], "left")
            .select(*predictions.columns, arrived.alias("arrived_at")))


def lead_band(minutes: Column) -> Column:
    """How long ahead a prediction was made, from its whole minutes."""
    return (F.when(minutes <= 1, F.lit("0-1")).when(minutes <= 5, F.lit("2-5")).when(minutes <= 10, F.lit("6-10"))
            .otherwise(F.lit("over 10")))


def prediction_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far predicted cta arrivals are from those observed later, in minutes,
    by how long ahead they were made.  Equal rows count once."""
    predictions = integrate_transit_feeds(spark, base_dir).where(
        (F.col("transit_system") == "cta") & F.col("vehicle_id").isNotNull()
        & (F.col("arrival_time") > F.col("recorded_at"))).distinct()
    error = _minutes_between("arrived_at", "arrival_time")
    return (with_arrivals(predictions, _cta_visits(spark, base_dir))
            .groupBy("data_type", lead_band(whole_minutes("recorded_at", "arrival_time")).alias("lead_time"))
            .agg(F.count("*").alias("predictions"), F.count("arrived_at").alias("observed"),
                 F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error")))


def wait_sketches(view: DataFrame) -> DataFrame:
    """Waits of upcoming arrivals as one small sketch per system, period and day.

    Stored once a day, they answer for any range of dates without the rows.
    """
    return _upcoming(view).groupBy("transit_system", "time_period", "recorded_date").agg(
        value_sketch("predicted_wait_minutes").alias("waits"))


def weekly_wait_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quartiles of the wait per system, period and week (from Monday), merged
    from the sketches of its days."""
    days = wait_sketches(transit_analysis_view(spark, base_dir))
    week = F.to_date(F.date_trunc("week", "recorded_date")).alias("week")
    return sketch_quantiles(days, ["transit_system", "time_period", week], "waits",
                            {"q1": 0.25, "median": 0.5, "q3": 0.75}, "arrivals")
