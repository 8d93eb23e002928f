"""Taxi-trip jobs over the raw monthly trip rows.

Raw rows are text. :func:`parse_trips` applies the declared types strictly:
a row whose text does not fit (a fraction in an integer field, another
timestamp format, a value outside the type's range, an unknown flag) is not
typed at all but quarantined with its first failing column. "Valid trips" are
typed rows with ``passenger_count > 0`` and ``trip_distance > 0``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.parsing import parse_choice, parse_decimal, parse_integer, parse_timestamp
from stationlake.functions.payments import payment_type_description, register_payment_type_function
from stationlake.operators.lookup import lookup_join
from stationlake.operators.ranking import global_top_k, top_k_per_group
from stationlake.operators.regression import two_feature_fit
from stationlake.operators.rows import FP_HI, FP_LO, keep_rows, with_fingerprint
from stationlake.session import ensure_checkpoint_dir, run_scoped_path, shared_dir
from stationlake.sinks import writers
from stationlake.sources import tables
from stationlake.sources.schemas import TRIP_COLUMNS, TRIP_TYPES

FAILED_COLUMN = "failed_column"
QUARTER_FILES = (
    "green_tripdata_2020-10.csv.gz",
    "green_tripdata_2020-11.csv.gz",
    "green_tripdata_2020-12.csv.gz",
)
MONTH_FILE = "green_tripdata_2019-09.csv.gz"


# --- parsing -------------------------------------------------------------------------


def _parser(name: str) -> tuple[Column, Column]:
    kind = TRIP_TYPES[name]
    if kind in ("tinyint", "smallint"):
        return parse_integer(name, kind)
    if kind == "timestamp_ntz":
        return parse_timestamp(name)
    if kind == "double":
        return parse_decimal(name)
    if name == "store_and_fwd_flag":
        return parse_choice(name, ("Y", "N"))
    raise ValueError(f"no parser for {name}")


def _first_failure(columns: Sequence[str], typed_prefix: str | None = None) -> Column:
    """Name of the first column (in file order) whose text is present but does not parse; null if none.

    With ``typed_prefix`` the parsed values are read from already projected
    columns ``<prefix><name>`` instead of being parsed again.
    """
    checks = []
    for name in columns:
        value = F.col(typed_prefix + name) if typed_prefix is not None else _parser(name)[0]
        checks.append(F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name)))
    return F.coalesce(*checks)


def _with_parsed(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Raw rows plus typed values (``_typed_<name>``) and the first failing column, in one projection."""
    present = [c for c in TRIP_COLUMNS if c in raw.columns]
    typed = raw.select("*", *[_parser(c)[0].alias(f"_typed_{c}") for c in present])
    return typed.withColumn(FAILED_COLUMN, _first_failure(present, "_typed_")), present


def parse_trips(raw: DataFrame) -> DataFrame:
    """Typed trip rows; rows failing any column are left out (see :func:`rejected_trips`)."""
    parsed, present = _with_parsed(raw)
    passthrough = [c for c in raw.columns if c not in TRIP_COLUMNS]
    # Only the typed values and the verdict cross the filter barrier, not the raw text.
    narrow = parsed.select(*passthrough, *[F.col(f"_typed_{c}").alias(c) for c in present], FAILED_COLUMN)
    return keep_rows(narrow, F.col(FAILED_COLUMN).isNull()).drop(FAILED_COLUMN)


def rejected_trips(raw: DataFrame) -> DataFrame:
    """Raw rows that typed parsing rejects, unchanged, with the first failing column in file order."""
    parsed, _ = _with_parsed(raw)
    rejected = keep_rows(parsed, F.col(FAILED_COLUMN).isNotNull())
    return rejected.select(*raw.columns, FAILED_COLUMN)


def valid_trips(typed: DataFrame) -> DataFrame:
    """Trips with passengers and distance (a null or NaN in either drops the row)."""
    distance = F.col("trip_distance")
    return typed.where((F.col("passenger_count") > 0) & (distance > 0) & ~F.isnan(distance))


def duration_seconds(pickup: str = "lpep_pickup_datetime", dropoff: str = "lpep_dropoff_datetime") -> Column:
    """Wall-clock seconds from pickup to drop-off (may be negative)."""
    return F.timestamp_diff("SECOND", F.col(pickup), F.col(dropoff))


def pickup_date(col: str = "lpep_pickup_datetime") -> Column:
    """Calendar date of the zone-less pickup time."""
    return F.col(col).cast("date")


def lower_names(df: DataFrame, blanks_to_underscores: bool = False) -> DataFrame:
    """Lower-case all column names (and optionally turn blanks into underscores); collisions raise."""
    names = [c.lower().replace(" ", "_") if blanks_to_underscores else c.lower() for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after renaming: {names}")
    return df.toDF(*names)


def union_months(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack monthly tables by column name, keeping repeats and null-filling missing columns."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip rows of ``data_dir`` typed strictly."""
    return parse_trips(tables.trip_records(spark, data_dir))


def valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips of ``data_dir`` with passengers and distance."""
    return valid_trips(typed(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup of ``data_dir``."""
    return tables.taxi_zones(spark, data_dir)


def with_zone(trips: DataFrame, zone_table: DataFrame, id_col: str, prefix: str = "",
              fields: Sequence[tuple[str, str]] = (("Borough", "borough"), ("Zone", "zone"))) -> DataFrame:
    """Left-join zone names onto ``trips`` by ``id_col``; ids without a lookup row get nulls."""
    lookup = zone_table.select(
        F.col("LocationID").alias("_zone_id"), *[F.col(src).alias(prefix + dst) for src, dst in fields]
    )
    joined = lookup_join(trips, lookup, F.col(id_col) == F.col("_zone_id"), "left")
    return joined.drop("_zone_id")


# --- scans ----------------------------------------------------------------------------


def valid_trips_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips with passengers and distance, from all files."""
    return valid(spark, data_dir)


def trips_picked_up_on_day(spark: SparkSession, data_dir: str, day: str = "2019-09-18") -> DataFrame:
    """Typed trips picked up on one calendar day (zone-less), repeats kept."""
    return trips_on_day(typed_on_day(spark, data_dir, day), day)


def normalized_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips with column names lower-cased and blanks turned into underscores."""
    return lower_names(typed(spark, data_dir), blanks_to_underscores=True)


def quarter_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows of the last quarter's three monthly files, stacked by column name (repeats kept)."""
    return union_months(month_frames(tables.trip_records(spark, data_dir), QUARTER_FILES))


def trips_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trip rows typed with the declared schema; rows that do not fit are left out."""
    return typed(spark, data_dir)


def trip_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows that typed parsing rejects, with the first failing column."""
    return rejected_trips(tables.trip_records(spark, data_dir))


def zone_lookup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zone lookup as a typed table, text as stored."""
    return zones(spark, data_dir).select("LocationID", "Borough", "Zone", "service_zone")


# --- reports -------------------------------------------------------------------------


def daily_kpis(trips: DataFrame) -> DataFrame:
    """Trips, passengers, distance, fare, tips and total per zone-less pickup date."""
    return trips.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").cast("long").alias("passengers"),
        F.sum("trip_distance").alias("distance"),
        F.sum("fare_amount").alias("fare"),
        F.sum("tip_amount").alias("tips"),
        F.sum("total_amount").alias("total"),
    )


def daily_trip_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trip volume, passengers, distance and revenue by pickup date."""
    return daily_kpis(valid(spark, data_dir))


def zone_hour_counts(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Trips per pickup zone and hour, counted first and named after (the lookup joins the small result)."""
    counts = trips.groupBy("PULocationID", F.hour("lpep_pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    named = with_zone(counts, zone_table, "PULocationID")
    return named.select("PULocationID", "borough", "zone", "pickup_hour", "trips")


def trips_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone and hour of day, with zone names."""
    return zone_hour_counts(valid(spark, data_dir), zones(spark, data_dir))


def zone_pair_ranking(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent (pickup, drop-off) zone pairs; ties to the smaller ids."""
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    top = global_top_k(pairs, order, k)
    return top.select(F.col("rank").cast("int").alias("rank"), "PULocationID", "DOLocationID", "trips")


def top_zone_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most frequent pickup-dropoff zone pairs, ranked."""
    return zone_pair_ranking(valid(spark, data_dir), k)


def payment_revenue(trips: DataFrame) -> DataFrame:
    """Trips, revenue, tips and average tip per payment description."""
    labelled = trips.withColumn("payment_type_description", payment_type_description("payment_type"))
    return labelled.groupBy("payment_type_description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
        (F.sum("tip_amount") / F.count("tip_amount")).alias("avg_tip"),
    )


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and tips per payment description."""
    return payment_revenue(valid(spark, data_dir))


def borough_tip_rate(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Card trips' tips over fares per pickup borough, summed per zone before the lookup."""
    per_zone = trips.where(F.col("payment_type") == 1).groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("tip_amount").alias("tips"), F.sum("fare_amount").alias("fares")
    )
    named = with_zone(per_zone, zone_table, "PULocationID")
    totals = named.groupBy("borough").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("tips").alias("tips"), F.sum("fares").alias("fares")
    )
    return totals.select(
        "borough", "trips", F.when(F.col("fares") != 0, F.col("tips") / F.col("fares")).alias("tip_rate")
    )


def tip_rate_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip as a share of fare for card trips, by pickup borough."""
    return borough_tip_rate(valid(spark, data_dir), zones(spark, data_dir))


def month_rollup(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Trips and revenue per month, borough and zone with borough and month totals (a roll-up)."""
    month = F.format_string("%04d-%02d", F.year("lpep_pickup_datetime"), F.month("lpep_pickup_datetime"))
    per_zone = trips.groupBy(month.alias("pickup_month"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    named = with_zone(per_zone, zone_table, "PULocationID")
    rolled = named.rollup("pickup_month", "borough", "zone").agg(
        F.sum("trips").cast("long").alias("trips"), F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.where(F.col("_gid") != 7).select(
        "pickup_month", "borough", "zone", level.cast("int").alias("level"), "trips", "revenue"
    )


def zone_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per month by borough and zone, with borough subtotals and monthly totals."""
    return month_rollup(valid(spark, data_dir), zones(spark, data_dir))


def duration_quantiles(trips: DataFrame, zone_table: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip counts and approximate duration quantiles (mergeable sketches) per pickup borough."""
    durations = trips.withColumn("_d", duration_seconds().cast("double")).where(F.col("_d") >= 0)
    named = with_zone(durations.select("PULocationID", "_d"), zone_table, "PULocationID",
                      fields=(("Borough", "borough"),))
    q = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    return named.groupBy("borough").agg(F.count(F.lit(1)).alias("trips"), q.alias("_q")).select(
        "borough", "trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def trip_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per pickup borough."""
    return duration_quantiles(valid(spark, data_dir), zones(spark, data_dir))


def zone_pairs_per_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact trips and HyperLogLog++ distinct zone pairs per pickup date."""
    pair = F.col("PULocationID").cast("int") * 65536 + F.col("DOLocationID").cast("int")
    return trips.groupBy(pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.approx_count_distinct(pair, rsd).alias("zone_pairs")
    )


def distinct_zone_pairs_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct pickup-dropoff zone pairs per pickup date (HyperLogLog++, 1% error)."""
    return zone_pairs_per_day(valid(spark, data_dir))


def speed_outliers(trips: DataFrame, max_speed: float = 80.0, max_distance: float = 200.0) -> DataFrame:
    """Trips whose distance or implied speed exceeds the limits."""
    d = duration_seconds()
    speed = F.when(d > 0, F.col("trip_distance") / (d / 3600.0))
    flagged = trips.select(
        "source_file", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "trip_distance", d.alias("duration_seconds"), speed.alias("speed_mph"),
    )
    return flagged.where((F.col("trip_distance") > max_distance) | (F.col("speed_mph") > max_speed))


def trip_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips whose implied speed (over 80 mph) or distance (over 200 miles) is implausible."""
    return speed_outliers(typed(spark, data_dir))


def out_of_file_month(trips: DataFrame) -> DataFrame:
    """Per source file: rows, rows picked up outside the file's month, and the pickup range."""
    file_month = F.regexp_extract("source_file", r"([0-9]{4}-[0-9]{2})", 1)
    pickup_month = F.format_string("%04d-%02d", F.year("lpep_pickup_datetime"), F.month("lpep_pickup_datetime"))
    return trips.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(pickup_month != file_month, 1)).alias("out_of_month_rows"),
        F.min("lpep_pickup_datetime").alias("min_pickup"),
        F.max("lpep_pickup_datetime").alias("max_pickup"),
    )


def trips_out_of_file_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, the typed trips picked up outside the month the file is named for."""
    return out_of_file_month(typed(spark, data_dir))


def trips_on_day(trips: DataFrame, day: str = "2019-09-18") -> DataFrame:
    """Trips picked up at or after ``day`` 00:00:00 and before the next day, zone-less."""
    start = F.lit(f"{day} 00:00:00").cast("timestamp_ntz")
    end = F.date_add(F.lit(day).cast("date"), 1).cast("timestamp_ntz")
    p = F.col("lpep_pickup_datetime")
    return trips.where((p >= start) & (p < end))


def typed_on_day(spark: SparkSession, data_dir: str, day: str) -> DataFrame:
    """Typed trips whose pickup text starts with ``day``; the scan skips and never parses the others."""
    return parse_trips(tables.trip_records(spark, data_dir).where(F.col("lpep_pickup_datetime").startswith(day)))


def count_on_day(trips: DataFrame, day: str = "2019-09-18") -> DataFrame:
    """Number of trips picked up on ``day``; one row, 0 when none."""
    return trips_on_day(trips, day).agg(F.count(F.lit(1)).alias("trips"))


def trip_count_on_day(spark: SparkSession, data_dir: str, day: str = "2019-09-18") -> DataFrame:
    """Typed trips picked up on one calendar day (zone-less), repeats included."""
    return count_on_day(typed_on_day(spark, data_dir, day), day)


def longest_trip(trips: DataFrame) -> DataFrame:
    """Pickup date and duration of the longest trip (a top-1, not a sort); no row for no trips."""
    d = duration_seconds()
    ranked = trips.where(d.isNotNull()).select(
        "lpep_pickup_datetime", d.cast("double").alias("duration_seconds")
    ).orderBy(F.col("duration_seconds").desc(), F.col("lpep_pickup_datetime").asc()).limit(1)
    return ranked.select(pickup_date().alias("lpep_pickup_date"), "duration_seconds")


def longest_trip_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup date of the longest trip by duration; a tie goes to the earliest pickup."""
    return longest_trip(typed(spark, data_dir))


def payment_labels(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Trips per payment code with the description from the registered SQL function."""
    name = register_payment_type_function(spark)
    counts = trips.groupBy("payment_type").agg(F.count(F.lit(1)).alias("trips"))
    return counts.select(
        "payment_type", F.expr(f"{name}(payment_type)").alias("payment_type_description"), "trips"
    )


def payment_type_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per payment code with its description, labelled by a registered SQL function."""
    return payment_labels(spark, typed(spark, data_dir))


def top_zones_per_day(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest pickup zones per date, ranked over per-date zone counts."""
    counts = trips.groupBy(pickup_date().alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips")
    )
    top = top_k_per_group(counts, ["pickup_date"], [F.col("trips").desc(), F.col("PULocationID").asc()], k)
    return top.select("pickup_date", F.col("rank").cast("int").alias("rank"), "PULocationID", "trips")


def top_pickup_zones_per_day(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The busiest pickup zones on each pickup date."""
    return top_zones_per_day(valid(spark, data_dir), k)


def weekday_hours(trips: DataFrame) -> DataFrame:
    """Trips per (weekday, hour) and the weekday's number of active dates, from one per-date-hour count."""
    per_date_hour = trips.groupBy(
        pickup_date().alias("d"), F.hour("lpep_pickup_datetime").alias("pickup_hour")
    ).agg(F.count(F.lit(1)).alias("n")).withColumn("weekday", (F.weekday("d") + 1).cast("int"))
    # The per-date-hour table is small (dates x 24); numbering its dates per weekday counts them.
    by_weekday = Window.partitionBy("weekday")
    dated = per_date_hour.withColumn(
        "_date_rank", F.dense_rank().over(by_weekday.orderBy("d"))
    ).withColumn("days", F.max("_date_rank").over(by_weekday))
    return dated.groupBy("weekday", "pickup_hour").agg(
        F.sum("n").cast("long").alias("trips"), F.first("days").cast("long").alias("days")
    ).select("weekday", "pickup_hour", "trips", "days", (F.col("trips") / F.col("days")).alias("avg_trips"))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average trips per hour of day for each weekday (1 Monday to 7 Sunday)."""
    return weekday_hours(valid(spark, data_dir))


def fare_fit(trips: DataFrame, max_seconds: int = 10_800) -> DataFrame:
    """Least-squares fare model on trips with a fare and a duration of 1 s to 3 h."""
    d = duration_seconds()
    rows = trips.where((F.col("fare_amount") > 0) & d.between(1, max_seconds)).select(
        "fare_amount", "trip_distance", (d / 60.0).alias("duration_minutes")
    )
    fit = two_feature_fit(rows, "fare_amount", "trip_distance", "duration_minutes")
    return fit.select("intercept", F.col("b1").alias("per_mile"), F.col("b2").alias("per_minute"), "rows_used", "r2")


def fare_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of fare on distance and duration in minutes."""
    return fare_fit(valid(spark, data_dir))


# --- raw-file quality ------------------------------------------------------------------


def file_profile(raw: DataFrame) -> DataFrame:
    """Per file and column: rows, nulls and distinct non-null texts, in one pass over the raw rows.

    Each row is unpivoted into (file, column, text); counting per distinct text
    (partially aggregated before the shuffle) gives all three figures at once.
    """
    present = [c for c in TRIP_COLUMNS if c in raw.columns]
    cells = raw.select(
        "source_file",
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in present])),
    )
    per_value = cells.groupBy("source_file", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("source_file", "column_name").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_count"),
        F.count("value").alias("distinct_values"),
    )


def trip_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file and raw column: rows, empty values and distinct texts."""
    return file_profile(tables.trip_records(spark, data_dir))


def duplicate_report(raw: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows and repeats, from one count per distinct row."""
    fp = with_fingerprint(raw)
    per_row = fp.groupBy("source_file", FP_HI, FP_LO).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("source_file").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select("source_file", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"))


def trip_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly file, raw rows that repeat another row exactly."""
    return duplicate_report(tables.trip_records(spark, data_dir))


# --- loads and publications ----------------------------------------------------------------


def typed_from_csv(spark: SparkSession, paths: Sequence[str], name_level: int = -1) -> tuple[DataFrame, DataFrame]:
    """Monthly trip CSV files read as text by header and typed strictly: ``(typed rows, rejected rows)``.

    ``name_level=-2`` names rows by the folder holding each file.
    """
    from stationlake.sources.csv import read_csv_text

    raw = read_csv_text(spark, paths, name_level=name_level)
    return parse_trips(raw), rejected_trips(raw)


def output_root(spark: SparkSession) -> str:
    """Default folder for published outputs: ``stationlake`` under the shared folder."""
    return f"{shared_dir(spark)}/stationlake"


def month_frames(raw: DataFrame, files: Sequence[str]) -> list[DataFrame]:
    """One frame per monthly file (the filter on ``source_file`` reaches the scan)."""
    return [raw.where(F.col("source_file") == f) for f in files]


def quarter_rows(raw: DataFrame, files: Sequence[str] = QUARTER_FILES) -> DataFrame:
    """The cleaned quarter: typed, with passengers and distance, pickup date added, names lower-cased."""
    stacked = union_months(month_frames(raw, files))
    return cleaned(parse_trips(stacked).drop("source_file"))


def cleaned(typed_trips: DataFrame) -> DataFrame:
    """Typed trips with passengers and distance, their pickup date, and lower-case names."""
    kept = valid_trips(typed_trips).withColumn("lpep_pickup_date", pickup_date())
    return lower_names(kept, blanks_to_underscores=True)


def month_rows(raw: DataFrame, file: str = MONTH_FILE) -> DataFrame:
    """One typed month, unfiltered, with lower-case names."""
    return lower_names(parse_trips(raw.where(F.col("source_file") == file)).drop("source_file"))


def taxi_quarter_etl(spark: SparkSession, data_dir: str, table: str = "trips.green_taxi",
                     parquet_target: str | None = None, quarantine_target: str | None = None,
                     jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Load the last quarter of 2020, keep trips with passengers and distance, and publish them.

    The rows are parsed once and stored with their verdict. Rejected rows go to a quarantine dataset. The cleaned rows are written once as
    Parquet (replacing earlier output); the database table is then replaced from
    that Parquet, so the cleaning runs once for both sinks.
    """
    root = output_root(spark)
    parquet_target = parquet_target or f"{root}/green_taxi.parquet"
    quarantine_target = quarantine_target or f"{root}/quarantine/green_taxi_quarter.parquet"
    raw = union_months(month_frames(tables.trip_records(spark, data_dir), QUARTER_FILES))
    checked_target = run_scoped_path(spark, "stationlake", "checked-trips")
    _with_parsed(raw)[0].write.parquet(checked_target)
    checked = spark.read.parquet(checked_target)
    writers.replace_parquet(checked.where(F.col(FAILED_COLUMN).isNotNull()).select(*raw.columns, FAILED_COLUMN),
                            quarantine_target)
    accepted = checked.where(F.col(FAILED_COLUMN).isNull()).select(*[F.col(f"_typed_{c}").alias(c) for c in TRIP_COLUMNS])
    writers.replace_parquet(cleaned(accepted), parquet_target)
    published = spark.read.parquet(parquet_target)
    if jdbc_url:
        writers.replace_jdbc_table(published, jdbc_url, table, jdbc_properties)
    else:
        writers.replace_table(published, table)
    return published


def cleaned_trips_parquet_publish(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned quarter once as Parquet under a fixed key, replacing earlier output; read it back."""
    target = target or f"{output_root(spark)}/published/green_taxi.parquet"
    writers.replace_parquet(quarter_rows(tables.trip_records(spark, data_dir)), target)
    return spark.read.parquet(target)


def taxi_month_load(spark: SparkSession, data_dir: str, table: str = "trips.green_tripdata",
                    quarantine_target: str | None = None, jdbc_url: str | None = None,
                    jdbc_properties: dict | None = None) -> DataFrame:
    """Load one typed month, unfiltered and lower-cased, into a database table; quarantine rejects."""
    root = output_root(spark)
    quarantine_target = quarantine_target or f"{root}/quarantine/green_tripdata_month.parquet"
    raw = tables.trip_records(spark, data_dir)
    writers.replace_parquet(rejected_trips(raw.where(F.col("source_file") == MONTH_FILE)), quarantine_target)
    rows = month_rows(raw)
    if jdbc_url:
        writers.replace_jdbc_table(rows, jdbc_url, table, jdbc_properties)
        return spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {})
    writers.replace_table(rows, table)
    return spark.table(table)


def trips_database_replace(spark: SparkSession, data_dir: str, table: str = "trips.green_tripdata_replace",
                           jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Replace a database table with one typed month and read it back."""
    rows = month_rows(tables.trip_records(spark, data_dir))
    if jdbc_url:
        writers.replace_jdbc_table(rows, jdbc_url, table, jdbc_properties)
        return spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {})
    writers.replace_table(rows, table)
    return spark.table(table)


ENRICHED_COLUMNS = [
    *[c.lower() for c in TRIP_COLUMNS], "lpep_pickup_date",
    "pu_borough", "pu_zone", "pu_service_zone", "do_borough", "do_zone", "do_service_zone",
]


def zone_enriched(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Trips with pickup date and pickup and drop-off borough, zone and service zone."""
    fields = (("Borough", "borough"), ("Zone", "zone"), ("service_zone", "service_zone"))
    rows = trips.drop("source_file").withColumn("lpep_pickup_date", pickup_date())
    rows = with_zone(rows, zone_table, "PULocationID", "pu_", fields)
    rows = with_zone(rows, zone_table, "DOLocationID", "do_", fields)
    return lower_names(rows)


def rebalanced_by_date(rows: DataFrame, column: str = "lpep_pickup_date") -> DataFrame:
    """Rows laid out for a write partitioned by ``column``.

    A rebalance groups each date into few files; adaptive execution splits a
    date too large for one task (even one made of copies of a single trip) and
    merges small ones, without a sampling pass over the input.
    """
    return rows.hint("rebalance", column)


def trips_zone_enriched(spark: SparkSession, data_dir: str, table: str = "analytics.trips_zone_enriched") -> DataFrame:
    """Valid trips with pickup and drop-off borough, zone and service zone, stored partitioned by pickup date."""
    rows = rebalanced_by_date(zone_enriched(valid(spark, data_dir), zones(spark, data_dir)))
    writers.replace_table(rows, table, partition_by=["lpep_pickup_date"])
    return spark.table(table).select(*ENRICHED_COLUMNS)


def flow_balance(trips: DataFrame) -> DataFrame:
    """Per zone and date: pickups, drop-offs and the net flow into the zone (drop-offs minus pickups)."""
    ends = trips.select(
        F.inline(F.array(
            F.struct(F.col("PULocationID").alias("zone_id"), pickup_date().alias("d"),
                     F.lit(1).alias("pickups"), F.lit(0).alias("dropoffs")),
            F.struct(F.col("DOLocationID").alias("zone_id"), F.col("lpep_dropoff_datetime").cast("date").alias("d"),
                     F.lit(0).alias("pickups"), F.lit(1).alias("dropoffs")),
        ))
    )
    per_zone = ends.groupBy("zone_id", F.col("d").alias("trip_date")).agg(
        F.sum("pickups").cast("long").alias("pickups"), F.sum("dropoffs").cast("long").alias("dropoffs")
    )
    return per_zone.withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))


def zone_flow_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips' pickups and drop-offs per zone and calendar date, with the net inflow."""
    return flow_balance(valid(spark, data_dir))


def trips_under_way(trips: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Per pickup borough and date with a pickup: the most trips under way at once, and when first.

    Pickups add one and drop-offs take one away. Changes are summed per second first, so a day of
    one borough is at most 86,400 rows; each day starts with what earlier days left under way.
    """
    ensure_checkpoint_dir(trips.sparkSession)
    rides = trips.where(F.col("lpep_dropoff_datetime") > F.col("lpep_pickup_datetime"))
    named = with_zone(rides.select("PULocationID", "lpep_pickup_datetime", "lpep_dropoff_datetime"), zone_table,
                      "PULocationID", fields=(("Borough", "borough"),))
    ends = named.selectExpr("borough", """inline(array(
        struct(lpep_pickup_datetime AS t, 1 AS change, 1 AS begun), struct(lpep_dropoff_datetime AS t, -1 AS change, 0 AS begun)))""")
    moments = ends.groupBy("borough", "t").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")).checkpoint()
    days = moments.groupBy("borough", F.col("t").cast("date").alias("date")).agg(
        F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    earlier = Window.partitionBy("borough").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("change", F.coalesce(F.sum("change").over(earlier), F.lit(0))).select(
        "borough", F.col("date").cast("timestamp_ntz").alias("t"), "change", "begun")
    steps = moments.select("borough", "t", "change", F.lit(0).alias("begun")).unionByName(carried).withColumn(
        "date", F.col("t").cast("date"))
    day = Window.partitionBy("borough", "date")
    running = steps.withColumns({"peak_trips": F.sum("change").over(day.orderBy("t")), "begun": F.max("begun").over(day)})
    top = top_k_per_group(running.where("begun > 0"), ["borough", "date"], [F.col("peak_trips").desc(), F.col("t").asc()], 1)
    return top.select("borough", "date", "peak_trips", F.col("t").alias("peak_at"))


def peak_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many taxis each borough needs: the most valid trips under way at once on each date."""
    return trips_under_way(valid(spark, data_dir), zones(spark, data_dir))
