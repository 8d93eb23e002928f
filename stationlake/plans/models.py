"""Predictive jobs built on Spark ML and Spark aggregates.

* :func:`rain_nowcast_model` -- will a station see at least 50 minutes of rain in
  the coming hour? Labels come from the same station's report one hour later
  (an equi-join on station and time); a logistic regression on the current
  measurements is trained on the earlier days and scored on the later ones.
* :func:`station_climate_clusters` -- k-means over standardised per-station
  climate profiles (temperature, wind, humidity, sunlight).
* :func:`tip_classifier` -- will a card trip carry a tip? Logistic regression on
  distance, fare, duration, time of day, weekday, pickup borough and pickup zone,
  scored on a held-out fifth chosen by a hash of each row.
* :func:`zone_demand_forecast` -- expected pickups per zone and hour for the day
  after the data ends: the mean count of that hour over the trailing four weeks,
  scaled by the weekday's share of demand.

Training runs distributed (Spark ML aggregates gradients across partitions);
only model coefficients reach the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.time import obs_time
from stationlake.session import ensure_checkpoint_dir
from stationlake.plans import trips
from stationlake.sources import tables

# Current measurements used to predict rain in the coming hour.
NOWCAST_FEATURES = ("D1H", "R1H", "rh", "ta", "td", "ff", "fx", "p0", "pp", "vv", "n", "Q1H", "dd")


def with_filled(df: DataFrame, cols, suffix: str = "_i", medians_of: DataFrame | None = None) -> DataFrame:
    """Add ``<col>_i`` copies of ``cols`` with missing values set to the column's approximate median.

    The medians are those of ``medians_of`` (by default ``df``): the training rows, where others are held out.
    A column with no values at all is filled with 0.0, so a sensor that a whole
    network lacks does not stop training.
    """
    cols = list(cols)
    medians = (df if medians_of is None else medians_of).agg(*[F.percentile_approx(c, 0.5, 1000).alias(c) for c in cols]).first()
    return df.withColumns(
        {f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), F.lit(float(medians[c] if medians[c] is not None else 0.0)))
         for c in cols}
    )


def _nn(c: str):
    x = F.col(f"`{c}`")
    return F.when(~F.isnan(x), x)


# --- rain nowcast -------------------------------------------------------------------------


def nowcast_examples(observations: DataFrame, threshold: float = 50) -> DataFrame:
    """One row per (station, obs_time): current measurements and whether the report an hour later has rain >= threshold."""
    current = (
        observations.withColumn("obs_time", obs_time()).where(F.col("obs_time").isNotNull())
        .groupBy("station", "obs_time")
        .agg(*[F.max(_nn(c)).alias(c) for c in NOWCAST_FEATURES])
    )
    later = current.select(
        "station",
        F.timestamp_add("HOUR", F.lit(-1), "obs_time").alias("obs_time"),
        (F.col("D1H") >= threshold).cast("double").alias("label"),
    ).where(F.col("label").isNotNull())
    return current.join(later, ["station", "obs_time"])


def nowcast_split(examples: DataFrame, holdout_fraction: float = 0.25):
    """Earlier times train, the last ``holdout_fraction`` of the time span tests."""
    bounds = examples.agg(F.min("obs_time").alias("lo"), F.max("obs_time").alias("hi")).first()
    if bounds["lo"] is None:
        return examples, examples
    cut = bounds["lo"] + (bounds["hi"] - bounds["lo"]) * (1 - holdout_fraction)
    return examples.where(F.col("obs_time") < F.lit(cut)), examples.where(F.col("obs_time") >= F.lit(cut))


def nowcast_pipeline() -> Pipeline:
    """Standardised current measurements into a class-weighted logistic regression."""
    imputed = [f"{c}_i" for c in NOWCAST_FEATURES]
    return Pipeline(stages=[
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50, regParam=0.01),
    ])


def balanced_weights(examples: DataFrame, label: str = "label") -> DataFrame:
    """Add ``weight`` so that both classes carry half of the total weight (rare rain is not ignored)."""
    share = examples.agg(F.avg(label).alias("p")).first()["p"] or 0.0
    if share in (0.0, 1.0):
        return examples.withColumn("weight", F.lit(1.0))
    return examples.withColumn(
        "weight", F.when(F.col(label) == 1.0, 0.5 / share).otherwise(0.5 / (1 - share))
    )


def materialised(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder: model fitting reads it many times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def rain_nowcast(observations: DataFrame) -> DataFrame:
    """Train on the earlier part of the time span and score the later part."""
    examples = materialised(nowcast_examples(observations))
    train, test = nowcast_split(with_filled(examples, NOWCAST_FEATURES, medians_of=nowcast_split(examples)[0]))
    model = nowcast_pipeline().fit(balanced_weights(train))
    scored = model.transform(test)
    return scored.select(
        "station", "obs_time", F.col("label").cast("boolean").alias("rain_next_hour"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )


def rain_nowcast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of at least 50 minutes of rain in a station's coming hour."""
    return rain_nowcast(tables.observations(spark, data_dir))


# --- station climate clusters ----------------------------------------------------------------

# Per-station profile: name -> (aggregate, measure).
CLIMATE_PROFILE = {
    "ta_mean": (F.avg, "ta"),
    "ta_sd": (F.stddev_pop, "ta"),
    "ff_mean": (F.avg, "ff"),
    "rh_mean": (F.avg, "rh"),
    "q24h_mean": (F.avg, "Q24H"),
}


def climate_profiles(observations: DataFrame) -> DataFrame:
    """Per station: mean and spread of temperature, mean wind, humidity and sunlight (NaN missing)."""
    return observations.groupBy("station").agg(
        *[agg(_nn(measure)).alias(name) for name, (agg, measure) in CLIMATE_PROFILE.items()]
    )


def climate_clusters(observations: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """K-means cluster of each station's standardised climate profile."""
    profiles = climate_profiles(observations).cache()
    n = profiles.count()
    names = list(CLIMATE_PROFILE)
    imputed = [f"{c}_i" for c in names]
    # Profiles with no value for a measure (for example no sunlight sensor) take the median station.
    filled = with_filled(profiles.select("station", *names), names)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=max(1, min(k, n)), seed=seed),
    ])
    model = pipeline.fit(filled)
    out = model.transform(filled).select("station", F.col("cluster").cast("int").alias("cluster"), *names)
    profiles.unpersist()
    return out


def station_climate_clusters(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Stations grouped into climate clusters by k-means over their standardised profiles."""
    return climate_clusters(tables.observations(spark, data_dir), k)


# --- tip classifier --------------------------------------------------------------------------


def tip_examples(valid: DataFrame, zone_table: DataFrame) -> DataFrame:
    """Card trips with the features of the tip model and a per-row hash for the hold-out split."""
    card = valid.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    d = trips.duration_seconds()
    rows = card.select(
        "PULocationID", "lpep_pickup_datetime", "trip_distance", "fare_amount",
        (d / 60.0).alias("duration_minutes"),
        F.hour("lpep_pickup_datetime").cast("double").alias("hour"),
        (F.weekday(trips.pickup_date()) + 1).cast("double").alias("weekday"),
        (F.col("tip_amount") > 0).cast("double").alias("label"),
        F.xxhash64(*card.columns).alias("_h"),
    )
    named = trips.with_zone(rows, zone_table, "PULocationID", fields=(("Borough", "borough"),))
    return named.withColumns({
        "borough": F.coalesce("borough", F.lit("(unknown)")),
        "zone_key": F.coalesce(F.col("PULocationID").cast("string"), F.lit("(unknown)")),
    })


def tip_pipeline() -> Pipeline:
    """Numeric trip features plus one-hot borough and zone into a logistic regression."""
    numeric = ["trip_distance", "fare_amount", "duration_minutes", "hour", "weekday"]
    return Pipeline(stages=[
        StringIndexer(inputCol="borough", outputCol="borough_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="borough_ix", outputCol="borough_vec", handleInvalid="keep"),
        StringIndexer(inputCol="zone_key", outputCol="zone_ix", handleInvalid="keep"),
        OneHotEncoder(inputCol="zone_ix", outputCol="zone_vec", handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_i" for c in numeric] + ["borough_vec", "zone_vec"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def tip_classification(valid: DataFrame, zone_table: DataFrame, holdout_buckets: int = 5) -> DataFrame:
    """Train on four fifths of the card trips and score the held-out fifth."""
    numeric = ["trip_distance", "fare_amount", "duration_minutes", "hour", "weekday"]
    examples = materialised(tip_examples(valid, zone_table))
    in_test = F.pmod(F.col("_h"), F.lit(holdout_buckets)) == 0
    examples = with_filled(examples, numeric, medians_of=examples.where(~in_test))
    model = tip_pipeline().fit(examples.where(~in_test))
    scored = model.transform(examples.where(in_test))
    return scored.select(
        "lpep_pickup_datetime", "PULocationID", "borough", "trip_distance", "fare_amount",
        F.col("label").cast("boolean").alias("tipped"),
        vector_to_array("probability")[1].alias("probability"),
        (F.col("prediction") == 1.0).alias("predicted"),
    )


def tip_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of whether a card trip carries a tip."""
    return tip_classification(trips.valid(spark, data_dir), trips.zones(spark, data_dir))


# --- zone demand forecast ------------------------------------------------------------------------


def demand_forecast(valid: DataFrame, history_days: int = 28, forecast_date=None) -> DataFrame:
    """Expected pickups per (zone, hour) on ``forecast_date`` (default: the day after the data ends).

    The data ends with the last pickup inside the month its file is named for, so a stray date
    does not move the forecast. Trips without a file name all count.

    The hourly mean over the trailing ``history_days`` days (days without trips
    count as zero) is scaled by how busy the forecast's weekday is relative to
    the average day in that window.
    """
    in_month = F.lit(True)
    if "source_file" in valid.columns:
        in_month = F.contains("source_file", F.date_format("lpep_pickup_datetime", "yyyy-MM"))
    dated = materialised(valid.groupBy(
        "PULocationID", trips.pickup_date().alias("d"), F.hour("lpep_pickup_datetime").alias("hour"), in_month.alias("in_month")
    ).agg(F.count(F.lit(1)).alias("n")))
    if forecast_date is None:
        last = dated.where("in_month").agg(F.max("d").alias("d")).first()["d"]
        if last is None:
            return dated.select(
                "PULocationID", F.col("d").alias("forecast_date"), "hour", F.lit(0.0).alias("expected_pickups")
            ).limit(0)
        forecast_date = last.fromordinal(last.toordinal() + 1)
    start = F.date_sub(F.lit(forecast_date), history_days)
    window = dated.where((F.col("d") >= start) & (F.col("d") < F.lit(forecast_date)))
    per_hour = window.groupBy("PULocationID", "hour").agg(F.sum("n").alias("n"))
    target = window.where(F.weekday("d") == F.weekday(F.lit(forecast_date)))
    day_stats = target.agg(F.sum("n").alias("t"), F.countDistinct("d").alias("days")).first()
    total = window.agg(F.sum("n")).first()[0]
    # One number for the whole forecast: how busy the target weekday is against the average day.
    factor = 1.0
    if day_stats["days"] and total:
        factor = (day_stats["t"] / day_stats["days"]) / (total / history_days)
    return per_hour.select(
        "PULocationID", F.lit(forecast_date).alias("forecast_date"), F.col("hour").cast("int").alias("hour"),
        (F.col("n") / F.lit(float(history_days)) * F.lit(factor)).alias("expected_pickups"),
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected hourly pickups per zone for the day after the data ends."""
    return demand_forecast(trips.valid(spark, data_dir))
