"""Taxi zones as a network: which of them exchange most trips."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators.communities import modular_groups
from stationlake.plans import trips


def exchanged_trips(valid: DataFrame) -> DataFrame:
    """``(a, b, trips)``: trips between two different zones in either direction, the smaller id first."""
    start, end = F.col("PULocationID"), F.col("DOLocationID")
    return valid.where(start != end).groupBy(F.least(start, end).alias("a"), F.greatest(start, end).alias("b")).agg(
        F.count("*").alias("trips"))


def communities(exchanged: DataFrame) -> DataFrame:
    """Each zone's community, named by its smallest zone, with the zone's trips and those that stay inside.

    Only the summed pairs reach one task. Their number depends on the zones, which don't grow with the trips.
    """

    def grouped(pairs: pd.DataFrame) -> pd.DataFrame:
        zones, places = np.unique(pairs[["a", "b"]].to_numpy(), return_inverse=True)
        a, b = places.reshape(-1, 2).T
        weights = np.zeros((len(zones), len(zones)))
        weights[a, b] = weights[b, a] = pairs["trips"]
        group = modular_groups(weights)
        first = np.full(group.max() + 1, zones.max())
        np.minimum.at(first, group, zones)
        inside = (weights * (group[:, None] == group)).sum(axis=1)
        return pd.DataFrame({"zone_id": zones, "community": first[group], "trips": weights.sum(axis=1).astype(np.int64),
                             "trips_inside": inside.astype(np.int64)})

    pairs = exchanged.withColumn("network", F.lit(0))
    return pairs.groupBy("network").applyInPandas(
        lambda rows: grouped(rows.sort_values(["a", "b"])), "zone_id smallint, community smallint, trips long, trips_inside long")


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi zones grouped into areas that exchange most trips among themselves, to plan service areas."""
    return communities(exchanged_trips(trips.valid(spark, data_dir)))
