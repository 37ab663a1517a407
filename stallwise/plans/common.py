"""Small shared pieces: facility zones, spot links, integer means, status sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallwise.functions.text import exact_long
from stallwise.functions.time import cities_with_zone

PARTNER_EXCLUDED = 45


def spot_zones(spots: DataFrame, cities: DataFrame) -> DataFrame:
    """(parking_spot_id, timezone) for spots whose city has a known zone."""
    zones = F.broadcast(cities_with_zone(cities).select("city_id", "timezone"))
    return spots.select("parking_spot_id", "city_id").join(zones, "city_id", "inner").drop("city_id")


def int_mean(total: Column, count: Column) -> Column:
    """Integer mean ``total div count``; NULL over no rows."""
    return F.when(count > 0, (total / count).cast("long"))


def partner_kept(partner_id: Column) -> Column:
    """Drops the excluded partner's rentals and keeps those without a partner."""
    return partner_id.isNull() | (partner_id != F.lit(PARTNER_EXCLUDED))


def linked_opportunities(opportunities: DataFrame, undeleted_only: bool = True) -> DataFrame:
    """Opportunities with ``linked_spot_id``: the spot their trimmed reference names exactly."""
    opp = opportunities.withColumn("linked_spot_id", exact_long(F.col("spot_ref")))
    if undeleted_only:
        opp = opp.filter(F.col("is_deleted") == F.lit(False))
    return opp.filter(F.col("linked_spot_id").isNotNull())


def known_spots_only(opportunities: DataFrame, spots: DataFrame) -> DataFrame:
    """``opportunities`` with NULL for each reference that names no existing spot."""
    ids = spots.select(F.col("parking_spot_id").alias("_spot"))
    joined = opportunities.join(ids, exact_long(F.col("spot_ref")) == F.col("_spot"), "left")
    return joined.withColumn("spot_ref", F.when(F.col("_spot").isNotNull(), F.col("spot_ref"))).drop("_spot")


def spot_link() -> Column:
    """An opportunity's spot id: its exact reference when undeleted, else NULL."""
    return F.when(F.col("is_deleted") == F.lit(False), exact_long(F.col("spot_ref")))
