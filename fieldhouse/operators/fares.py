"""Route and airport statistics over the fare survey, the largest table.

Every job here is one grouped aggregation over the fare rows (plus, at most,
a join with a small dimension or a one-row total), so Spark folds the bulk
of the work map-side before any shuffle and a hub airport holding a large
share of the rows never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldhouse import runtime


def _passengers():
    return F.col("passengers").cast("long")


def route_avg_fare(fares: DataFrame) -> DataFrame:
    """Unweighted mean of non-NULL fares per directed route, and their count."""
    return fares.groupBy("origin", "dest").agg(
        F.avg("mktfare").alias("avg_fare"), F.count("mktfare").alias("fares")
    )


def route_fare_by_carrier(fares: DataFrame) -> DataFrame:
    """Rows, passengers and mean fare per route and ticketing carrier."""
    return fares.groupBy("origin", "dest", "tkcarrier").agg(
        F.count(F.lit(1)).alias("markets"),
        F.sum(_passengers()).alias("passengers"),
        F.avg("mktfare").alias("avg_fare"),
    )


def route_weighted_fare(fares: DataFrame) -> DataFrame:
    """Passenger-weighted mean fare per route, without bulk or zero fares."""
    return (
        fares.where(F.col("mktfare").isNotNull() & (F.col("mktfare") > 0) & (F.col("bulkfare") == 0))
        .withColumn("pax", _passengers())
        .groupBy("origin", "dest")
        .agg(
            F.count(F.lit(1)).alias("markets"),
            F.sum("pax").alias("passengers"),
            (F.sum(F.col("mktfare") * F.col("pax")) / F.sum("pax")).alias("weighted_fare"),
        )
    )


def route_fare_quarterly(fares: DataFrame) -> DataFrame:
    """Rows and mean fare per route and quarter, with the change from the
    route's previous quarter present in the data.

    The window is partitioned by route, so each window partition holds one
    route's quarters only.
    """
    per_q = fares.groupBy("origin", "dest", "year", "quarter").agg(
        F.count(F.lit(1)).alias("markets"), F.avg("mktfare").alias("avg_fare")
    )
    w = Window.partitionBy("origin", "dest").orderBy("year", "quarter")
    return per_q.withColumn("change", F.col("avg_fare") - F.lag("avg_fare").over(w))


def airport_departures(fares: DataFrame) -> DataFrame:
    """Rows, passengers, distinct destinations and share of all rows per
    origin airport.  The grand total is a one-row aggregate broadcast back."""
    per = fares.groupBy("origin").agg(
        F.count(F.lit(1)).alias("markets"),
        F.sum(_passengers()).alias("passengers"),
        F.countDistinct("dest").alias("destinations"),
    )
    total = per.agg(F.sum("markets").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "origin",
        "markets",
        "passengers",
        "destinations",
        (F.col("markets") / F.col("_total")).alias("share"),
    )


def unknown_fare_airports(fares: DataFrame, airports: DataFrame) -> DataFrame:
    """Fare origin and destination codes that no airport record knows, with
    how many fare rows use each.  Rows are counted per code first, so the
    anti join only sees the distinct codes."""
    known = airports.select(F.col("airport").alias("code")).distinct()

    def role(col: str) -> DataFrame:
        return (
            fares.groupBy(F.col(col).alias("code"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .join(known, "code", "left_anti")
            .select("code", F.lit(col).alias("role"), "rows")
        )

    return role("origin").unionByName(role("dest"))


def route_fare_reconcile(fares: DataFrame, routes: DataFrame) -> DataFrame:
    """Survey fares against the published route table per city-market pair
    (unordered) and quarter, as a full outer match."""
    o = F.col("origincitymarketid").cast("long")
    d = F.col("destcitymarketid").cast("long")
    survey = (
        fares.where(F.col("mktfare").isNotNull())
        .groupBy(F.least(o, d).alias("market_low"), F.greatest(o, d).alias("market_high"), "quarter")
        .agg(F.count(F.lit(1)).alias("survey_rows"), F.avg("mktfare").alias("survey_fare"))
    )
    table = routes.groupBy(
        F.col("citymarketid_1").cast("long").alias("market_low"),
        F.col("citymarketid_2").cast("long").alias("market_high"),
        "quarter",
    ).agg(F.avg(F.col("fare").cast("double")).alias("table_fare"))
    return survey.join(table, ["market_low", "market_high", "quarter"], "full").select(
        "market_low",
        "market_high",
        "quarter",
        "survey_rows",
        "survey_fare",
        "table_fare",
        (F.col("survey_fare") - F.col("table_fare")).alias("diff"),
    )


def heavy_routes(fares: DataFrame, share: float = 0.01) -> DataFrame:
    """Directed routes carrying at least ``share`` of all fare rows.

    Counts are exact: a grouped count is one map-side-combined aggregation
    whose output is bounded by the number of airport pairs, so exactness
    costs no more than a sketch would.
    """
    per = fares.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("markets"))
    total = per.agg(F.sum("markets").alias("_n"))
    return (
        per.crossJoin(F.broadcast(total))
        .where(F.col("markets") >= F.col("_n") * F.lit(share))
        .select("origin", "dest", "markets")
    )


def route_fare_quantiles(fares: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile fare per route.

    ``percentile_approx`` keeps a mergeable quantile summary per route; its
    rank error is at most ``count / accuracy``.
    """
    q = F.percentile_approx("mktfare", [0.5, 0.9], accuracy)
    return (
        fares.where(F.col("mktfare").isNotNull())
        .groupBy("origin", "dest")
        .agg(F.count(F.lit(1)).alias("fares"), q.alias("q"))
        .select("origin", "dest", "fares", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def origin_fare_means_sampled(
    fares: DataFrame,
    fraction: float = 0.01,
    error: float = 0.007,
    min_fares: int = 1000,
    seed: int = 17,
) -> DataFrame:
    """Mean fare per origin estimated from a Bernoulli sample of its rows.

    ``error`` is the relative standard error allowed for every mean.  With
    ``n`` fares whose standard deviation is ``v`` times their mean, it takes
    ``m = (v / error) ** 2`` draws from an endless supply, and so a share of
    ``m / (m + n)`` of the fares at hand.  ``fraction`` is the least share to
    draw of any origin.  Counts and spread come from one
    aggregate; the counts are exact.
    """
    # The draw is made on the scan output, whose row order is fixed by the
    # input splits, so a retried task draws the same sample.
    located = fares.where(F.col("mktfare").isNotNull()).withColumn("_u", F.rand(seed))
    counts = fares.groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("mktfare").alias("n_fares"),
        F.coalesce((F.stddev_pop("mktfare") / F.nullif(F.avg("mktfare"), F.lit(0.0))) ** 2, F.lit(1.0)).alias("spread"),
    ).where(F.col("n_fares") >= min_fares)
    draws = F.greatest(F.col("spread"), F.lit(1e-4)) / F.lit(error**2)
    rate = F.greatest(F.lit(fraction), draws / (draws + F.col("n_fares")))
    rates = runtime.lookup_side(counts.select("origin", "rows", rate.alias("rate")))
    sample = located.join(rates, "origin").where(F.col("_u") < F.col("rate"))
    return sample.groupBy("origin", "rows").agg(F.avg("mktfare").alias("est_fare"))


def fare_outliers(fares: DataFrame, factor: float = 10.0, accuracy: int = 10_000) -> DataFrame:
    """Routes whose fares include values of at least ``factor`` times their median.

    The median per route is an approximate percentile (rank error at most
    ``fares / accuracy``).  The medians, one per airport pair, are stored and
    looked up, so a busy route's fares stay spread over tasks.  One row per
    route with at least one such fare: fares, median, outlier rows and the
    largest fare-to-median ratio.
    """
    priced = fares.where(F.col("mktfare").isNotNull())
    medians = priced.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("fares"), F.percentile_approx("mktfare", 0.5, accuracy).alias("median_fare")
    )
    high = F.col("mktfare") >= F.col("median_fare") * F.lit(factor)
    return (
        priced.join(runtime.lookup_side(medians.where(F.col("median_fare") > 0)), ["origin", "dest"])
        .where(high)
        .groupBy("origin", "dest", "fares", "median_fare")
        .agg(
            F.count(F.lit(1)).alias("outliers"),
            F.max(F.col("mktfare") / F.col("median_fare")).alias("max_ratio"),
        )
    )
