"""Queries over the user request log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def select_route_requests(
    requests: DataFrame, routes: list[str], *columns: str
) -> DataFrame:
    """Return deduplicated requests to ``routes``, selecting ``request_id`` and ``columns``."""
    return (
        requests.where(F.col("route").isin(routes))
        .select("request_id", *columns)
        .distinct()
    )


def sync_targets(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the locations targeted by on-demand syncs. A request with no location targets all."""
    request_counts = (
        select_route_requests(requests, ["sync_now"], "location_id")
        .groupBy(F.nullif("location_id", F.lit("")).alias("location_id"))
        .agg(F.count("*").alias("requests"))
    )
    global_count = (
        request_counts.where(F.col("location_id").isNull())
        .agg(F.sum("requests"))
        .scalar()
    )
    named_count = F.zeroifnull("requests")
    return (
        locations.join(request_counts, "location_id", "left")
        .select(
            "location_id",
            "city_name",
            "latitude",
            "longitude",
            named_count.alias("named_requests"),
            (named_count + F.coalesce(global_count, F.lit(0))).alias("total_requests"),
        )
        .where(F.col("total_requests") > 0)
    )
