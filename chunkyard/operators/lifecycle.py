"""Storage tiering and expiration rules for uploads in a versioned raw zone."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_diff, least, lit, when

from chunkyard.operators.uploads import arrival_dates, file_versions
from chunkyard.scratch import checkpointed


@dataclass(frozen=True)
class LifecyclePolicy:
    """Age thresholds, in days, at which a raw zone upload transitions to another storage class.

    Only replaced or removed uploads expire. Their retention period starts at the replacement or
    removal, so there is always time to restore them.
    """

    infrequent_after: int = 30
    cold_after: int = 45
    expire_after: int = 14


def assign_storage_classes(
    listing_df: DataFrame,
    events_df: DataFrame,
    policy: LifecyclePolicy = LifecyclePolicy(),
    as_of_date: date | None = None,
) -> DataFrame:
    """Return each upload's ``state``, ``age_days`` and ``storage_class``.

    The state is ``current``, ``replaced`` by a later upload to the same path, or ``removed``
    according to ``events_df``. Ages are relative to ``as_of_date``, which defaults to the latest
    arrival date. No files are moved or deleted.
    """
    as_of_date = (
        as_of_date or listing_df.agg(F.max("arrived_at").cast("date")).first()[0]
    )
    removals = events_df.filter(col("event_type") == "removed").groupBy("file_id")
    removals = removals.agg(F.max("event_time").cast("date").alias("removed_on"))
    uploads_df = checkpointed(
        file_versions(listing_df).join(arrival_dates(listing_df), "file_id")
    )
    next_versions_df = uploads_df.selectExpr(
        "file_path", "version_no - 1 AS version_no", "arrival_date AS replaced_on"
    )
    state = (
        when(col("removed_on").isNotNull(), "removed")
        .when(col("is_current"), "current")
        .otherwise("replaced")
    )
    age_days = date_diff(lit(as_of_date), "arrival_date")
    noncurrent_days = date_diff(lit(as_of_date), least("removed_on", "replaced_on"))
    storage_class = (
        when(noncurrent_days > policy.expire_after, "expired")
        .when(age_days > policy.cold_after, "cold")
        .when(age_days > policy.infrequent_after, "infrequent")
        .otherwise("standard")
    )
    return (
        uploads_df.join(next_versions_df, ["file_path", "version_no"], "left")
        .join(removals, "file_id", "left")
        .withColumns(
            {"state": state, "age_days": age_days, "storage_class": storage_class}
        )
        .select(
            "file_id", "file_path", "version_no", "state", "age_days", "storage_class"
        )
    )
