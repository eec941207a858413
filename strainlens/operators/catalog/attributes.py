"""Keyed attribute documents, stored as one row per key and attribute.

Each row records the timestamp and ID of the update that set it. Merging is therefore an order-independent,
idempotent aggregation, and hot keys are distributed across partitions by attribute.
"""

from pyspark.sql import DataFrame

from strainlens.operators.relational import last_per_key, summarise

SETTINGS_SCHEMA = "doc_key string, name string, value string, updated_at timestamp, update_id bigint, element int"
ACTIVITY_SCHEMA = "doc_key string, updates bigint, last_updated_at timestamp"


def extract_settings(updates: DataFrame) -> DataFrame:
    """Explode updates into one row per attribute, dropping attributes with a null name."""
    exploded_attrs = updates.selectExpr(
        "*", "posexplode(attrs) AS (element, attribute)"
    ).filter("attribute.name IS NOT NULL")
    return exploded_attrs.selectExpr(
        "doc_key",
        "attribute.name",
        "attribute.value",
        "updated_at",
        "update_id",
        "element",
    )


def latest_settings(all_settings: DataFrame) -> DataFrame:
    """Return the latest setting for each key and attribute, even if its value is null."""
    return last_per_key(
        all_settings, ["doc_key", "name"], "updated_at", "update_id", "element"
    )


def activity(distinct_updates: DataFrame) -> DataFrame:
    """Return the update count and latest update timestamp for each key."""
    return total_activity(
        distinct_updates.selectExpr(
            "doc_key", "1L AS updates", "updated_at AS last_updated_at"
        )
    )


def total_activity(activities: DataFrame) -> DataFrame:
    """Combine the ``activity`` of disjoint sets of updates."""
    return summarise(
        activities,
        ["doc_key"],
        "sum(updates) AS updates",
        "max(last_updated_at) AS last_updated_at",
    )


def documents(current_settings: DataFrame, key_activity: DataFrame) -> DataFrame:
    """Return one row per key with its attributes sorted by name. Each name appears once, however often it was set."""
    attrs_by_key = summarise(
        current_settings,
        ["doc_key"],
        "sort_array(collect_list(struct(name, value))) AS attrs",
    )
    return key_activity.join(attrs_by_key, "doc_key", "left").selectExpr(
        "doc_key", "coalesce(attrs, array()) AS attrs", "updates", "last_updated_at"
    )
