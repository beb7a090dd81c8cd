"""Data quality rule sets used by the lake's jobs."""

from pyspark.sql.functions import col

from viewlake.events.model import COUNTRIES, DEVICE_TYPES, EVENT_TYPES
from viewlake.functions.text import normalize_label
from viewlake.functions.time import parse_iso_timestamp
from viewlake.quality.rules import RowRule, SchemaRule

HAS_COLUMNS = SchemaRule("has_columns", lambda schema: len(schema) > 0)


def has_column(name: str) -> SchemaRule:
    """Return a schema rule that requires the given column."""
    return SchemaRule(f"has_{name}", lambda schema: name in schema.names)


def essential_rules() -> list[RowRule]:
    """Return the minimum rules for an app event: non-null user and title IDs and a parseable timestamp."""
    return [
        RowRule("user_present", col("user_id").isNotNull()),
        RowRule("title_present", col("title_id").isNotNull()),
        RowRule("time_readable", parse_iso_timestamp("event_timestamp").isNotNull()),
    ]


def app_event_rules() -> list[RowRule]:
    """Return the essential rules plus checks for accepted values and a partition key that matches the user ID."""
    return [
        *essential_rules(),
        RowRule("type_known", col("event_type").isin(*EVENT_TYPES)),
        RowRule(
            "device_known", normalize_label(col("device_type")).isin(*DEVICE_TYPES)
        ),
        RowRule("country_known", col("country").isin(*COUNTRIES)),
        RowRule("key_matches", col("partition_key") == col("user_id")),
    ]
