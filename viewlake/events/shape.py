"""Presence and range validation for optional app event fields."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from viewlake.events.enrich import has_type
from viewlake.functions.time import ingest_date


@dataclass(frozen=True)
class OptionalField:
    """A field that applies only to certain event types, with optional bounds on its value."""

    name: str
    event_types: tuple[str, ...]
    bounds: tuple[int, int] | None = None

    def belongs(self) -> Column:
        return coalesce(has_type(*self.event_types), lit(False))

    def in_range(self) -> Column:
        return col(self.name).between(*self.bounds) if self.bounds else lit(True)

    def violation(self) -> Column:
        """Return the violated rule (``missing``, ``unexpected`` or ``out_of_range``), or null if valid."""
        is_null = col(self.name).isNull()
        required_field_violation = when(is_null, "missing").when(
            ~self.in_range(), "out_of_range"
        )
        return when(self.belongs(), required_field_violation).when(
            ~is_null, "unexpected"
        )


# Applicable event types and inclusive bounds (in seconds) for each optional field.
OPTIONAL_FIELDS = (
    OptionalField("position_seconds", ("play", "pause", "seek", "stop"), (0, 3600)),
    OptionalField("duration_seconds", ("play", "seek"), (5, 600)),
    OptionalField("search_query", ("search",)),
)


def enforce_shape(app_events: DataFrame) -> DataFrame:
    """Set unexpected or out-of-range optional fields to null and count them in ``cleared_fields``."""
    cleaned_columns = {
        field.name: when(field.belongs() & field.in_range(), col(field.name))
        for field in OPTIONAL_FIELDS
    }
    cleared_count = sum(
        (col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in cleaned_columns.items()
    )
    return app_events.withColumns({**cleaned_columns, "cleared_fields": cleared_count})


def shape_failures(app_events: DataFrame) -> DataFrame:
    """Count violations per ingest date, column and rule, with an example event for each."""
    check_results = [
        struct(
            lit(field.name).alias("column_name"), field.violation().alias("rule_name")
        )
        for field in OPTIONAL_FIELDS
    ]
    return (
        app_events.select(
            ingest_date().alias("ingest_date"),
            "event_id",
            inline(array(*check_results)),
        )
        .filter(col("rule_name").isNotNull())
        .groupBy("ingest_date", "column_name", "rule_name")
        .agg(count("*").alias("failures"), F.min("event_id").alias("example_event_id"))
    )
