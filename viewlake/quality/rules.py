"""Data quality rule definitions, evaluation and result history."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    current_timestamp,
    explode,
    inline,
    lit,
    size,
    split,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import StructType

from viewlake.operators.columns import with_column_once
from viewlake.tables.catalog import Table, quote_name
from viewlake.tables.writer import write_parquet, write_table

log = logging.getLogger(__name__)

PASSED, FAILED = "Passed", "Failed"


@dataclass(frozen=True)
class RowRule:
    """A condition that every row should meet. A null result counts as a failure."""

    name: str
    condition: Column

    def fails(self) -> Column:
        return ~self.condition.eqNullSafe(True)


@dataclass(frozen=True)
class SchemaRule:
    """A condition on the table's schema. It is checked once and reads no data."""

    name: str
    condition: Callable[[StructType], bool]


Rule = RowRule | SchemaRule


class QualityError(RuntimeError):
    """Raised when a blocking data quality check fails."""


def rule_counters(rules: Sequence[Rule]) -> list[Column]:
    """Return the aggregate expressions that ``build_rule_results`` needs to evaluate all rules in one pass."""
    failure_counts = [
        count_if(rule.fails()).alias(rule.name)
        for rule in rules
        if isinstance(rule, RowRule)
    ]
    return [count("*").alias("_rows"), *failure_counts]


def build_rule_results(
    counters: DataFrame,
    schema: StructType,
    rules: Sequence[Rule],
    max_failed_share: float,
) -> DataFrame:
    """Unpivot the single row of ``rule_counters`` into one row per rule with ``passed``, ``failed`` and ``outcome``."""

    def build_result_struct(rule: Rule) -> Column:
        if isinstance(rule, RowRule):
            total_count = col("_rows")
            failed_count = col(quote_name(rule.name))
        else:
            total_count = lit(1)
            failed_count = lit(0 if rule.condition(schema) else 1)
        return struct(
            lit(rule.name).alias("rule_name"),
            (total_count - failed_count).cast("bigint").alias("passed"),
            failed_count.cast("bigint").alias("failed"),
            when(try_divide(failed_count, total_count) > max_failed_share, FAILED)
            .otherwise(PASSED)
            .alias("outcome"),
        )

    return counters.select(inline(array(*map(build_result_struct, rules))))


def evaluate(
    df: DataFrame, rules: Sequence[Rule], max_failed_share: float = 0.01
) -> DataFrame:
    """Evaluate all rules in one scan. A rule passes if at most ``max_failed_share`` of the rows fail it."""
    return build_rule_results(
        df.agg(*rule_counters(rules)), df.schema, rules, max_failed_share
    )


def with_outcomes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``failed_rules`` (comma-separated rule names in alphabetical order) and ``row_outcome``."""
    row_rules = sorted(
        (rule for rule in rules if isinstance(rule, RowRule)),
        key=lambda rule: rule.name,
    )
    failed_rules = concat_ws(
        ",", *[when(rule.fails(), rule.name) for rule in row_rules]
    )
    outcome = when(col("failed_rules") == "", PASSED).otherwise(FAILED)
    return with_column_once(df, "failed_rules", failed_rules).withColumn(
        "row_outcome", outcome
    )


def failures_by_rule(outcomes: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows from ``with_outcomes`` that fail each rule, and those that fail only that rule."""
    failed_rule_names = split("failed_rules", ",")
    return (
        outcomes.filter(col("row_outcome") == FAILED)
        .withColumn("rule_name", explode(failed_rule_names))
        .groupBy(*keys, "rule_name")
        .agg(
            count("*").alias("failures"),
            count_if(size(failed_rule_names) == 1).alias("sole_failures"),
        )
    )


def publish_results(results: DataFrame, history: Table | str, context: str) -> bool:
    """Append rule results to a history table or directory, and return whether the write succeeded.

    Write errors are logged rather than raised, so a failure to record results cannot make the job lose its data.
    """
    history_df = results.withColumns(
        {"evaluated_at": current_timestamp(), "context": lit(context)}
    )
    write = write_table if isinstance(history, Table) else write_parquet
    try:
        write(history_df, history, ["context"], mode="append")
    except Exception:
        log.exception("Could not publish the quality results of %s", context)
        return False
    return True


def raise_on_failure(results: DataFrame, context: str) -> None:
    """Raise ``QualityError`` listing the failed rules in ``results``, if there are any."""
    failed_rule_names = [
        row.rule_name for row in results.filter(col("outcome") == FAILED).collect()
    ]
    if failed_rule_names:
        raise QualityError(
            f"{context} failed the rules {', '.join(sorted(failed_rule_names))}"
        )
