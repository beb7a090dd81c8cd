"""Compare every query that can be expressed in SQL with its reference SQL run in DuckDB."""

import pytest

from tests.compare import (
    assert_matches_sql,
    connect_duckdb,
    exact_pagerank,
    collect_rows,
)
from viewlake.crosscheck import load_expected_sql, list_statements
from viewlake.jobs import QUERIES

_QUERY_BY_STATEMENT = {"title_engagement": "run_sql_file"}
_SQL = {
    _QUERY_BY_STATEMENT.get(name, name): load_expected_sql(package, name)
    for package, name in list_statements()
}
_TITLE_MOVES_SQL = _SQL.pop("title_moves")


@pytest.mark.parametrize("name", sorted(_SQL))
def test_query_matches_reference_sql(side_by_side, odd_tables, name):
    @side_by_side
    def check(spark, name):
        assert_matches_sql(
            QUERIES[name](spark, str(odd_tables)), _SQL[name], odd_tables
        )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_handles_empty_tables(side_by_side, empty_tables, name):
    @side_by_side
    def check(spark, name):
        result = QUERIES[name](spark, str(empty_tables))
        if name in _SQL:
            assert_matches_sql(result, _SQL[name], empty_tables)
        else:
            assert result.count() == (
                5 * 7 * 24 if name == "forecast_hourly_volume" else 0
            )


def test_distributions_are_sorted_with_nulls_last(spark, odd_tables):
    for name in (
        "country_distribution",
        "event_type_distribution",
        "top_titles",
        "completion_rate",
    ):
        rows = collect_rows(QUERIES[name](spark, str(odd_tables)))
        assert rows == sorted(rows, key=lambda row: (-row[1], row[0] is None, row[0]))
    days = [
        day for day, _ in collect_rows(QUERIES["daily_volume"](spark, str(odd_tables)))
    ]
    assert days == [*sorted(days[:-1]), None]


def test_title_rank_matches_exact_pagerank_of_title_transitions(spark, odd_tables):
    with connect_duckdb(odd_tables) as connection:
        expected = exact_pagerank(connection.execute(_TITLE_MOVES_SQL).fetchall())
    assert dict(
        collect_rows(QUERIES["title_rank"](spark, str(odd_tables)))
    ) == pytest.approx(expected, rel=1e-7)
