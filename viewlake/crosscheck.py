"""Independent reference implementations of the queries in DuckDB SQL.

Each package stores them in its ``sql`` directory, and the tests compare Spark's results against them.
A statement can reference the shared views in ``viewlake/sql`` as tables.
"""

import re
from importlib import resources

# In dependency order: a view can only reference earlier views.
_SHARED_VIEWS = ("app_rows", "player_rows", "log_rows", "play_spans", "rule_checks")


def load_expected_sql(package: str, name: str) -> str:
    """Load ``viewlake/<package>/sql/<name>.sql`` along with the shared views it depends on."""
    return prepend_views(_read_resource(package, "sql", f"{name}.sql"))


def list_statements() -> list[tuple[str, str]]:
    """Return a sorted list of ``(package, name)`` pairs for all reference SQL statements."""
    sql_dirs = {
        package.name: package / "sql"
        for package in resources.files(__package__).iterdir()
    }
    return sorted(
        (package, file.name.removesuffix(".sql"))
        for package, sql_dir in sql_dirs.items()
        if sql_dir.is_dir()
        for file in sql_dir.iterdir()
    )


def prepend_views(statement: str) -> str:
    """Prepend the shared views that a statement depends on as CTEs."""
    ctes: list[str] = []
    for view in reversed(_SHARED_VIEWS):
        if re.search(rf"\b{view}\b", " ".join([statement, *ctes])):
            ctes.insert(0, f"{view} AS (\n{_read_resource('sql', f'{view}.sql')})")
    return (
        f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def _read_resource(*path_parts: str) -> str:
    return (
        resources.files(__package__).joinpath(*path_parts).read_text(encoding="utf-8")
    )
