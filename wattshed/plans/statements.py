"""Independent reference implementations of the queries in DuckDB SQL.

Each file in `sql/` contains one SELECT. It may read the raw tables and any other files that it
declares as dependencies with a `-- uses: a, b` directive.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_DIRECTIVE = "-- uses:"


def has_sql(name: str) -> bool:
    """Return whether the named query has a SQL implementation."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_duckdb_sql(name: str) -> str:
    """Build a single statement for the named query, with its dependencies included as CTEs.

    The statement expects a view named after each raw table.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_DIR / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in sql.splitlines():
            if line.startswith(_USES_DIRECTIVE):
                for dependency in line.removeprefix(_USES_DIRECTIVE).split(","):
                    add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
