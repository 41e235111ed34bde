"""Reference implementations of the `bidlens.plans` queries in DuckDB SQL, over the same tables.

The statements are short and not designed to scale; the tests compare Spark's output against them.
Each file contains one SELECT. It can query another file by using that file's name as a table, and
can call a macro from `expressions/` as `{name:argument}`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained statement for the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in _load_sql_fragments(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _load_sql_fragments(name: str) -> dict[str, str]:
    sql = _expand_macros((_SQL_DIR / f"{name}.sql").read_text("utf-8"))
    fragments = {}
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if (_SQL_DIR / f"{dependency}.sql").is_file():
            fragments |= _load_sql_fragments(dependency)
    return fragments | {name: sql}


def _expand_macros(sql: str) -> str:
    def expand_match(match: re.Match) -> str:
        expression = (_SQL_DIR / "expressions" / f"{match[1]}.sql").read_text("utf-8")
        return f"({_expand_macros(expression.strip().replace('$1', match[2]))})"

    return re.sub(r"\{([a-z_]+):([^{}]+)\}", expand_match, sql)
