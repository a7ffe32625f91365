"""Independent reference queries in DuckDB SQL, used to test job results.

Each query is named after its job, lives in the ``sql`` directory of the job's package, and reads
the exported tables by name. ``{{name}}`` expands to the contents of ``plans/sql/shared/name.sql``.
"""

import re
from importlib.resources import files

_BATCH_SQL_DIR = files("hazeline.plans") / "sql"
_STREAMING_SQL_DIR = files("hazeline.streaming") / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Load the reference query for every job fully expressible in SQL, keyed by job name."""
    return _load_sql_statements(_BATCH_SQL_DIR) | _load_sql_statements(
        _STREAMING_SQL_DIR
    )


def exact_parts() -> dict[str, str]:
    """Load the SQL for each approximate job's expected rows and exact values, keyed by job name."""
    return _load_sql_statements(_BATCH_SQL_DIR / "exact_parts")


def _load_sql_statements(sql_dir) -> dict[str, str]:
    filenames = sorted(
        path.name for path in sql_dir.iterdir() if path.name.endswith(".sql")
    )
    return {
        name.removesuffix(".sql"): _render_sql_template(sql_dir / name)
        for name in filenames
    }


def _render_sql_template(path) -> str:
    def render_include(match: re.Match) -> str:
        return _render_sql_template(
            _BATCH_SQL_DIR / "shared" / f"{match[1]}.sql"
        ).strip()

    return re.sub(r"\{\{(\w+)\}\}", render_include, path.read_text(encoding="utf-8"))
