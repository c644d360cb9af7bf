"""Reference implementations of the queries in DuckDB SQL over the input tables.

The statements favour easily verified correctness over performance. A `$name` placeholder expands
to the shared fragment `sql/parts/name.sql`.
"""

import re
from pathlib import Path

_SQL = Path(__file__).parent / "sql"


def load_statements(sql_dir: Path = _SQL) -> dict[str, str]:
    """Load each `.sql` file in `sql_dir` with its includes expanded, keyed by file stem."""
    return {
        path.stem: _expand_sql_includes(path) for path in sorted(sql_dir.glob("*.sql"))
    }


def _expand_sql_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: _expand_sql_includes(_SQL / "parts" / f"{match[1]}.sql"),
        sql,
    )
