"""What the queries return, stated in plain SQL for DuckDB. The tests compare the two.

The SQL is written to be read, not to scale. Each query's lies in `sql/` under its name. A first
line `-- with: a, b` makes the results of the files `a.sql` and `b.sql` available as tables.
"""

import re
from importlib.resources import files

from oddsmill.queries import all_queries

_SQL_DIR = files(__package__) / "sql"


def load_sql_statement(name: str) -> str:
    """The file's SQL together with all that it builds on."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    uses = re.match(r"-- with: (.+)\n", text)
    if not uses:
        return text
    parts = ",\n".join(
        f"{part} AS (\n{load_sql_statement(part)})" for part in uses[1].split(", ")
    )
    return f"WITH {parts}\nSELECT * FROM (\n{text[uses.end() :]})\n"


def load_sql_definitions() -> dict[str, str]:
    """One self-contained statement for each query that has one."""
    defined = [name for name in all_queries() if (_SQL_DIR / f"{name}.sql").is_file()]
    return {name: load_sql_statement(name) for name in defined}
