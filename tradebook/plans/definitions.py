"""What the jobs compute, stated in plain SQL for DuckDB.

The statements are slow and obvious where the jobs are fast and distributed, which makes them both
documentation and a check. They read the input tables as views of the same names. ``{{name}}``
stands for the text of ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_definition_names() -> set[str]:
    """The jobs, and the parts of jobs, that have a definition."""
    return set(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """The statement in ``<name>.sql``, with the statements it uses filled in."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda used: "\n" + load_sql_definition(used[1]), statement
    )
