"""Reference definitions of the jobs in DuckDB SQL, for validating results on a second engine.

Each definition is a file in the ``sql`` folder next to the job's code. It references the source
tables by name, and can include another definition with a ``{{name}}`` placeholder.
"""

from __future__ import annotations

import re
from pathlib import Path

DEFINITIONS = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load a SQL definition by name, with all placeholders expanded."""
    return expand(DEFINITIONS[name].read_text(encoding="utf-8"))


def expand(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the SQL of that definition."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql_definition(match[1]), sql)
