"""Reference implementations of each query, in plain DuckDB SQL over the input tables.

The statements live in a ``sql`` directory next to the code they describe. They favour readability
over performance, and the tests compare their results with Spark's. A ``${name}`` placeholder
expands to another statement or expression, wrapped in parentheses.
"""

import re
from functools import cache
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


@cache
def statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its placeholders."""
    template = _SQL_FILES[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1])}\n)", template
    )
