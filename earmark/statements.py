"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` directory. They are never used in production; the
tests compare their output with the Spark jobs' as an independent check.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` and recursively expand its ``{{other}}`` includes."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` in ``sql`` with the named statement in parentheses."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
