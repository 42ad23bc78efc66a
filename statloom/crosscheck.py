"""DuckDB SQL reference implementations that the tests compare job output against.

Each query is named after its job, lives in the ``sql`` folder next to the job's module, and reads
the input tables by name. An ``{other}`` placeholder expands to the query with that name.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def crosscheck_sql(name: str) -> str | None:
    """Return a job's reference query with includes expanded, or ``None`` if it has no SQL equivalent."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        sql = path.read_text(encoding="utf-8")
        return _INCLUDE_PATTERN.sub(
            lambda match: f"(\n{crosscheck_sql(match[1])})", sql
        )
    return None
