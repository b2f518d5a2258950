"""Reference implementations of the jobs in plain DuckDB SQL.

The statements favour clarity over speed and share no code with the Spark jobs, so the tests use
them as an independent check. They expect each input table to be registered as a view of the same name.
A ``{{name}}`` placeholder includes the statement in ``name.sql``.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_statement(name: str) -> str:
    """Load the statement in ``name.sql``, recursively expanding its includes."""
    template = _FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: "\n" + load_statement(match[1]), template
    )
