"""Reference SQL definitions, in DuckDB's dialect, that job results are tested against.

Each is stored in a `.sql` file next to its implementation and reads the raw tables by name. They
favour clarity over scalability. In a file, `$name` expands to the definition with that name, and
`$ASCII_CASE` expands to the alphabets that `translate` uses to lowercase text.
"""

from __future__ import annotations

import string
from pathlib import Path

_ASCII_CASE = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"


def load_sql_definition(name: str) -> str:
    """Load `name.sql` and expand its placeholders into one self-contained statement."""
    [sql_path] = Path(__file__).parent.glob(f"*/{name}.sql")
    template = string.Template(sql_path.read_text(encoding="utf-8"))
    substitutions = {
        key: _ASCII_CASE if key == "ASCII_CASE" else f"(\n{load_sql_definition(key)})"
        for key in template.get_identifiers()
    }
    return template.substitute(substitutions)
