"""Reference SQL that defines the expected results of the named queries.

Each statement is in the ``sql`` directory next to its query's code. They are written for DuckDB
and not optimized for scale; the tests compare the Spark jobs' output against them.
"""

import re
from importlib.resources import files

_PACKAGES = ("dialmart.plans", "dialmart.reports", "dialmart.streaming")
_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``${other}`` to the statement it names."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return _INCLUDE_PATTERN.sub(
                lambda match: load_statement(match[1]), sql_file.read_text("utf-8")
            )
    raise KeyError(f"there is no SQL statement named {name}")
