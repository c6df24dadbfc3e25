"""The named reports and jobs.  Each takes ``(spark, root)``, where ``root``
is the folder holding the input tables, and returns a DataFrame.

Some reports ship a DuckDB SQL statement (``<name>.sql`` beside the code)
stating the same result over the raw input tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB statement that states what report ``name`` returns."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
