"""Ready-made jobs. Each takes a session and a folder of tables and returns its result.

``data_dir`` is a plain folder of ``<table>.parquet`` or a warehouse that loads have published to.
A job that also writes takes an ``out`` folder and otherwise uses a new one in the shared folder.
The folder ``sql`` states in plain SQL what the jobs return; the tests hold the jobs to it.
"""

import re
from importlib import resources


def load_reference_sql(name: str) -> str:
    """DuckDB SQL for a job's result, over views named like the tables."""
    return expand_includes(
        (resources.files(__name__) / "sql" / f"{name}.sql").read_text("utf-8")
    )


def expand_includes(sql: str) -> str:
    """Replace each line ``-- include <name>`` by those shared definitions."""
    return re.sub(
        r"(?m)^-- include (\S+)$", lambda found: load_reference_sql(found[1]), sql
    )
