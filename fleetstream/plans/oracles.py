"""DuckDB SQL that states what some queries return, used to test them.

Each ``<query>.sql`` file beside this module runs in DuckDB over the same
tables, registered as views under their table names.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def oracle_queries() -> dict[str, str]:
    """Map of query name to DuckDB SQL text."""
    out = {}
    for name in sorted(os.listdir(os.path.join(_HERE, "sql"))):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, "sql", name)) as fh:
                out[name[:-4]] = fh.read()
    return out
