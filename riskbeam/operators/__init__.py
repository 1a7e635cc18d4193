"""DataFrame-to-DataFrame operators, grouped by layer and purpose."""

import os

from riskbeam.sql import reference_sql as _reference_sql

SQL_DIR = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """DuckDB statement stating what the operator query ``name`` returns."""
    return _reference_sql(SQL_DIR, name)
