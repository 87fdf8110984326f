"""Entry points that run each job on a directory of Parquet tables, as functions of ``(spark, data_dir)``.

The directory contains ``payments``, ``payment_lines``, ``payment_feed``, ``scored_payments``, ``fraud_verdicts``,
``sessions`` and ``model_trees``. It is treated as read-only: jobs write their output to a new directory under
``spark.checkpoint.dir``.

The accompanying ``.sql`` files are reference implementations in plain DuckDB SQL; the tests compare the results.
"""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        if hasattr(module, "__path__")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_names() -> set[str]:
    """Return the names of all ``.sql`` files, both full queries and shared fragments."""
    return {path.stem for path in Path(__file__).parent.glob("*/*.sql")}


def sql_for(name: str) -> str:
    """Return the fully expanded SQL for ``<name>.sql`` in this package."""
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return read_sql(path)


def read_sql(path: Path) -> str:
    """Read a SQL file, replacing each ``{{name}}`` placeholder with the shared fragment of that name."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"\n{sql_for(match[1])}",
        path.read_text(encoding="utf-8"),
    )
