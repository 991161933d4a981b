"""Discovery of the named queries and their SQL statements."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_FOLDER = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions of each subpackage's `queries` module, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules([str(_FOLDER)])
        if module_info.ispkg
    )
    modules = (
        import_module(f"{__package__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the DuckDB statements, keyed by query name. They read from views named after the input tables."""
    return {
        path.stem: _expand_sql_template(path)
        for path in sorted(_FOLDER.glob("*/*.sql"))
    }


def _expand_sql_template(path: Path) -> str:
    """Read a SQL template and recursively replace each `${name}` with the contents of `name.sql`."""
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: _expand_sql_template(next(_FOLDER.rglob(f"{match[1]}.sql"))),
        template,
    )
