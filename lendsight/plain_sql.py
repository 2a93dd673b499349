"""Reference DuckDB SQL for each query, used to cross-check results on small datasets.

Each statement is in the ``sql`` directory next to its query's module. It is written for clarity
rather than scale, and may use the shared views in this package's own ``sql`` directory.
"""

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

# Each entry is (view name, SQL file name, relation substituted for ``{source}``).
# A view can only depend on views listed above it.
_VIEWS = (
    ("book", "scored", "loans"),
    ("book_customers", "rolled_up", "book"),
    ("labelled", "labelled", "book"),
    ("split_lines", "split_lines", "loan_lines"),
    ("checked_lines", "checked_lines", "split_lines"),
    ("accepted_lines", "accepted_lines", "checked_lines"),
    ("delivered_loans", "scored", "accepted_lines"),
    ("delivered_customers", "rolled_up", "delivered_loans"),
    ("changed_loans", "scored", "loan_changes"),
    ("latest_changes", "latest_changes", "loan_changes"),
    ("merged_rows", "merged_rows", "latest_changes"),
    ("merged_book", "scored", "merged_rows"),
    ("merged_customers", "rolled_up", "merged_book"),
    ("announcements", "announcements", "loan_changes"),
    ("new_loans", "scored", "announcements"),
)


def has_sql(query: Callable) -> bool:
    """Check for reference SQL. Random, approximate, fitted and time-dependent queries have none."""
    return _query_sql_file(query).is_file()


def build_sql(query: Callable) -> str:
    """Build a self-contained SQL statement over the input tables, equivalent to ``query``."""
    ctes = [f"result AS (\n{_query_sql_file(query).read_text()})"]
    for name, file_name, source in reversed(_VIEWS):
        if any(re.search(rf"\b{name}\b", cte) for cte in ctes):
            definition = (
                _sql_file(__package__, file_name)
                .read_text()
                .replace("{source}", source)
            )
            ctes.insert(0, f"{name} AS (\n{definition})")
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"


def _query_sql_file(query: Callable) -> Traversable:
    return _sql_file(query.__module__.rpartition(".")[0], query.__name__)


def _sql_file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"
