"""Reference queries that define each job's expected output in plain DuckDB SQL over the input tables.

The queries live in the ``sql`` folder of the job's package, and the tests compare the Spark jobs against them.
An ``-- include: name`` line expands to the common table expressions in ``transforms/sql/name.sql``.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"^-- include: (\w+)$", re.MULTILINE)


def _sql_path(job: Callable) -> Traversable:
    return files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"


def has_sql_definition(job: Callable) -> bool:
    """Return whether the job has a reference query. Fitted models and approximations do not."""
    return _sql_path(job).is_file()


def sql_definition(job: Callable) -> str:
    """Return the job's reference query with its includes expanded."""
    include_dir = files("scorebook.transforms") / "sql"
    return _INCLUDE.sub(
        lambda match: (include_dir / f"{match[1]}.sql").read_text().strip() + ",",
        _sql_path(job).read_text(),
    )
