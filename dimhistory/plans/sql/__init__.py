"""DuckDB SQL stating what some jobs return, used to test the Spark plans.

Each file is named for the job it checks and may name another job's SQL as
``{name}``, which :func:`expected_sql` inlines.
"""

from __future__ import annotations

import re
from importlib import resources

_PLACEHOLDER = re.compile(r"\{([a-z_0-9]+)\}")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def expected_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _PLACEHOLDER.sub(lambda m: expected_sql(m.group(1)), text)
