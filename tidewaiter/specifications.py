"""The queries' results, stated a second time in DuckDB SQL so that tests can compare the two.

Each statement is a file in the `sql` folder beside its query's code. A line such as
`-- uses: accepted_lines` names the other statements that it reads as tables.
"""

import re
from functools import cache
from pathlib import Path


def names() -> list[str]:
    return sorted(_load_statements())


def sql(name: str) -> str:
    """The statement for a query, complete with all that it uses, over the input tables alone."""
    steps = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """The statements that `name` needs, each after those that it needs itself, and then `name`."""
    uses = re.search(r"^-- uses: (.+)$", _load_statements()[name], re.MULTILINE)
    needed = (
        [step for used in uses[1].split(", ") for step in _resolve_dependencies(used)]
        if uses
        else []
    )
    return list(dict.fromkeys([*needed, name]))
