"""What each job returns, said in plain DuckDB SQL with no thought for scale. The tests compare the two.

A statement lies in the folder named after its job's module. `$name` in it stands for the statement
or expression in `name.sql`.
"""

import re
from functools import cache
from pathlib import Path

STATEMENT_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def expand_references(text: str) -> str:
    return re.sub(r"\$([a-z_]+)", lambda found: f"(\n{statement(found[1])})", text)


@cache
def statement(name: str) -> str:
    """One self-contained query over the tables of a data folder."""
    return expand_references(STATEMENT_FILES[name].read_text(encoding="utf-8"))
