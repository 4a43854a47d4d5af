"""SQL statements of what the tables and reports contain, for cross-checking in DuckDB.

Each ``<name>.sql`` file holds one ``SELECT`` over the raw feeds or over other named
tables; its first line, ``-- uses: a, b``, lists the tables it reads besides the raw
feeds. ``statement(name)`` returns one query that defines every table it needs as a common
table expression. Tables without a statement here, and the raw feeds, are read as views
registered under their names.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

@cache
def _body(name: str) -> tuple[tuple[str, ...], str]:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    uses: tuple[str, ...] = ()
    if first.startswith("-- uses:"):
        uses = tuple(u.strip() for u in first.removeprefix("-- uses:").split(",") if u.strip())
        text = rest
    return uses, text.strip().rstrip(";")


@cache
def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """One query for ``name`` over the registered tables."""
    order: list[str] = []

    def visit(n: str) -> None:
        if n in order or n not in available():
            return
        for dep in _body(n)[0]:
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)[1]}\n)" for n in order]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
