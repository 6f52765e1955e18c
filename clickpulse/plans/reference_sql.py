"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each job with a reference statement has ``sql/<job>.sql``. Shared steps live in
``sql/common/<step>.sql``. A file's first line may read ``-- with: a, b as c``:
the named steps are put in front as common table expressions (``b as c``
defines ``c`` as all rows of ``b``). The statements read the stored tables as
views named after them; the tests run them beside the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).with_name("sql")


def _read(path: Path) -> tuple[list[str], str]:
    text = path.read_text()
    first, _, rest = text.partition("\n")
    if first.startswith("-- with:"):
        deps = [d.strip() for d in first[len("-- with:"):].split(",") if d.strip()]
        return deps, rest.strip().rstrip(";")
    return [], text.strip().rstrip(";")


def _define(dep: str, defined: dict[str, str], order: list[str]) -> None:
    if " as " in dep:
        source, alias = [p.strip() for p in dep.split(" as ")]
        _define(source, defined, order)
        if alias not in defined:
            defined[alias] = f"SELECT * FROM {source}"
            order.append(alias)
        return
    if dep in defined:
        return
    path = _ROOT / "common" / f"{dep}.sql"
    if not path.exists():
        raise KeyError(f"unknown step {dep!r}")
    deps, body = _read(path)
    for d in deps:
        _define(d, defined, order)
    defined[dep] = body
    order.append(dep)


@cache
def reference_sql(job: str) -> str:
    """The full reference statement of ``job``."""
    deps, body = _read(_ROOT / f"{job}.sql")
    defined: dict[str, str] = {}
    order: list[str] = []
    for d in deps:
        _define(d, defined, order)
    if not order:
        return body
    ctes = ",\n".join(f"{name} AS (\n{defined[name]}\n)" for name in order)
    return f"WITH {ctes}\n{body}"


def jobs_with_reference_sql() -> list[str]:
    return sorted(p.stem for p in _ROOT.glob("*.sql"))
