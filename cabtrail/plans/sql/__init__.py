"""Reference SQL for the reports, written for DuckDB over the same tables.

Each ``<report>.sql`` file states what its report returns in plain SQL, as an
independent check of the Spark plan.  A file may start with ``-- needs: a, b``
naming shared building blocks from ``_blocks.sql``; :func:`reference_sql`
prepends them as a ``WITH`` clause.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent
# Reference SQL lives beside the code it checks: reports and jobs here, stream
# results with the streaming package.
_FOLDERS = (_HERE, _HERE.parents[1] / "streaming" / "sql")
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)
_BLOCK = re.compile(r"^--\s*block:\s*(\w+)\s*$", re.MULTILINE)


@lru_cache(maxsize=1)
def _blocks() -> dict[str, str]:
    text = (_HERE / "_blocks.sql").read_text()
    marks = list(_BLOCK.finditer(text))
    out = {}
    for i, m in enumerate(marks):
        end = marks[i + 1].start() if i + 1 < len(marks) else len(text)
        out[m.group(1)] = text[m.end():end].strip()
    return out


def _block_deps(name: str) -> list[str]:
    body = _blocks()[name]
    return [b for b in _blocks() if b != name and re.search(rf"\b(FROM|JOIN)\s+{b}\b", body)]


def _ordered(needed: list[str]) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for d in _block_deps(n):
            visit(d)
        seen.append(n)

    for n in needed:
        visit(n)
    return seen


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql") if not p.stem.startswith("_"))


def _file(name: str) -> Path:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    raise KeyError(f"no reference SQL for {name!r}")


def reference_sql(name: str) -> str:
    """Full standalone SQL of one report."""
    text = _file(name).read_text()
    m = _NEEDS.search(text)
    body = _NEEDS.sub("", text).strip()
    if not m:
        return body
    names = _ordered([n.strip() for n in m.group(1).split(",") if n.strip()])
    ctes = ",\n".join(f"{n} AS (\n{_blocks()[n]}\n)" for n in names)
    return f"WITH {ctes}\n{body}"
