"""Reference SQL (DuckDB dialect) stating what several jobs compute.

Each ``<name>.sql`` file is written independently of the Spark code, against the raw
tables as views of the same names, and serves as a cross-check of the job ``<name>``.
A file may start with ``-- requires: a, b`` to use other files as named sub-queries;
:func:`reference_sql` inlines them as common table expressions in dependency order.
"""

from __future__ import annotations

import re
from importlib import resources

_REQUIRES = re.compile(r"^--\s*requires:\s*(.+)$", re.MULTILINE)


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def _requires(text: str) -> list[str]:
    m = _REQUIRES.search(text)
    return [r.strip() for r in m.group(1).split(",")] if m else []


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def reference_sql(name: str) -> str:
    """The self-contained SQL of ``name`` with its required sub-queries inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _requires(_text(n)):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _body(_text(name))
    if not order:
        return body
    ctes = ",\n".join(f"{dep} AS (\n{_body(_text(dep))}\n)" for dep in order)
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
