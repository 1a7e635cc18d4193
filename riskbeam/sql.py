"""Reference SQL shipped beside the operators.

Each ``.sql`` file next to an operator module states, in plain SQL over the
input tables, what that operator returns. Tests run these statements in
DuckDB and compare them with the Spark results. A file may start with
``-- uses: a, b`` lines naming other files in the same folder; those become
``WITH`` clauses in the order given, after their own dependencies.
"""

from __future__ import annotations

import os
import re

_USES = re.compile(r"^--\s*uses:\s*(.+)$")


def _read(folder: str, name: str) -> tuple[list[str], str]:
    with open(os.path.join(folder, f"{name}.sql"), encoding="utf-8") as handle:
        text = handle.read()
    uses: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        match = _USES.match(line.strip())
        if match:
            uses.extend(part.strip() for part in match.group(1).split(",") if part.strip())
        else:
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def reference_sql(folder: str, name: str) -> str:
    """The complete statement of ``name``.sql in ``folder``, includes expanded."""
    order: list[str] = []
    bodies: dict[str, str] = {}

    def visit(item: str) -> None:
        if item in bodies:
            return
        uses, body = _read(folder, item)
        bodies[item] = body
        for dep in uses:
            visit(dep)
        order.append(item)

    visit(name)
    ctes = [f"{item} AS (\n{bodies[item]}\n)" for item in order[:-1]]
    body = bodies[name]
    if not ctes:
        return body
    if body[:5].upper() == "WITH ":
        return "WITH " + ",\n".join(ctes) + ",\n" + body[5:]
    return "WITH " + ",\n".join(ctes) + "\n" + body
