"""DuckDB SQL reference implementations of the named queries, used by tests to verify results.

Each file in ``sql/`` is named after the result it computes. It can select from other files by declaring them as
dependencies on its first line, e.g. ``-- uses: postings, kept_jobs as raw_jobs``. The second entry is an
override: ``postings`` is computed with ``kept_jobs`` substituted for ``raw_jobs``.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PREFIX = "-- uses: "


class StatementRegistry:
    """Self-contained SQL statements by name, loaded from the bundled ``sql/`` directory and any ``extra_dirs``."""

    def __init__(self, *extra_dirs: Path):
        files = [
            file
            for folder in (Path(__file__).with_name("sql"), *extra_dirs)
            for file in folder.glob("*.sql")
        ]
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        overrides = {
            entry[1]: entry[0]
            for entry in _parse_dependencies(self._texts[name])
            if len(entry) == 2
        }
        sql_by_name = {}
        dependencies = {}
        pending = [name]
        while pending:
            cte_name = pending.pop()
            sql_by_name[cte_name] = self._texts[cte_name]
            for original, replacement in overrides.items():
                if cte_name != replacement:
                    sql_by_name[cte_name] = re.sub(
                        rf"\b{original}\b", replacement, sql_by_name[cte_name]
                    )
            dependencies[cte_name] = [
                entry[0] for entry in _parse_dependencies(sql_by_name[cte_name])
            ]
            pending += dependencies[cte_name]
        ctes = [
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in TopologicalSorter(dependencies).static_order()
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _parse_dependencies(sql: str) -> list[list[str]]:
    header = sql.partition("\n")[0]
    return (
        [entry.split(" as ") for entry in header.removeprefix(_USES_PREFIX).split(", ")]
        if header.startswith(_USES_PREFIX)
        else []
    )
