"""Reference SQL definitions of job outputs, written for clarity rather than for scale.

Each `sql/<name>.sql` alongside a package's code defines one relation in DuckDB's dialect, in terms of the
raw tables and other definitions. The tests validate the Spark jobs against them.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


class Definitions:
    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self.texts = {
            path.stem: path.read_text()
            for directory in search_dirs
            for path in sorted(directory.rglob("*.sql"))
        }

    def __contains__(self, name: str) -> bool:
        return name in self.texts

    def reads(self, name: str) -> list[str]:
        """Return the names of the other definitions that `name` directly depends on."""
        return sorted(
            set(RELATION_PATTERN.findall(self.texts[name])) & self.texts.keys() - {name}
        )

    def in_order(self, name: str) -> list[str]:
        """Return `name` and its transitive dependencies in topological order, dependencies first."""
        graph, pending = {}, [name]
        while pending:
            if (current := pending.pop()) not in graph:
                graph[current] = self.reads(current)
                pending += graph[current]
        return list(TopologicalSorter(graph).static_order())

    def statement(self, name: str) -> str:
        """Build a self-contained query over the raw tables, casting DuckDB's 128-bit sums to BIGINT to match Spark."""
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{self.texts[cte_name]})"
            for cte_name in self.in_order(name)
        )
        return f"WITH {ctes}\nSELECT replace_type(COLUMNS(*), NULL::HUGEINT, NULL::BIGINT) FROM {name}"
