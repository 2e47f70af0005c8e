"""Reference DuckDB SQL for each query, used to validate the Spark results independently.

Each statement is stored in the ``sql`` folder next to its query and reads the input tables by name.
A first line of ``-- uses: a, b`` makes ``a.sql`` and ``b.sql`` available as CTEs.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def statement(name: str) -> str:
    """Return the SQL statement ``name`` with its transitive dependencies included as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _text(name)
    ctes = ",\n".join(
        f"{dependency} AS (\n{_text(dependency)})" for dependency in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{_text(name)})"


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def _resolve_dependencies(name: str) -> list[str]:
    header = _text(name).partition("\n")[0]
    direct_deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).replace(",", " ").split()
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return list(
        dict.fromkeys(
            [
                *(
                    dep
                    for direct_dep in direct_deps
                    for dep in _resolve_dependencies(direct_dep)
                ),
                name,
            ]
        )
    )


def _text(name: str) -> str:
    return _find_sql_files()[name].read_text(encoding="utf-8")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
