"""Helpers for building the DuckDB reference SQL that tests compare query results against."""


def with_ctes(statement: str, /, **tables: str) -> str:
    """Prefix `statement` with a WITH clause that defines one CTE per keyword argument."""
    definitions = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {definitions}\n{statement}"
