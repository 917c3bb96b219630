"""Column names that don't get in each other's way; Spark takes names in other letter case for the same."""

from __future__ import annotations


def free_name(name: str, taken: list[str]) -> str:
    """The name, lengthened until no column has it."""
    used = {column.lower() for column in taken}
    while name.lower() in used:
        name += "_"
    return name


def without(columns: list[str], *names: str) -> list[str]:
    """The columns that are not among ``names``."""
    gone = {name.lower() for name in names}
    return [column for column in columns if column.lower() not in gone]
