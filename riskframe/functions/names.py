"""Legal, unique column names.

Spark reads a dot as a nested field, and blanks or slashes make names awkward
in SQL, so features coming from files or level values are renamed: any
character other than a letter, digit or underscore becomes ``_``; a leading
digit gets an ``X`` prefix; names that are equal ignoring case get ``_1``,
``_2``, ... in column order after the first.
"""

from __future__ import annotations

import re

_ILLEGAL = re.compile(r"[^A-Za-z0-9_]")


def legal_name(name: str) -> str:
    cleaned = _ILLEGAL.sub("_", name)
    if cleaned[:1].isdigit():
        cleaned = "X" + cleaned
    return cleaned or "X"


def legal_names(names: list[str]) -> list[str]:
    """Map names to legal names, unique ignoring case, keeping positions."""
    out: list[str] = []
    taken: set[str] = set()
    counters: dict[str, int] = {}
    for name in names:
        base = legal_name(name)
        candidate = base
        if candidate.lower() in taken:
            n = counters.get(base.lower(), 0)
            while True:
                n += 1
                candidate = f"{base}_{n}"
                if candidate.lower() not in taken:
                    break
            counters[base.lower()] = n
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def legalise_columns(df):
    """Rename every column of ``df`` to its legal, unique name.

    Returns the renamed frame (same rows and values) and a table with one row
    per column: position (1-based), old_name, new_name.  Only the schema is
    touched; the rename is a projection with no data movement.
    """
    old = df.columns
    new = legal_names(old)
    # Positional renaming: input names may repeat, so they cannot be referred to by name.
    renamed = df.toDF(*new)
    mapping = df.sparkSession.createDataFrame(
        [(i + 1, o, n) for i, (o, n) in enumerate(zip(old, new))], "position int, old_name string, new_name string"
    )
    return renamed, mapping
