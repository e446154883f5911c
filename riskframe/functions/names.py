"""Helpers to build, sanitize and deduplicate feature column names."""

import re
from collections.abc import Iterable, Sequence
from itertools import count

# Substrings that identify features derived from a missing or unspecified category.
MARKERS = ("_nan_", "_XDA_")


def feature_name(*parts: str) -> str:
    """Build a `<prefix>_<column>_<statistic>` name, skipping empty parts."""
    return "_".join(part for part in parts if part)


def is_marker(name: str, markers: Iterable[str] = MARKERS) -> bool:
    return any(marker in name for marker in markers)


def clean_name(name: str) -> str:
    """Join the alphanumeric parts of a name with single underscores, preserving case and accents."""
    return "_".join(re.findall(r"[^\W_]+", name))


def deduplicate_names(
    names: Sequence[str], separator: str, reserved: Iterable[str] = ()
) -> list[str]:
    """Add numeric suffixes, starting at 2, to duplicate names. Matching is case-insensitive, as in Spark.

    The first occurrence is unchanged unless the name is reserved. Suffixed names never collide with existing names.
    """
    assigned = {name.casefold() for name in reserved}
    in_use = assigned | {name.casefold() for name in names}
    result = []
    for name in names:
        unique_name = name
        if name.casefold() in assigned:
            candidates = (f"{name}{separator}{suffix}" for suffix in count(2))
            unique_name = next(
                candidate
                for candidate in candidates
                if candidate.casefold() not in in_use
            )
        assigned.add(unique_name.casefold())
        in_use.add(unique_name.casefold())
        result.append(unique_name)
    return result


def clean_names(names: Sequence[str]) -> list[str]:
    """Sanitize and deduplicate names. A name with no alphanumeric characters becomes `col`."""
    return deduplicate_names([clean_name(name) or "col" for name in names], "_")
