"""Job board platforms. To support another one, declare a `Platform` and pass it to the jobs."""

from pkgutil import resolve_name

from jobloom.platforms.builtin import (
    ASHBY,
    GREENHOUSE,
    LEVER,
    RIPPLING,
    STANDARD_PLATFORMS,
    WORKABLE,
)
from jobloom.platforms.hirequill import HIREQUILL
from jobloom.platforms.rules import ROLES, Criteria
from jobloom.platforms.spec import Platform

__all__ = [
    "ASHBY",
    "GREENHOUSE",
    "HIREQUILL",
    "LEVER",
    "RIPPLING",
    "ROLES",
    "STANDARD_PLATFORMS",
    "WORKABLE",
    "Criteria",
    "Platform",
    "find_platform",
]


def find_platform(name: str) -> Platform:
    """Look up a bundled platform by case-insensitive name, or a custom one by 'module:ATTRIBUTE'."""
    registry = {
        platform.name.lower(): platform for platform in (*STANDARD_PLATFORMS, HIREQUILL)
    }
    resolved = resolve_name(name) if ":" in name else registry.get(name.lower())
    if not isinstance(resolved, Platform):
        raise ValueError(f"{name} is no platform; known are {', '.join(registry)}")
    return resolved
