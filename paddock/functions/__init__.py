"""Column expressions shared by the jobs: casing, name flattening and flags."""

from paddock.functions.columns import (
    has_points,
    is_podium,
    is_win,
    join_fields,
    missing_key_names,
    plain_decimal,
    title_case,
    trimmed_lower,
)

__all__ = [
    "has_points",
    "is_podium",
    "is_win",
    "join_fields",
    "missing_key_names",
    "plain_decimal",
    "title_case",
    "trimmed_lower",
]
