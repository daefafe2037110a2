"""Column builders. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none of them calls back into Python."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A coordinate text is a plain decimal number: optional minus, digits,
# optionally a dot and more digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def title_case(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Title-case columns in place.

    Words are split at single spaces only; each word's first character is
    upper-cased and the rest lower-cased (``McDONALD`` -> ``Mcdonald``,
    ``American-Italian`` -> ``American-italian``). NULL stays NULL and nothing
    is trimmed. The nationality lookup is spelled to match this rule.
    """
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.initcap(F.col(c)) for c in present})


def join_fields(struct_col: str, fields: Iterable[str], sep: str = " ") -> Column:
    """Join struct members with a separator; NULL if the struct or any member is NULL."""
    parts: list[Column] = []
    for i, name in enumerate(fields):
        if i:
            parts.append(F.lit(sep))
        parts.append(F.col(struct_col).getField(name))
    return F.concat(*parts)


def is_win(position: str = "final_position") -> Column:
    """True when the entry finished first; NULL when the position is NULL."""
    return F.col(position) == 1


def is_podium(position: str = "final_position") -> Column:
    """True for positions 1 to 3 inclusive; NULL when the position is NULL."""
    return F.col(position).between(1, 3)


def has_points(points: str = "points") -> Column:
    """True when the entry scored; NULL when points are NULL."""
    return F.col(points) > 0


def missing_key_names(columns: dict[str, str]) -> Column:
    """Comma-joined names of the NULL key parts, in the given order.

    ``columns`` maps a column of the frame to the name to report for it.
    """
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(label))
                              for c, label in columns.items()])


def plain_decimal(text: Column) -> Column:
    """True when a text is a plain decimal number (NULL for NULL text)."""
    return text.rlike(PLAIN_DECIMAL)


def trimmed_lower(text: Column) -> Column:
    """Lower-case a text and strip surrounding white space of any kind."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def decimal_number(text: Column) -> Column:
    """The number that a plain decimal text states; NULL for any other text, such as ``1e3`` or ``NaN``."""
    return F.when(plain_decimal(text), text.try_cast("double"))
