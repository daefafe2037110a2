"""Small SQL text builders shared by the reference queries (DuckDB dialect)."""


def title_case_sql(expr: str) -> str:
    """DuckDB form of the title-casing rule: split at single spaces, first
    character upper, rest lower; NULL stays NULL."""
    return (f"array_to_string(list_transform(string_split({expr}, ' '), "
            f"lambda w: upper(w[1]) || lower(w[2:])), ' ')")


def nulls_last(cols) -> str:
    return ", ".join(f"{c} NULLS LAST" for c in cols)
