"""SQL text for stating query results in DuckDB's dialect.

The library's reference SQL (the ``*_SQL`` constants beside each operator)
restates what a query returns over the raw tables, registered as views
under their own names. These helpers spell the shared expressions once:
white-space stripping, title case and exact rounded ratios.
"""

# Outer white space: ASCII controls \t \n \v \f \r, NEL and Unicode separators.
_SPACE_CLASS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SPACE_CLASS}+|{_SPACE_CLASS}+$', '', 'g')"


def title(expr: str) -> str:
    """First letter of every run of letters upper, the rest lower; null stays null."""
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL ELSE array_to_string(list_transform("
        f"regexp_extract_all({expr}, '(\\p{{L}}+|[^\\p{{L}}]+)'), "
        f"lambda r: upper(substring(r, 1, 1)) || lower(substring(r, 2))), '') END"
    )


def ratio(num: str, den: str, places: int = 2, scale: int = 1, zero: str = "NULL") -> str:
    """``num / den x scale`` rounded half away from zero, as DOUBLE; ``zero`` when den is 0 or null."""
    q = f"CAST({num} AS DOUBLE) * {scale} / CAST({den} AS DOUBLE)"
    return (
        f"CASE WHEN coalesce({den}, 0) = 0 THEN {zero} "
        f"ELSE CAST(round(CAST({q} AS DECIMAL(38,10)), {places}) AS DOUBLE) END"
    )


def pct(num: str, den: str, places: int = 2, zero: str = "NULL") -> str:
    return ratio(num, den, places=places, scale=100, zero=zero)


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(18,2))"
