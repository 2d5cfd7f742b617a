"""SQL expression builders shared by the DuckDB queries."""


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it round-trips to the same string."""
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return (
        f"CASE WHEN year({parsed}) > 0 AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} "
        f"THEN {parsed} END"
    )


def _trim_sql(expr: str) -> str:
    whitespace = r"[\p{Z}\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def normalize_code_sql(expr: str) -> str:
    """Build SQL that trims whitespace and converts to upper case."""
    return f"upper({_trim_sql(expr)})"


def normalize_name_sql(expr: str) -> str:
    """Build SQL that trims whitespace and converts to title case."""
    tokens = rf"regexp_extract_all({_trim_sql(expr)}, '\p{{L}}+|\P{{L}}+')"
    capitalized = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"CASE WHEN {expr} IS NOT NULL THEN coalesce(array_to_string({capitalized}, ''), '') END"


def zero_if_missing_sql(column: str) -> str:
    """Build SQL that replaces null and NaN with 0 in a numeric column."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} ELSE 0 END"


def rounded_ratio_sql(numerator: str, denominator: str, digits: int = 2) -> str:
    """Build SQL for a ratio of counts or amounts as a double, rounded exactly, ties away from zero."""
    dividend = f"(({numerator}) * 100)::HUGEINT"
    divisor = f"nullif((({denominator}) * 100)::HUGEINT, 0)"
    scaled_quotient = f"abs({dividend}) * {10 ** (digits + 1)} // {divisor}"
    return (
        f"(sign({dividend}) * (({scaled_quotient} + 5) // 10))::DOUBLE / {10**digits}"
    )
