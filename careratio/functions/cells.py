"""Parse and validate a release's raw strings: missing values, numbers, IDs and dates.

Each function takes the name of a string column. Spark's casts are more permissive than these rules
(`1.02d`, `NaN`, `0x1p3`, `2021-07`) and slow on invalid input, so every cast is guarded.
Regexes define the rules but cost several times as much as the cast, so byte comparisons provide a
fast path for common values.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and data tools use to represent a missing value.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"[ \t]*{_MANTISSA}(?:[eE][+-]?\d+)?[ \t]*"
_MODERATE_NUMBER = rf"[ \t]*{_MANTISSA}(?:[eE][+-]?0*\d\d?)?[ \t]*"
_INTEGER = r"[ \t]*[+-]?\d+[ \t]*"
_ZERO = r"[ \t]*[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d+)?[ \t]*"
_US_DATE = r"\d\d?/\d\d?/(?!0000)\d{4}"
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def _full_match_sql(col_name: str, pattern: str) -> str:
    return rf"`{col_name}` RLIKE r'\A{pattern}\z'"


def _may_be_number_sql(col_name: str) -> str:
    """Build a SQL prefilter for numeric strings.

    Whitespace, signs, the decimal point and digits sort before the colon; letters sort after it.
    """
    return f"`{col_name}` < ':'"


def _to_double_sql(col_name: str) -> str:
    """Build SQL that casts a numeric string to a double. Overflow yields infinity."""
    # For strings that start and end with a digit, hex is the only invalid format the cast accepts.
    fast_path = (
        f"`{col_name}` >= '0' AND contains('0123456789', substr(`{col_name}`, -1)) "
        f"AND NOT startswith(`{col_name}`, '0x') AND NOT startswith(`{col_name}`, '0X')"
    )
    guard = f"{_may_be_number_sql(col_name)} AND ({fast_path} OR {_full_match_sql(col_name, _NUMBER)})"
    return f"if({guard}, try_cast(`{col_name}` AS DOUBLE), NULL)"


def is_missing(col_name: str) -> Column:
    """Check for null, empty or a missing-value marker. Case- and whitespace-sensitive."""
    return F.expr(f"`{col_name}` IS NULL OR `{col_name}` IN ({_MARKER_LIST})")


def text(col_name: str) -> Column:
    """Return the raw string, or null if the value is missing."""
    return F.expr(
        f"CASE WHEN `{col_name}` NOT IN ({_MARKER_LIST}) THEN `{col_name}` END"
    )


def is_in(col_name: str, codes: Iterable[str]) -> Column:
    """Check for an exact match in `codes`. Missing values return false, never null."""
    return ~is_missing(col_name) & F.col(col_name).isin(list(codes))


def may_be_number(col_name: str) -> Column:
    """Return a cheap prefilter that accepts all numbers, rejects words and supports pushdown."""
    return F.expr(_may_be_number_sql(col_name))


def is_number(col_name: str) -> Column:
    """Check for a finite double: digits with optional sign, decimal point, exponent and padding."""
    return F.expr(f"(abs({_to_double_sql(col_name)}) < double('inf')) <=> true")


def is_integer(col_name: str) -> Column:
    """Check for a number with no decimal point or exponent."""
    return is_number(col_name) & F.expr(_full_match_sql(col_name, _INTEGER))


def number(col_name: str) -> Column:
    """Parse the value as a double, or return null if it is not a finite number."""
    # Infinity times zero is NaN. Unlike a CASE, this form lets Spark parse the value only once, in
    # a separate generated method, which keeps wide projections small enough for the JIT compiler.
    return F.expr(
        f"nanvl({_to_double_sql(col_name)} * 0 + {_to_double_sql(col_name)}, NULL) + 0"
    )


def parse_identifier(col_name: str) -> Column:
    """Parse an in-range integral value as a bigint, so `010001` and `10001.0` give the same ID.

    Values with a decimal point or exponent are cast via decimal, since a double would make adjacent
    large IDs collide. The double cast only detects fractions too small for the decimal's scale.
    """
    decimal_sql = f"try_cast(`{col_name}` AS DECIMAL(38, 18))"
    is_integral = (
        f"{decimal_sql} % 1 = 0 AND {decimal_sql} = try_cast(`{col_name}` AS DOUBLE)"
    )
    return F.expr(f"""
        CASE
          WHEN {_full_match_sql(col_name, _INTEGER)} THEN try_cast(`{col_name}` AS BIGINT)
          WHEN {_full_match_sql(col_name, _ZERO)} THEN 0L
          WHEN {_full_match_sql(col_name, _MODERATE_NUMBER)} AND {is_integral} THEN try_cast({decimal_sql} AS BIGINT)
        END
        """)


def date(col_name: str) -> Column:
    """Parse a month/day/year or YYYY-MM-DD date, or return null if it is invalid."""
    month_and_day = f"replace(substring_index(`{col_name}`, '/', 2), '/', '-')"
    return F.expr(f"""
        try_cast(
          CASE
            WHEN {_full_match_sql(col_name, _US_DATE)} THEN concat(substr(`{col_name}`, -4), '-', {month_and_day})
            WHEN {_full_match_sql(col_name, _ISO_DATE)} THEN `{col_name}`
          END AS DATE)
        """)
