"""Format numeric columns as strings for cards and prompts. Null inputs return null."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"


def _format_number(name: str, pattern: str) -> Column:
    return F.call_function("format_number", F.col(name), F.lit(pattern))


def format_fixed(name: str, scale: int) -> Column:
    """Format to `scale` decimal places, rounding the stored binary value, e.g. `101.30`."""
    return _format_number(name, "0." + "0" * scale)


def format_trimmed(name: str) -> Column:
    """Format without an exponent or trailing zeros, keeping at least one decimal, e.g. `100.0`."""
    return _format_number(name, "0.0########")


def format_thousands(name: str) -> Column:
    """Format as an integer with thousands separators, e.g. `12,340`."""
    return F.format_number(name, 0)


def dollars(name: str) -> Column:
    """Format as whole dollars, e.g. `$12,340`."""
    return F.concat(F.lit("$"), format_thousands(name))


def score(name: str) -> Column:
    """Format as a score out of 100, e.g. `50.0/100`."""
    return F.concat(format_fixed(name, 1), F.lit("/100"))


def percentage(name: str) -> Column:
    """Format as a percentage with one decimal place, e.g. `101.3%`."""
    return F.concat(format_fixed(name, 1), F.lit("%"))


def rank(name: str) -> Column:
    """Format as a rank, e.g. `#1204`."""
    return F.concat(F.lit("#"), F.col(name).cast("string"))


def render_template(template: str, **fields: Column) -> Column:
    """Fill each `{name}` from `fields` or else the column of that name. Nulls render as N/A."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            value = fields[name] if name in fields else F.col(name).cast("string")
            parts.append(F.coalesce(value, F.lit(NOT_AVAILABLE)))
    return F.concat(*parts)
