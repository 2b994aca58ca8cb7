"""Unicode-aware text tidying."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"


def strip(text: Column) -> Column:
    """Remove leading and trailing white space of any kind; `trim` removes spaces only."""
    first = F.substring(text, 1, 1)
    last = F.substring(text, -1, 1)
    plainly_bare = (F.least(first, last) >= "!") & (F.greatest(first, last) <= "~")
    # The look-behind tries each inner run of white space once instead of once per character.
    stripped = F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
    return F.when(plainly_bare, text).otherwise(stripped)


def title_case(text: Column) -> Column:
    """Capitalise every run of letters: `O'ELM-WEST 3RD` becomes `O'Elm-West 3Rd`."""
    # `initcap` starts words only at spaces, so "| " goes in after every other non-letter and comes
    # out again. A bar of the text's own gets one too, which keeps the two apart.
    spaced = F.regexp_replace(text, r"[^\p{L} ]++", "$0| ")
    return F.replace(F.initcap(spaced), F.lit("| "))


def tidy_name(name: Column) -> Column:
    """A facility name as it is published: stripped and in title case."""
    return title_case(strip(name))
