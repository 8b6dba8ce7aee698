"""String parsing and formatting for comma-separated lists, integers and percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_PERCENT_FORMAT = ".00%"


def list_entries(text: Column) -> Column:
    """Split a comma-separated list without trimming its entries.

    Trailing empty entries are dropped, so ``1,,2,`` yields three entries and ``,`` yields none.
    An empty string yields one empty entry.
    """
    stripped = F.rtrim(text, F.lit(","))
    only_commas = (stripped == "") & (text != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",")
    )


def strict_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as BIGINT. Return null on invalid input or overflow.

    A plain cast is not enough because it accepts surrounding whitespace. The regex is slow, so
    it is only evaluated for the rare values that do not round-trip through the cast.
    """
    parsed = text.try_cast("bigint")
    return F.when(
        (parsed.cast("string") == text) | text.rlike(_INTEGER_PATTERN), parsed
    )


def percent_text(rate: Column) -> Column:
    """Format a rate as a percentage, e.g. ``.50%``: two decimals, half-even, no leading zero."""
    return F.call_function("format_number", rate, F.lit(_PERCENT_FORMAT))


def format_path(*steps: Column) -> Column:
    """Concatenate id columns, or a string array of ids, into a path such as ``1->2``."""
    return F.concat_ws("->", *steps)
