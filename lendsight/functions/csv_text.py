"""Field splitting and strict numeric parsing for raw CSV lines.

Spark's CSV reader requires a fixed column count, cannot distinguish empty fields from missing ones
and has its own handling of malformed quotes. All three matter for the input files, so lines are
split with regular expressions that run in generated code and in time linear in the line length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma, an optional quoted part (group 1) and unquoted text up to the next comma (group 2).
_FIELD_PATTERN = r',(?:"([^"]*+(?:""[^"]*+)*+)"?)?([^,]*+)'
# An escaped quote (group 1), or unquoted text plus the newline that ends its field (group 2).
_ESCAPE_OR_UNQUOTED_PATTERN = r'"(")|\n([^\n]*+\n?)'

_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted, untrimmed fields. An empty line yields an empty array."""
    return (
        F.when(line.contains('"'), _split_quoted(line))
        .when(line != "", F.split(line, ","))
        .otherwise(F.array().cast("array<string>"))
    )


def _split_quoted(line: Column) -> Column:
    # A line never contains a newline, so it is a safe delimiter for the quoted and unquoted parts.
    delimited = F.regexp_replace(F.concat(F.lit(","), line), _FIELD_PATTERN, "\n$1\n$2")
    unescaped = F.regexp_replace(
        F.substr(delimited, F.lit(2)), _ESCAPE_OR_UNQUOTED_PATTERN, "$1$2"
    )
    return F.split(unescaped, "\n")


def plain_double(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null for ``1d``, ``nan``, ``1,000``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def plain_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a long; null for anything else, even ``36.0``."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))
