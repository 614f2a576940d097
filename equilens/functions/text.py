"""Text normalisation used before grouping, matching and joining."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters trimmed from text: space, tab, line feed,
# vertical tab, form feed, carriage return (what \s matches in a regex).
WHITE_SPACE = " \t\n\x0b\f\r"
_INNER_SPACE = r"\s+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def squish(c) -> Column:
    """Strip, then collapse every inner run of white space to one space."""
    return F.regexp_replace(strip(c), _INNER_SPACE, " ")


def blank_to_null(c) -> Column:
    """NULL for an empty string, the value otherwise."""
    c = _col(c)
    return F.when(c != "", c)


def clean_label(c) -> Column:
    """Trimmed, single-spaced, upper case (Unicode rules); blank becomes NULL."""
    return blank_to_null(F.upper(squish(c)))


def group_key(c) -> Column:
    """Trimmed, single-spaced, lower case: the key used to group free text."""
    return F.lower(squish(c))


def match_key(c) -> Column:
    """Trimmed, lower case: the key for case-insensitive exact lookups."""
    return F.lower(strip(c))


def normalise_vehicle(c) -> Column:
    """Trimmed, lower case, and a space between two letters written as '-'.

    'E-Bike', ' e bike' and 'e-bike' all give 'e-bike'.
    """
    return F.regexp_replace(F.lower(strip(c)), r"(?<=\p{L}) (?=\p{L})", "-")
