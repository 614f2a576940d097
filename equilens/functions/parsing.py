"""Typed parsing of raw text fields, with a failure flag per field.

Each rule returns ``(value, failed)``: the typed value (NULL when the text
is missing or fails) and a boolean that is true only when non-missing text
matched no accepted form.  Accepted forms are defined by regular
expressions so that any engine can apply the same rules.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from equilens.functions.text import strip

# Texts that mean "no value" (compared ignoring case), besides the empty text.
MISSING_TOKENS = ("NA", "N/A", "N.A.", "NULL")

YEAR_FORMS = r"^(?:([0-9]{4})(?:-01-01|\.0)?|01/01/([0-9]{4}))$"
INTEGER_FORM = r"^[+-]?[0-9]+(\.0*)?$"
SHARE_FORM = r"^[0-9]+(\.[0-9]{0,2})?%?$"


def cleaned(c) -> Column:
    """The field trimmed of white space, NULL when empty or a missing-value token."""
    t = strip(F.col(c) if isinstance(c, str) else c)
    return F.when(~((t == "") | F.upper(t).isin(list(MISSING_TOKENS))), t)


def _result(t, value):
    return value, t.isNotNull() & value.isNull()


def parse_year(t: Column):
    """A four-digit year alone or as Y-01-01, 01/01/Y or Y.0, as the date Y-01-01.

    Replacing an accepted form by its year leaves exactly four digits; any
    other text stays as it was and is rejected by the digit test.
    """
    year_text = F.regexp_replace(t, YEAR_FORMS, "$1$2")
    year = F.when(year_text.rlike(r"^[0-9]{4}$"), year_text.cast("int"))
    value = F.when(year >= 1, F.make_date(year, F.lit(1), F.lit(1)))
    return _result(t, value)


def parse_integer(t: Column, dtype: str):
    """Optional sign, digits, optionally '.' and zeros; must fit ``dtype``."""
    value = F.when(t.rlike(INTEGER_FORM), F.substring_index(t, ".", 1).try_cast(dtype))
    return _result(t, value)


def parse_share(t: Column):
    """Digits, optionally '.' and up to two decimals and a trailing '%'; below 1000."""
    number = F.rtrim(t, F.lit("%")).try_cast("decimal(38,2)")
    value = F.when(t.rlike(SHARE_FORM) & (number < 1000), number.cast("decimal(5,2)"))
    return _result(t, value)


def parse_text(t: Column, max_length: int):
    """Text kept as trimmed, at most ``max_length`` characters."""
    return _result(t, F.when(F.length(t) <= max_length, t))
