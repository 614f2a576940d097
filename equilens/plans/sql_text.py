"""Pieces of SQL text shared by the reference queries of the studies.

The reference queries restate each report in plain SQL over the input
tables, registered as views under their table names; tests run them in
DuckDB and compare the rows with the Spark results.  Ratios are computed in
integer hundredths there too, so both engines round every half alike.
"""


def pct(n: str, d: str) -> str:
    """SQL for round(100 * n / d, 2), halves away from zero, NULL when d is 0."""
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST(sign({n}) * ((abs({n}) * 20000 + ({d})) "
            f"// (2 * ({d}))) AS DOUBLE) / 100 END)")


def ratio2(n: str, d: str) -> str:
    """SQL for round(n / d, 2) where n is already in hundredths (an integer)."""
    return (f"(CASE WHEN ({d}) <> 0 THEN CAST(sign({n}) * ((abs({n}) * 2 + ({d})) "
            f"// (2 * ({d}))) AS DOUBLE) / 100 END)")


def pct_or_null(n: str, d: str) -> str:
    """As ``pct`` but NULL when nothing matches (n = 0)."""
    return f"(CASE WHEN ({n}) > 0 THEN {pct(n, d)} END)"


WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def strip(x: str) -> str:
    """SQL removing leading and trailing white space."""
    return f"trim({x}, {WHITE_SPACE})"


def squish(x: str) -> str:
    """SQL: stripped, inner white space runs collapsed to one space."""
    return f"regexp_replace({strip(x)}, '\\s+', ' ', 'g')"


def vehicle(x: str) -> str:
    """SQL for the normalised vehicle name."""
    return f"regexp_replace(lower({strip(x)}), '(\\pL) (\\pL)', '\\1-\\2', 'g')"


def char_levenshtein(a: str, b: str) -> str:
    """SQL edit distance counted in characters (DuckDB's levenshtein counts bytes).

    One dynamic-programming row per character of ``a``, each built left to
    right over the characters of ``b``.
    """
    return (f"list_reduce(string_split({a}, ''), lambda prev, ca: "
            f"list_reduce(range(1, length({b}) + 1), lambda cur, j: "
            f"list_append(cur, least(prev[j + 1] + 1, cur[-1] + 1, "
            f"prev[j] + CASE WHEN ca = {b}[j] THEN 0 ELSE 1 END)), [prev[1] + 1]), "
            f"range(0, length({b}) + 1))[-1]")
