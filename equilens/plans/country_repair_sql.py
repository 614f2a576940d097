"""Reference SQL for the repair of country fields."""

from equilens.plans.country_repair import FIELDS, KEYS, SIDES
from equilens.plans.diplomacy_sql import CLEAN_POSTINGS
from equilens.plans.sql_text import strip
from equilens.schemas import POSTING_NAMES


def _key(column: str) -> str:
    return f"lower({strip(f'CAST({column} AS VARCHAR)')})"


def _side(i: int) -> str:
    """SQL counting the countries that any key of a side names, one row per distinct side."""
    mine = ", ".join(FIELDS[k][i] for k in KEYS)
    match = " OR ".join(f"{_key('s.' + FIELDS[k][i])} = {_key('c.' + k)}" for k in KEYS)
    return f"""{SIDES[i]} AS (SELECT s.*, count(DISTINCT c.country_code) AS k, {", ".join(f"min(c.{k}) AS {k}" for k in FIELDS)}
      FROM (SELECT DISTINCT {mine} FROM clean) s LEFT JOIN countries c ON {match} GROUP BY {", ".join(f"s.{FIELDS[k][i]}" for k in KEYS)})"""


_RESTORED = {pair[i]: f"CASE WHEN {side}.k = 1 THEN {side}.{k} ELSE clean.{pair[i]} END AS {pair[i]}"
             for i, side in enumerate(SIDES) for k, pair in FIELDS.items()}
_STATUS = ", ".join(f"CASE {s}.k WHEN 0 THEN 'unknown' WHEN 1 THEN 'known' ELSE 'conflict' END AS {s}_status" for s in SIDES)
_JOINS = " ".join(f"JOIN {side} ON " + " AND ".join(f"clean.{FIELDS[k][i]} IS NOT DISTINCT FROM {side}.{FIELDS[k][i]}" for k in KEYS)
                  for i, side in enumerate(SIDES))

REPAIR_POSTING_COUNTRIES = f"""
WITH {CLEAN_POSTINGS}, {_side(0)}, {_side(1)}
SELECT {", ".join(_RESTORED.get(n, f"clean.{n}") for n in POSTING_NAMES)}, {_STATUS}
FROM clean {_JOINS}
"""
