"""Reference SQL for the delivery jobs: parsing, merging and streaming.

The parsing rules are restated with the same regular expressions as
``equilens.functions.parsing``.
"""

from equilens.functions.parsing import INTEGER_FORM, MISSING_TOKENS, SHARE_FORM, YEAR_FORMS
from equilens.plans.sql_text import strip
from equilens.schemas import POSTING_COLUMNS, POSTING_NAMES
from equilens.sources.delivery_lines import TEXT_LIMITS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _typed(name, dtype):
    t = f"t_{name}"
    if name == "report_year":
        year_text = f"regexp_replace({t}, '{YEAR_FORMS}', '\\1\\2')"
        return (f"CASE WHEN regexp_matches({year_text}, '^[0-9]{{4}}$') "
                f"AND CAST({year_text} AS INT) >= 1 "
                f"THEN make_date(CAST({year_text} AS INT), 1, 1) END")
    if name == "female_parliament_share":
        number = f"TRY_CAST(rtrim({t}, '%') AS DECIMAL(38,2))"
        return (f"CASE WHEN regexp_matches({t}, '{SHARE_FORM}') AND {number} < 1000 "
                f"THEN CAST({number} AS DECIMAL(5,2)) END")
    if name in TEXT_LIMITS:
        return f"CASE WHEN length({t}) <= {TEXT_LIMITS[name]} THEN {t} END"
    sql_type = {"smallint": "SMALLINT", "int": "INTEGER"}[dtype.simpleString()]
    return (f"CASE WHEN regexp_matches({t}, '{INTEGER_FORM}') "
            f"THEN TRY_CAST(split_part({t}, '.', 1) AS {sql_type}) END")


_TRIMMED = ",\n         ".join(
    f"CASE WHEN {strip(n)} = '' OR upper({strip(n)}) IN ({_TOKENS}) THEN NULL "
    f"ELSE {strip(n)} END AS t_{n}" for n in POSTING_NAMES)
_TYPED = ",\n         ".join(f"{_typed(n, d)} AS {n}" for n, d in POSTING_COLUMNS)
_FAILED = ", ".join(f"CASE WHEN t_{n} IS NOT NULL AND {n} IS NULL THEN '{n}' END"
                    for n in POSTING_NAMES)
_FIELDS = ", ".join(POSTING_NAMES)

PARSED_LINES = f"""
trimmed AS (
  SELECT line_id, source_file,
         {_TRIMMED}
  FROM posting_lines),
typed AS (
  SELECT *, {_TYPED}
  FROM trimmed),
parsed AS (
  SELECT line_id, source_file, {_FIELDS},
         list_sort(list_filter([{_FAILED}], lambda x: x IS NOT NULL)) AS failed_columns
  FROM typed)
"""

INGEST_POSTING_LINES = f"""
WITH {PARSED_LINES}
SELECT line_id, {_FIELDS}, failed_columns FROM parsed
"""

MERGE_POSTING_LINES = f"""
WITH {PARSED_LINES},
everything AS (
  SELECT {_FIELDS} FROM postings
  UNION ALL
  SELECT {_FIELDS} FROM parsed WHERE len(failed_columns) = 0)
SELECT {", ".join("CAST(coalesce(gender, 99) AS SMALLINT) AS gender" if n == "gender" else n
                  for n in POSTING_NAMES)}
FROM (SELECT DISTINCT * FROM everything) AS d
"""

STREAM_POSTING_LINES = f"""
WITH {PARSED_LINES}
SELECT min(line_id) AS first_line_id, {_FIELDS}
FROM parsed WHERE len(failed_columns) = 0
GROUP BY {_FIELDS}
"""
