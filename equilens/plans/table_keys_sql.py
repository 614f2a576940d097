"""Reference SQL for the audit of keys and references."""

from equilens.plans.table_keys import KEYS, REFERENCES


def _rule(rule: str, table: str, column: str, bad: str) -> str:
    return f"""SELECT '{rule}' AS rule, '{table}' AS table_name, '{column}' AS column_name,
       CAST(count_if({column} IS NULL) AS BIGINT) AS null_rows,
       CAST(count(DISTINCT {column}) FILTER ({column} IN ({bad})) AS BIGINT) AS bad_values,
       CAST(count_if({column} IN ({bad})) AS BIGINT) AS bad_rows FROM {table}"""


AUDIT_TABLE_KEYS = "\nUNION ALL\n".join(
    [_rule("key", t, c, f"SELECT {c} FROM {t} GROUP BY 1 HAVING count(*) > 1") for t, c in KEYS]
    + [_rule("reference", t, c, f"SELECT {c} FROM {t} EXCEPT SELECT {pc} FROM {p}") for t, c, p, pc in REFERENCES])
