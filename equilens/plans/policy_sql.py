"""Reference SQL for the reports on changes in the share of women and on feminist foreign policy."""

from equilens.plans.diplomacy_sql import CLEAN_POSTINGS
from equilens.plans.sql_text import pct

_S = f"""
WITH {CLEAN_POSTINGS},
s AS (SELECT report_year AS y, country_code_sender AS c, count(*) AS n, count_if(gender = 1) AS f,
             count_if(feminist_foreign_policy_sender = 1) > 0 AS policy
      FROM g WHERE report_year IS NOT NULL GROUP BY ALL)"""

FEMALE_SHARE_CHANGE_DRIVERS = _S + """,
t AS (SELECT y, sum(n) AS n, sum(f) AS f, lag(y) OVER (ORDER BY y) AS before FROM s GROUP BY y),
pairs AS (SELECT DISTINCT t.y, t.before, s.c FROM t JOIN s ON s.y IN (t.y, t.before) WHERE before IS NOT NULL),
v AS (SELECT p.y, p.c, coalesce(a.n / t.n, 0) AS w, coalesce(b.n / u.n, 0) AS w0,
             100 * coalesce(a.f / a.n, b.f / b.n) AS p1, 100 * coalesce(b.f / b.n, a.f / a.n) AS p0,
             (100 * t.f / t.n + 100 * u.f / u.n) / 2 AS mean
      FROM pairs p JOIN t ON t.y = p.y JOIN t u ON u.y = p.before
           LEFT JOIN s a ON a.y = p.y AND a.c IS NOT DISTINCT FROM p.c
           LEFT JOIN s b ON b.y = p.before AND b.c IS NOT DISTINCT FROM p.c),
e AS (SELECT y, c, (p1 - p0) * (w + w0) / 2 AS rate, (w - w0) * ((p1 + p0) / 2 - mean) AS mix FROM v)
SELECT y AS report_year, c AS country_code_sender, CASE WHEN abs(rate) < 1e-9 THEN 0 ELSE rate END AS rate_effect,
       CASE WHEN abs(mix) < 1e-9 THEN 0 ELSE mix END AS mix_effect
FROM e
"""

FFP_ADOPTION_EFFECT = _S + f""",
a AS (SELECT c, min(y) AS adopted FROM s WHERE policy AND c IS NOT NULL GROUP BY c),
never AS (SELECT * FROM s WHERE c IS NOT NULL AND c NOT IN (SELECT c FROM a)),
own AS (SELECT a.c, adopted, sum(n) FILTER (y < adopted) AS n0, sum(f) FILTER (y < adopted) AS f0,
               sum(n) FILTER (y >= adopted) AS n1, sum(f) FILTER (y >= adopted) AS f1
        FROM a JOIN s ON s.c = a.c GROUP BY ALL),
control AS (SELECT years.adopted, sum(n) FILTER (y < adopted) AS m0, sum(f) FILTER (y < adopted) AS g0,
                   sum(n) FILTER (y >= adopted) AS m1, sum(f) FILTER (y >= adopted) AS g1
            FROM (SELECT DISTINCT adopted FROM a) years, never GROUP BY ALL),
shares AS (SELECT own.c, own.adopted, {pct('f0', 'n0')} AS p0, {pct('f1', 'n1')} AS p1, {pct('g0', 'm0')} AS c0, {pct('g1', 'm1')} AS c1
           FROM own LEFT JOIN control ON own.adopted = control.adopted)
SELECT shares.c AS country_code_sender, country_name, adopted AS adoption_year, p0 AS percent_before, p1 AS percent_after,
       c0 AS control_before, c1 AS control_after, round((p1 - p0) - (c1 - c0), 2) AS effect
FROM shares LEFT JOIN countries ON countries.country_code = shares.c
"""
