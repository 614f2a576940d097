"""Reference SQL for the career reports, one constant per report."""

from equilens.plans.sql_text import pct, ratio2

UNIQUE_DIPLOMATS_BY_INTERVAL = """
WITH e AS (SELECT diplomat_id, CAST(floor(year(report_year) / 10) * 10 AS INT) AS interval_start FROM diplomat_postings),
f AS (SELECT diplomat_id, min(coalesce(interval_start, 9999)) AS first FROM e WHERE diplomat_id IS NOT NULL GROUP BY diplomat_id)
SELECT e.interval_start, count(*) AS entries, count(DISTINCT e.diplomat_id) AS diplomats,
       count(DISTINCT f.diplomat_id) AS new_diplomats
FROM e LEFT JOIN f ON e.diplomat_id = f.diplomat_id AND coalesce(e.interval_start, 9999) = f.first
GROUP BY e.interval_start
"""

DIPLOMAT_PROMOTIONS_BY_GENDER = f"""
WITH e AS (SELECT diplomat_id, year(report_year) AS y, gender,
                  CASE WHEN title IN (1, 96) THEN 1 WHEN title = 2 THEN 2 WHEN title IN (3, 97) THEN 3 END AS tier
           FROM diplomat_postings WHERE diplomat_id IS NOT NULL AND report_year IS NOT NULL),
started AS (SELECT diplomat_id, min(y) AS y FROM e WHERE tier IS NOT NULL GROUP BY diplomat_id),
start_tier AS (SELECT s.diplomat_id, s.y, max(e.tier) AS tier FROM started s JOIN e ON e.diplomat_id = s.diplomat_id AND e.y = s.y GROUP BY ALL),
promoted AS (SELECT s.diplomat_id, min(e.y) - any_value(s.y) AS years FROM start_tier s JOIN e ON e.diplomat_id = s.diplomat_id
             WHERE e.tier = 3 AND e.y > s.y GROUP BY s.diplomat_id),
labelled AS (SELECT diplomat_id, CASE WHEN count_if(gender = 1) > 0 AND count_if(gender = 0) = 0 THEN 'Female'
                                      WHEN count_if(gender = 0) > 0 AND count_if(gender = 1) = 0 THEN 'Male' ELSE 'Unknown' END AS genderlabel
             FROM e GROUP BY diplomat_id),
c AS (SELECT tier, genderlabel, count(*) AS n, count(years) AS k, sum(years) AS years
      FROM start_tier JOIN labelled USING (diplomat_id) LEFT JOIN promoted USING (diplomat_id) WHERE tier < 3 GROUP BY ALL)
SELECT CASE tier WHEN 1 THEN 'charge' ELSE 'minister' END AS start_tier, genderlabel, n AS diplomats, k AS promoted,
       {pct('k', 'n')} AS percent_promoted, {ratio2('years * 100', 'k')} AS mean_years
FROM c
"""
