"""Reference SQL for the welfare-desk reports, one constant per report."""

from equilens.plans.sql_text import pct, ratio2, squish, strip

_DEPT = f"lower({squish('department')})"
_SERVICE = f"lower({strip('service')})"

CLEAN_CITIZEN_TEXT = f"""
SELECT citizen_id, nullif(upper({squish('full_name')}), '') AS full_name,
       nullif(upper({squish('town')}), '') AS town
FROM citizens
"""

CITIZEN_TOWN_LOOKUP = f"""
WITH k AS (SELECT lower({strip('town_name')}) AS k, min(town_id) AS town_id FROM towns GROUP BY 1),
t AS (SELECT k.k, k.town_id, towns.region_name FROM k JOIN towns USING (town_id))
SELECT c.citizen_id, t.town_id, t.region_name
FROM citizens c LEFT JOIN t ON lower({strip('c.town')}) = t.k
"""

REVENUE_BY_DEPARTMENT_SERVICE = f"""
SELECT {_DEPT} AS department, lower({squish('service')}) AS service,
       CAST(coalesce(sum(CASE WHEN status = 'approved' THEN amount END), 0) AS DECIMAL(22,2))
         AS revenue
FROM bonus_claims GROUP BY 1, 2
"""

APPROVED_CLAIMS_BY_SERVICE = f"""
SELECT {_SERVICE} AS service, CAST(count_if(status = 'approved') AS BIGINT) AS approved_claims,
       CAST(count(*) AS BIGINT) AS claims
FROM bonus_claims GROUP BY 1
"""

CLAIMS_MEETING_ALL_BY_DEPARTMENT = f"""
SELECT {_DEPT} AS department,
       CAST(count_if(status = 'approved' AND {_SERVICE} = 'energy' AND saving >= 200) AS BIGINT)
         AS matching_claims
FROM bonus_claims GROUP BY 1
"""

MEAN_SAVING_BY_SERVICE = f"""
WITH c AS (SELECT {_SERVICE} AS service,
                  CAST(sum(CASE WHEN status = 'approved' THEN saving END) * 100 AS BIGINT) AS s,
                  count(CASE WHEN status = 'approved' THEN saving END) AS k
           FROM bonus_claims GROUP BY 1)
SELECT service, {ratio2('s', 'k')} AS mean_saving FROM c
"""

CITIZEN_PROFILES = f"""
WITH c AS (SELECT citizen_id, count(*) AS k, sum(amount) AS total, count(amount) AS ka,
                  min(claim_date) AS first_claim, max(claim_date) AS last_claim
           FROM bonus_claims GROUP BY citizen_id),
j AS (SELECT z.citizen_id, c.k, c.total, c.ka, c.first_claim, c.last_claim
      FROM citizens z LEFT JOIN c USING (citizen_id))
SELECT citizen_id, CAST(coalesce(k, 0) AS BIGINT) AS claims,
       CAST(coalesce(total, 0) AS DECIMAL(22,2)) AS total_amount,
       {ratio2('CAST(total * 100 AS BIGINT)', 'ka')} AS mean_amount, first_claim, last_claim
FROM j
"""

SAVINGS_REINVESTMENT_BY_SERVICE = f"""
WITH c AS (SELECT {_SERVICE} AS service, sum(saving) AS s, coalesce(sum(reinvested), 0) AS r,
                  count(reinvested) AS k
           FROM bonus_claims WHERE status = 'approved' GROUP BY 1)
SELECT service, CAST(s AS DECIMAL(22,2)) AS total_saving, CAST(r AS DECIMAL(22,2)) AS total_reinvested,
       {pct('CAST(r * 100 AS BIGINT)', 'CAST(s * 100 AS BIGINT)')} AS percent_reinvested,
       CAST(k AS BIGINT) AS claims_reinvesting
FROM c
"""

REINVESTMENT_BY_ASSOCIATION = """
SELECT association, CAST(sum(reinvested) AS DECIMAL(22,2)) AS reinvested,
       CAST(count(DISTINCT citizen_id) AS BIGINT) AS citizens, CAST(count(*) AS BIGINT) AS claims
FROM bonus_claims WHERE status = 'approved' AND association IS NOT NULL GROUP BY association
"""

PREPARE_BONUS_CLAIMS = f"""
WITH k AS (SELECT lower({strip('town_name')}) AS k, min(town_id) AS town_id FROM towns GROUP BY 1),
t AS (SELECT k.k, k.town_id, towns.region_name FROM k JOIN towns USING (town_id)),
p AS (SELECT c.citizen_id, t.town_id, t.region_name
      FROM citizens c LEFT JOIN t ON lower({strip('c.town')}) = t.k)
SELECT b.claim_id, b.citizen_id, b.claim_date, {_DEPT} AS department, {_SERVICE} AS service,
       b.status, b.amount, b.saving, b.reinvested, b.association, p.town_id, p.region_name
FROM bonus_claims b JOIN p ON b.citizen_id = p.citizen_id
"""

LOCAL_REINVESTMENT_BY_REGION = f"""
WITH names AS (SELECT DISTINCT lower({strip('town_name')}) AS k, length({strip('town_name')}) AS size, region_name FROM towns),
k AS (SELECT lower({strip('town_name')}) AS k, min(town_id) AS town_id FROM towns GROUP BY 1),
home AS (SELECT citizen_id, region_name FROM citizens LEFT JOIN k ON lower({strip('town')}) = k.k LEFT JOIN towns USING (town_id)),
hit AS (SELECT association, region_name, size, max(size) OVER (PARTITION BY association) AS longest
        FROM (SELECT DISTINCT association FROM bonus_claims), names
        WHERE k <> '' AND contains(lower(association), k) AND regexp_matches(lower(association), '(^|[^\\pL\\p{{Nd}}])' || regexp_escape(k) || '($|[^\\pL\\p{{Nd}}])')),
c AS (SELECT h.region_name, b.reinvested, EXISTS (SELECT 1 FROM hit WHERE hit.association = b.association
                                                  AND hit.region_name = h.region_name AND size = longest) AS is_local
      FROM bonus_claims b JOIN home h USING (citizen_id) WHERE b.status = 'approved' AND b.reinvested IS NOT NULL),
t AS (SELECT region_name, sum(reinvested) AS r, coalesce(sum(reinvested) FILTER (is_local), 0) AS l FROM c GROUP BY region_name)
SELECT region_name, CAST(r AS DECIMAL(22,2)) AS reinvested, CAST(l AS DECIMAL(22,2)) AS reinvested_local,
       {pct('CAST(l * 100 AS BIGINT)', 'CAST(r * 100 AS BIGINT)')} AS percent_local
FROM t
"""

SEASONAL_CLAIMS = f"""
WITH c AS (SELECT CAST(month(claim_date) AS INT) AS month, count(*) AS k,
                  coalesce(sum(amount), 0) AS total FROM bonus_claims GROUP BY 1)
SELECT month, CAST(k AS BIGINT) AS claims, CAST(total AS DECIMAL(22,2)) AS total_amount,
       {pct('k', 'sum(k) OVER ()')} AS share_of_claims
FROM c
"""


def _desk(name):
    return (f"CAST(sum(CASE WHEN {_DEPT} = '{name}' THEN amount END) AS DECIMAL(22,2)) "
            f"AS {name.replace(' ', '_')}")


MONTHLY_DEPARTMENT_PIVOT = f"""
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month,
       {_desk('front office')}, {_desk('online desk')}, {_desk('partner desk')},
       {_desk('outreach')}, {_desk('back office')}, {_desk('call centre')}
FROM bonus_claims GROUP BY 1
"""

MONTHLY_PERFORMANCE = """
WITH m AS (SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, sum(amount) AS total
           FROM bonus_claims WHERE status = 'approved' AND amount IS NOT NULL GROUP BY 1)
SELECT month, CAST(total AS DECIMAL(22,2)) AS total,
       CAST(total - lag(total) OVER (ORDER BY month) AS DECIMAL(22,2)) AS change,
       CASE WHEN total < 0 THEN '-' ELSE '' END || '€' || format('{:,.2f}', abs(total)) AS formatted
FROM m
"""

CLAIM_AMOUNT_BANDS = """
SELECT claim_id, amount,
       CASE WHEN amount IS NULL THEN NULL WHEN amount < 0 THEN 'refund' WHEN amount < 50 THEN 'low'
            WHEN amount < 150 THEN 'medium' ELSE 'high' END AS band
FROM bonus_claims
"""
