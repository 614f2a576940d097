"""Reference SQL for the hospitality reports, one constant per report."""

from equilens.plans.sql_text import char_levenshtein, pct, ratio2, squish, strip, vehicle

_V = vehicle("vehicle")

COUNT_UNIQUE_RENTERS = f"""
SELECT {_V} AS vehicle, CAST(count(DISTINCT guest_id) AS BIGINT) AS unique_renters,
       CAST(count(*) AS BIGINT) AS rentals
FROM vehicle_rentals GROUP BY 1
UNION ALL
SELECT 'all', count(DISTINCT guest_id), count(*) FROM vehicle_rentals
"""

GUESTS_MISSING_CITY = f"""
WITH k AS (SELECT DISTINCT lower({strip('town_name')}) AS k FROM towns),
g AS (SELECT guest_id, home_city, {strip('home_city')} AS t FROM guests),
r AS (SELECT guest_id, home_city,
             CASE WHEN home_city IS NULL THEN 'null' WHEN t IN ('', '-') THEN 'blank'
                  WHEN lower(t) = 'unknown' THEN NULL
                  WHEN lower(t) NOT IN (SELECT k FROM k) THEN 'unlisted' END AS reason
      FROM g)
SELECT * FROM r WHERE reason IS NOT NULL
"""

CITY_SPELLING_VARIANTS = f"""
WITH v AS (SELECT home_city, count(*) AS guests, lower({squish('home_city')}) AS v
           FROM guests
           WHERE home_city IS NOT NULL AND {strip('home_city')} <> ''
             AND home_city NOT IN (SELECT town_name FROM towns)
           GROUP BY home_city),
d AS (SELECT v, town_name, {char_levenshtein('v', 'k')} AS distance
      FROM (SELECT DISTINCT v FROM v) CROSS JOIN (SELECT DISTINCT town_name, lower(town_name) AS k FROM towns)),
b AS (SELECT v, town_name, distance,
             row_number() OVER (PARTITION BY v ORDER BY distance, town_name) AS rn
      FROM d WHERE distance <= 2)
SELECT v.home_city, CAST(v.guests AS BIGINT) AS guests,
       CASE WHEN b.distance = 0 THEN 'format' WHEN b.distance IS NOT NULL THEN 'spelling'
            ELSE 'unmatched' END AS kind,
       b.town_name AS nearest_town, CAST(b.distance AS INT) AS distance
FROM v LEFT JOIN b ON v.v = b.v AND b.rn = 1
"""

GUEST_AGE_THRESHOLDS = """
SELECT a.age, CAST(count(g.guest_id) AS BIGINT) AS guests
FROM (VALUES (18), (30), (50), (65)) a(age)
LEFT JOIN guests g ON g.birth_date <= DATE '2024-06-30' - to_years(a.age)
GROUP BY a.age
"""

RENTAL_SPEND_EXTREMES = """
(SELECT 'min' AS which, rental_id, guest_id, vehicle, spend FROM vehicle_rentals
 WHERE spend IS NOT NULL ORDER BY spend, rental_id LIMIT 1)
UNION ALL
(SELECT 'max', rental_id, guest_id, vehicle, spend FROM vehicle_rentals
 WHERE spend IS NOT NULL ORDER BY spend DESC, rental_id LIMIT 1)
"""

MICRO_RENTALS_FILTER = f"""
SELECT rental_id, guest_id, {_V} AS vehicle, spend FROM vehicle_rentals
WHERE {_V} IN ('bike', 'e-bike', 'scooter') AND spend >= 20
  AND rented_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND rented_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

GUESTS_RENTING_BIKE_AND_SCOOTER = f"""
WITH c AS (SELECT guest_id, count_if({_V} = 'bike') AS b, count_if({_V} = 'scooter') AS s
           FROM vehicle_rentals GROUP BY guest_id)
SELECT guest_id, CAST(b AS BIGINT) AS bike_rentals, CAST(s AS BIGINT) AS scooter_rentals
FROM c WHERE b > 0 AND s > 0
"""


def _pair(v):
    name = v.replace("-", "_")
    return (f"CAST(count_if(v = '{v}') AS BIGINT) AS {name}_rentals",
            f"CAST(sum(CASE WHEN v = '{v}' THEN spend END) AS DECIMAL(22,2)) AS {name}_spend")


_PAIRS = [_pair(v) for v in ("bike", "e-bike", "scooter", "car", "van")]

RENTAL_PIVOT = f"""
WITH r AS (SELECT t.region_name, CAST(year(r.rented_at AT TIME ZONE 'UTC') AS INT) AS year,
                  {vehicle('r.vehicle')} AS v, r.spend
           FROM vehicle_rentals r JOIN towns t ON r.town_id = t.town_id
           WHERE r.spend IS NOT NULL)
SELECT region_name, year, {', '.join(p[0] for p in _PAIRS)}, {', '.join(p[1] for p in _PAIRS)}
FROM r GROUP BY region_name, year
"""

GUEST_DEMOGRAPHICS = f"""
WITH b AS (SELECT nationality,
                  CASE WHEN birth_date IS NULL THEN 'unknown'
                       WHEN birth_date <= DATE '2024-06-30' - to_years(60) THEN '60_plus'
                       WHEN birth_date <= DATE '2024-06-30' - to_years(40) THEN '40_59'
                       WHEN birth_date <= DATE '2024-06-30' - to_years(25) THEN '25_39'
                       ELSE 'under_25' END AS band
           FROM guests),
c AS (SELECT nationality, band, count(*) AS k FROM b GROUP BY 1, 2)
SELECT nationality, band, CAST(k AS BIGINT) AS guests,
       {pct('k', 'sum(k) OVER (PARTITION BY nationality)')} AS share
FROM c
"""

TOWN_ECO_RANK = f"""
WITH c AS (SELECT town_id, count(*) AS k, sum(eco_rating) AS s FROM city_ratings
           WHERE eco_rating BETWEEN 1 AND 5 GROUP BY town_id)
SELECT c.town_id, t.town_name, CAST(c.k AS BIGINT) AS ratings,
       {ratio2('c.s * 100', 'c.k')} AS avg_rating,
       CAST(dense_rank() OVER (ORDER BY c.s / c.k DESC) AS INT) AS eco_rank
FROM c JOIN towns t ON c.town_id = t.town_id
"""

TRANSPORT_MIX = f"""
WITH c AS (SELECT t.region_name, {vehicle('r.vehicle')} AS vehicle, count(*) AS k
           FROM vehicle_rentals r JOIN towns t ON r.town_id = t.town_id GROUP BY 1, 2)
SELECT region_name, vehicle, CAST(k AS BIGINT) AS rentals,
       {pct('k', 'sum(k) OVER (PARTITION BY region_name)')} AS share,
       coalesce(vehicle IN ('bike', 'e-bike', 'scooter'), false) AS low_impact
FROM c
"""

PREPARE_VEHICLE_RENTALS = f"""
SELECT r.rental_id, r.guest_id, r.town_id, {vehicle('r.vehicle')} AS vehicle, r.rented_at, r.spend,
       t.region_name, coalesce({vehicle('r.vehicle')} IN ('bike', 'e-bike', 'scooter'), false)
         AS low_impact
FROM vehicle_rentals r LEFT JOIN towns t ON r.town_id = t.town_id
WHERE r.guest_id IN (SELECT guest_id FROM guests)
"""

GUEST_PROFILES = f"""
WITH k AS (SELECT lower({strip('town_name')}) AS k, min(town_id) AS town_id FROM towns GROUP BY 1),
s AS (SELECT guest_id, count(*) AS stays, sum(nights) AS nights, sum(eco_rating) FILTER (eco_rating BETWEEN 1 AND 5) AS eco,
             count(*) FILTER (eco_rating BETWEEN 1 AND 5) AS rated FROM city_ratings GROUP BY guest_id),
v AS (SELECT guest_id, {_V} AS v, spend FROM vehicle_rentals),
r AS (SELECT guest_id, count(*) AS rentals, count_if(v IN ('bike', 'e-bike', 'scooter')) AS low, sum(spend) AS spend FROM v GROUP BY guest_id),
f AS (SELECT guest_id, v, row_number() OVER (PARTITION BY guest_id ORDER BY count(*) DESC, v) AS place
      FROM v WHERE v IS NOT NULL GROUP BY guest_id, v)
SELECT g.guest_id, CAST(CASE WHEN birth_date <= DATE '2024-06-30'
                        THEN 2024 - year(birth_date) - CASE WHEN strftime(birth_date, '%m%d') > '0630' THEN 1 ELSE 0 END END AS INT) AS age,
       region_name AS home_region, coalesce(stays, 0) AS stays, CAST(coalesce(nights, 0) AS BIGINT) AS nights,
       {ratio2('CAST(eco * 100 AS BIGINT)', 'rated')} AS avg_eco_rating, coalesce(rentals, 0) AS rentals,
       coalesce(low, 0) AS low_impact_rentals, f.v AS top_vehicle, CAST(coalesce(spend, 0) AS DECIMAL(22,2)) AS total_spend
FROM guests g LEFT JOIN k ON lower({strip('home_city')}) = k.k LEFT JOIN towns USING (town_id)
     LEFT JOIN s ON s.guest_id = g.guest_id LEFT JOIN r ON r.guest_id = g.guest_id LEFT JOIN f ON f.guest_id = g.guest_id AND place = 1
"""
