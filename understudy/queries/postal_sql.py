"""DuckDB SQL equivalents of the queries in :mod:`understudy.queries.postal`."""


def _prefix(code: str) -> str:
    return f"""(CASE WHEN {code} BETWEEN 1000 AND 99999 THEN {code}
                     WHEN {code} BETWEEN 10000000 AND 99999999 THEN {code} // 1000 END)::INT"""


_REGIONS = "regions AS (SELECT DISTINCT region_key, state_code FROM postal_regions)"
_PLACES = f"""places AS (
    SELECT geolocation_zip_code_prefix AS code, {_prefix("code")} AS prefix, geolocation_lat AS lat,
           geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
    FROM shop_geolocation)"""
_HAS_VALID_COORDINATES = "lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180"
_PLAIN_REGION = (
    "coalesce((SELECT region_key FROM regions WHERE region_key = prefix // 10000), 1)"
)
_SPECIAL_REGION = """(SELECT region_key FROM regions
                      WHERE region_key = prefix // 1000 AND region_key >= 10)"""

NORMALIZE_POSTAL_CODES = f"""
SELECT 'shop_sellers' AS dataset, seller_id AS owner_id, seller_zip_code AS raw_code,
       {_prefix("code")} AS prefix
FROM (SELECT *, regexp_replace(seller_zip_code, '[- ]', '', 'g') AS digits,
             CASE WHEN regexp_full_match(digits, '[0-9]+')
                  THEN try_cast(digits AS BIGINT) END AS code
      FROM shop_sellers)
UNION ALL
SELECT 'shop_customers', customer_id, customer_zip_code_prefix::VARCHAR,
       {_prefix("customer_zip_code_prefix")}
FROM shop_customers
"""

POSTAL_REGION_LOOKUP = f"""
WITH {_REGIONS},
coded AS (SELECT *, {_prefix("customer_zip_code_prefix")} AS prefix FROM shop_customers)
SELECT customer_id, prefix, region_key, state_code, customer_state = state_code AS state_matches
FROM (SELECT *, {_PLAIN_REGION} AS region_key FROM coded) JOIN regions USING (region_key)
"""

POSTAL_REGION_OVERRIDE = f"""
WITH {_REGIONS}, {_PLACES},
keyed AS (SELECT *, {_PLAIN_REGION} AS plain_key, {_SPECIAL_REGION} AS special_key FROM places)
SELECT code AS postal_code, prefix, plain.state_code AS default_state,
       special.state_code AS special_state, count(*) AS row_count
FROM keyed JOIN regions plain ON plain.region_key = plain_key
           JOIN regions special ON special.region_key = special_key
WHERE plain.state_code != special.state_code GROUP BY ALL
"""

GEOLOCATION_SUMMARY = f"""
WITH {_PLACES}
SELECT count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT code FROM places)) AS postal_codes,
       (SELECT count(*) FROM (SELECT DISTINCT state FROM places)) AS states,
       (SELECT count(*) FROM (SELECT DISTINCT city FROM places)) AS cities
FROM places
"""

GEOCODE_CUSTOMER_CODES = f"""
WITH {_PLACES},
known AS (SELECT prefix AS matched_prefix, count(*) AS point_count, median(lat) AS lat,
                 median(lng) AS lng
          FROM places WHERE prefix IS NOT NULL AND {_HAS_VALID_COORDINATES} GROUP BY prefix),
wanted AS (SELECT {_prefix("customer_zip_code_prefix")} AS prefix, count(*) AS customer_rows
           FROM shop_customers WHERE prefix IS NOT NULL GROUP BY ALL),
matched AS (SELECT *, (SELECT arg_min(matched_prefix, abs(matched_prefix - prefix + 0.25))
                       FROM known) AS matched_prefix
            FROM wanted)
SELECT * FROM matched LEFT JOIN known USING (matched_prefix)
"""

CHECK_GEOLOCATION_REGIONS = f"""
WITH {_REGIONS}, {_PLACES},
keyed AS (SELECT *, coalesce({_SPECIAL_REGION}, {_PLAIN_REGION}) AS region_key FROM places)
SELECT p.region_key,
       CASE WHEN prefix IS NULL THEN 'invalid_code'
            WHEN state IS DISTINCT FROM r.state_code THEN 'wrong_state'
            WHEN c.city IS NULL THEN 'unknown_city'
            WHEN p.lat IS NULL OR p.lng IS NULL OR abs(p.lat - c.lat) > 0.1000005
              OR abs(p.lng - c.lng) > 0.1000005 THEN 'off_centre'
            ELSE 'ok' END AS finding,
       count(*) AS row_count, count(DISTINCT code) AS code_count
FROM keyed p JOIN regions r ON r.region_key = p.region_key
             LEFT JOIN postal_regions c ON c.region_key = p.region_key AND c.city = p.city
GROUP BY ALL
"""

DERIVE_POSTAL_REGIONS = f"""
WITH {_PLACES},
points AS (SELECT (code // 1000)::INT AS two_digits, state, lat, lng,
                  nfc_normalize(lower(trim(city, ' '))) AS name
           FROM places
           WHERE code BETWEEN 1000 AND 99999 AND state IS NOT NULL AND name != '' AND {_HAS_VALID_COORDINATES}),
states AS (SELECT two_digits, state AS state_code FROM points GROUP BY two_digits, state
           QUALIFY row_number() OVER (PARTITION BY two_digits ORDER BY count(*) DESC, state) = 1),
cities AS (SELECT two_digits, name AS city, count(*) AS row_count, median(lat) AS lat,
                  median(lng) AS lng,
                  (row_number() OVER (PARTITION BY two_digits ORDER BY count(*) DESC, name))::INT
                      AS city_rank
           FROM points GROUP BY two_digits, name)
SELECT * FROM cities JOIN states USING (two_digits) WHERE city_rank <= 3
"""
