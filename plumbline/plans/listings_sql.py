"""DuckDB reference SQL for the listing queries."""

from plumbline.fields import NUMERIC_FIELDS
from plumbline.plans.shared_sql import (
    NEIGHBORHOOD,
    PROPERTY_TYPE,
    regression_metrics,
    expand_template,
)

CLEAN_TRAINING_LISTINGS = f"""
SELECT listing_id, {PROPERTY_TYPE} AS property_type, {NEIGHBORHOOD} AS neighborhood,
    {expand_template("@::DOUBLE AS @", NUMERIC_FIELDS)}, price
FROM listings WHERE {expand_template("isfinite(@::DOUBLE)", [*NUMERIC_FIELDS, "price"], " AND ")}
"""

UNUSABLE_LISTINGS_REPORT = f"""
SELECT listing_id,
    flatten([{expand_template("if(isfinite(@::DOUBLE), [], ['@'])", [*NUMERIC_FIELDS, "price"])}])
        AS offending_columns
FROM listings ANTI JOIN ({CLEAN_TRAINING_LISTINGS}) USING (listing_id)
"""

REFRESH_BASE_PRICES = """
SELECT listing_id, c.city IS NOT NULL AS city_known, l.base_price_m2 AS previous_base_price_m2,
    coalesce(c.base_price_m2, l.base_price_m2) AS base_price_m2,
    coalesce(c.base_price_m2, l.base_price_m2) IS DISTINCT FROM l.base_price_m2 AS changed
FROM listings l LEFT JOIN city_prices c ON l.city = c.city
"""

APPLY_HOUSE_RULE = f"""
WITH typed AS (SELECT * REPLACE ({PROPERTY_TYPE} AS property_type) FROM listings)
SELECT listing_id, property_type, 'Apartamento' AS property_type_label,
    floor, condo_fee, parking_spaces
FROM typed WHERE property_type = 'apartment'
UNION ALL
SELECT listing_id, property_type, 'Casa', 0,
    if(isnan(condo_fee), condo_fee, least(coalesce(condo_fee, 0), 350)),
    greatest(coalesce(parking_spaces, 0), 1)
FROM typed WHERE property_type = 'house'
"""

LISTING_VALUE_COUNTS = """
SELECT column_name, column_value, count(*) AS row_count,
    row_number() OVER (
        PARTITION BY column_name ORDER BY if(column_name = 'state', 0, count(*)) DESC, column_value
    )::INT AS order_no
FROM (
    UNPIVOT listings ON property_type, region, state, price_source
    INTO NAME column_name VALUE column_value
)
GROUP BY column_name, column_value
"""

DESCRIBE_PRICES = f"""
SELECT {PROPERTY_TYPE} AS property_type, count(*) AS price_count, avg(price) AS price_mean,
    stddev_samp(price) AS price_std, min(price) AS price_min, quantile_cont(price, 0.25) AS p25,
    quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75, max(price) AS price_max
FROM listings WHERE isfinite(price) GROUP BY 1
"""

PROFILE_LISTING_COLUMNS = """
WITH layout AS (
    SELECT column_name AS name, column_type AS kind, row_number() OVER () AS place
    FROM (DESCRIBE listings)
), cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listings)
    UNPIVOT INCLUDE NULLS (text FOR name IN (COLUMNS(*)))
)
SELECT name AS column_name, place::INT AS column_no,
    CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(kind) END
        AS data_type,
    CASE WHEN name = 'listing_id' THEN 'id' WHEN name = 'price' THEN 'target'
         WHEN name IN ('property_type', 'neighborhood') THEN 'categorical'
         WHEN kind = 'VARCHAR' THEN 'audit' ELSE 'numeric' END AS column_role,
    count(cells.name) AS row_count, row_count - count(text) AS null_count,
    count(*) FILTER (kind = 'DOUBLE' AND NOT isfinite(try_cast(text AS DOUBLE)))
        AS non_finite_count,
    count(*) FILTER (text = '') AS empty_count
FROM layout LEFT JOIN cells USING (name) GROUP BY name, place, kind
"""

BASELINE_ACCURACY_BY_CITY = f"""
SELECT city, count(*) AS listing_count, {regression_metrics("price", "base_price_m2 * area_m2")}
FROM listings WHERE isfinite(price) AND isfinite(base_price_m2) AND area_m2 IS NOT NULL
GROUP BY city
"""
