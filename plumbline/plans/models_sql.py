"""DuckDB reference SQL for fitting the preprocessor."""

from plumbline.fields import NUMERIC_FIELDS
from plumbline.plans.listings_sql import CLEAN_TRAINING_LISTINGS
from plumbline.plans.shared_sql import expand_template

FIT_PREPROCESSOR = f"""
WITH clean AS ({CLEAN_TRAINING_LISTINGS}), inputs AS (
    SELECT if(feature = 'property_type', -1, 0) AS place, feature, category,
        NULL AS center, NULL AS spread
    FROM (UNPIVOT clean ON property_type, neighborhood INTO NAME feature VALUE category)
    GROUP BY feature, category QUALIFY category > min(category) OVER (PARTITION BY feature)
    UNION ALL
    SELECT list_position([{expand_template("'@'", NUMERIC_FIELDS)}], feature), feature, NULL, avg(amount),
        if(count(DISTINCT amount) = 1, 1, stddev_pop(amount))
    FROM (UNPIVOT clean ON {expand_template("@", NUMERIC_FIELDS)} INTO NAME feature VALUE amount) GROUP BY feature
)
SELECT (row_number() OVER (ORDER BY place, category) - 1)::INT AS input_no, * EXCLUDE place
FROM inputs
"""
