"""Quality reports and failure listings of the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators.quality import check_suite, failing_rows, rules_for, unique_failures
from starling.plans import listings, species
from starling.sources import tables


def listings_quality_report(staging: DataFrame, rules: DataFrame) -> DataFrame:
    return check_suite(staging, rules_for(rules, "listings"))


def species_quality_report(staging: DataFrame, rules: DataFrame) -> DataFrame:
    return check_suite(staging, rules_for(rules, "species"))


def listing_unique_id_failures(staging: DataFrame) -> DataFrame:
    return unique_failures(staging, "id")


def listing_rule_failures(staging: DataFrame, rules: DataFrame) -> DataFrame:
    row_rules = [r for r in rules_for(rules, "listings") if r.rule in ("not_null", "between")]
    return failing_rows(staging, row_rules, keep=["id"])


def listings_quality_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listings_quality_report(listings.latest_staging(spark, base), tables.quality_rules(spark, base))


def species_quality_report_from_tables(spark: SparkSession, base: str) -> DataFrame:
    staging = species.staging_rows(species.list_responses(spark, base))
    return species_quality_report(staging, tables.quality_rules(spark, base))


def listing_unique_id_failures_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_unique_id_failures(listings.latest_staging(spark, base))


def listing_rule_failures_from_tables(spark: SparkSession, base: str) -> DataFrame:
    return listing_rule_failures(listings.latest_staging(spark, base), tables.quality_rules(spark, base))


# Reference SQL (DuckDB).
_LISTING_STG = listings.LATEST_RUN_STAGING_SQL

LISTINGS_QUALITY_REPORT_SQL = _LISTING_STG + """
, counts AS (
  SELECT r.rule_id, r.column_name, r.rule,
    CASE r.rule
      WHEN 'not_null' THEN (SELECT count(*) FROM stg WHERE
          CASE r.column_name WHEN 'id' THEN id IS NULL WHEN 'host_id' THEN host_id IS NULL
            WHEN 'price' THEN price IS NULL WHEN 'minimum_nights' THEN minimum_nights IS NULL
            WHEN 'number_of_reviews' THEN number_of_reviews IS NULL
            WHEN 'availability_365' THEN availability_365 IS NULL END)
      WHEN 'unique' THEN (SELECT count(*) FROM (SELECT v FROM (SELECT
          CASE r.column_name WHEN 'id' THEN id WHEN 'host_id' THEN host_id END AS v FROM stg)
          WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1))
      WHEN 'between' THEN (SELECT count(*) FROM (SELECT
          CASE r.column_name WHEN 'price' THEN price WHEN 'minimum_nights' THEN minimum_nights
            WHEN 'number_of_reviews' THEN number_of_reviews WHEN 'availability_365' THEN availability_365
            WHEN 'id' THEN id WHEN 'host_id' THEN host_id END AS v FROM stg)
          WHERE v IS NOT NULL AND ((r.min_value IS NOT NULL AND v < r.min_value)
                                OR (r.max_value IS NOT NULL AND v > r.max_value)))
    END AS failures
  FROM quality_rules r WHERE r.model = 'listings')
SELECT rule_id, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""

_SPECIES_STG = f"""
WITH stg AS (
  SELECT name, height, weight, nullif(types, '') AS types
  FROM ({species._FLAT_SQL}) WHERE list_id = {species.BUSIEST_LIST_SQL})
"""

SPECIES_QUALITY_REPORT_SQL = _SPECIES_STG + """
, counts AS (
  SELECT r.rule_id, r.column_name, r.rule,
    CASE r.rule
      WHEN 'not_null' THEN (SELECT count(*) FROM stg WHERE
          CASE r.column_name WHEN 'name' THEN name IS NULL WHEN 'types' THEN types IS NULL
            WHEN 'height' THEN height IS NULL WHEN 'weight' THEN weight IS NULL END)
      WHEN 'unique' THEN (SELECT count(*) FROM (SELECT v FROM (SELECT
          CASE r.column_name WHEN 'name' THEN name WHEN 'types' THEN types END AS v FROM stg)
          WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1))
      WHEN 'between' THEN (SELECT count(*) FROM (SELECT
          CASE r.column_name WHEN 'height' THEN height WHEN 'weight' THEN weight END AS v FROM stg)
          WHERE v IS NOT NULL AND ((r.min_value IS NOT NULL AND v < r.min_value)
                                OR (r.max_value IS NOT NULL AND v > r.max_value)))
    END AS failures
  FROM quality_rules r WHERE r.model = 'species')
SELECT rule_id, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""

LISTING_UNIQUE_ID_FAILURES_SQL = _LISTING_STG + """
SELECT id, count(*) AS n_records FROM stg WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

LISTING_RULE_FAILURES_SQL = _LISTING_STG + """
, long AS (
  SELECT id, 'id' AS column_name, id AS v FROM stg
  UNION ALL SELECT id, 'host_id', host_id FROM stg
  UNION ALL SELECT id, 'price', price FROM stg
  UNION ALL SELECT id, 'minimum_nights', minimum_nights FROM stg
  UNION ALL SELECT id, 'number_of_reviews', number_of_reviews FROM stg
  UNION ALL SELECT id, 'availability_365', availability_365 FROM stg)
SELECT r.rule_id, r.column_name, l.id, CASE WHEN r.rule = 'not_null' THEN NULL ELSE l.v END AS value
FROM quality_rules r JOIN long l ON l.column_name = r.column_name
WHERE r.model = 'listings' AND (
  (r.rule = 'not_null' AND l.v IS NULL) OR
  (r.rule = 'between' AND l.v IS NOT NULL AND ((r.min_value IS NOT NULL AND l.v < r.min_value)
                                         OR (r.max_value IS NOT NULL AND l.v > r.max_value))))
"""
