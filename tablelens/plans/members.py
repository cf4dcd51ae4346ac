"""Jobs over the membership churn table: row selection, missing values, distributions.

``members`` has one row per member (exact repeats occur): ``member_key``, ``city``, ``bd`` (age,
with zeros and outliers), ``gender`` (messy spellings), ``registered_via``,
``registration_init_time`` (``yyyyMMdd`` text, sometimes malformed) and ``is_churn``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.dates import parse_compact_date
from tablelens.operators import clean, distributions as D, rows
from tablelens.sources.tables import read_table

KEY = "member_key"
CATEGORICAL = ("city", "gender", "registered_via")


def members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "members")


def member_age_filter(spark: SparkSession, folder: str, min_age: int = 10) -> DataFrame:
    """Members older than ``min_age``; a NULL age never passes."""
    return members(spark, folder).filter(F.col("bd") > min_age)


MEMBER_AGE_FILTER_SQL = "SELECT * FROM members WHERE bd > 10"


def member_slice(spark: SparkSession, folder: str, lo: int = 1000, hi: int = 50000) -> DataFrame:
    """Members whose key lies in ``[lo, hi]``, both ends included."""
    return rows.between_keys(members(spark, folder), KEY, lo, hi).select(KEY, "bd", "is_churn")


MEMBER_SLICE_SQL = "SELECT member_key, bd, is_churn FROM members WHERE member_key BETWEEN 1000 AND 50000"

MASK_COLUMNS = ("bd", "gender", "registration_init_time", "city", "registered_via", "is_churn")


def member_null_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Per row: the key and one flag per column, true when that column is NULL."""
    return clean.null_mask(members(spark, folder), MASK_COLUMNS, keep=[KEY])


MEMBER_NULL_MASK_SQL = (
    "SELECT member_key, " + ", ".join(f"{c} IS NULL AS {c}_missing" for c in MASK_COLUMNS) + " FROM members"
)


def member_drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with no NULL in any column (empty strings and malformed dates count as present)."""
    return clean.drop_missing(members(spark, folder))


MEMBER_DROP_MISSING_SQL = "SELECT * FROM members WHERE COLUMNS(*) IS NOT NULL"


def member_fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """NULL numbers become 0 and NULL text becomes ``"0"``."""
    return clean.fill_missing(members(spark, folder), numeric=0, text="0")


MEMBER_FILL_MISSING_SQL = """
SELECT member_key, coalesce(city, '0') AS city, coalesce(bd, 0) AS bd, coalesce(gender, '0') AS gender,
       coalesce(registered_via, '0') AS registered_via,
       coalesce(registration_init_time, '0') AS registration_init_time, coalesce(is_churn, 0) AS is_churn
FROM members
"""


def member_row_index(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free zero-based position for every row in key order."""
    return rows.with_row_index(members(spark, folder), [KEY]).select("row_index", KEY)


MEMBER_ROW_INDEX_SQL = "SELECT row_number() OVER (ORDER BY member_key) - 1 AS row_index, member_key FROM members"


def member_head(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """First ``n`` rows in key order, with their position."""
    return rows.head(members(spark, folder), n, [KEY]).select("position", KEY, "bd", "gender", "is_churn")


MEMBER_HEAD_SQL = """
SELECT (row_number() OVER (ORDER BY member_key) - 1)::INTEGER AS position, member_key, bd, gender, is_churn
FROM members QUALIFY position < 3
"""


def member_tail(spark: SparkSession, folder: str, n: int = 3) -> DataFrame:
    """Last ``n`` rows in key order; positions count from the start of the whole order."""
    return rows.tail(members(spark, folder), n, [KEY]).select("position", KEY, "bd", "gender", "is_churn")


MEMBER_TAIL_SQL = """
SELECT (row_number() OVER (ORDER BY member_key) - 1)::BIGINT AS position, member_key, bd, gender, is_churn
FROM members QUALIFY position >= (SELECT count(*) FROM members) - 3
"""


def member_value_at(spark: SparkSession, folder: str, index: int = 4) -> DataFrame:
    """The key and age of the row at zero-based ``index`` in key order."""
    return rows.value_at(members(spark, folder), index, [KEY]).select(KEY, "bd")


MEMBER_VALUE_AT_SQL = "SELECT member_key, bd FROM members ORDER BY member_key LIMIT 1 OFFSET 4"


def member_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max of age and churn flag."""
    return D.describe(members(spark, folder), ["bd", "is_churn"])


MEMBER_DESCRIBE_SQL = """
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
       max(value) AS max
FROM (SELECT * FROM (SELECT bd::DOUBLE AS bd, is_churn::DOUBLE AS is_churn FROM members)
      UNPIVOT INCLUDE NULLS (value FOR feature IN (bd, is_churn)))
GROUP BY feature
"""


def member_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch quartiles of age (actual ages, rank error below 1%), beside the exact quartiles."""
    return D.approx_quantiles(members(spark, folder), "bd")


def member_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each non-NULL value of the categorical columns (values compared exactly)."""
    return D.value_counts(members(spark, folder), [*CATEGORICAL, "is_churn"])


MEMBER_VALUE_COUNTS_SQL = """
SELECT feature, value, count(*) AS n
FROM (SELECT * FROM (SELECT city, gender, registered_via, is_churn::VARCHAR AS is_churn FROM members)
      UNPIVOT (value FOR feature IN (city, gender, registered_via, is_churn)))
WHERE value IS NOT NULL GROUP BY feature, value
"""


def gender_churn_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Members counted by gender and churn flag; rows without a gender are skipped."""
    return D.crosstab(members(spark, folder), "gender", "is_churn")


GENDER_CHURN_CROSSTAB_SQL = (
    "SELECT gender, is_churn, count(*) AS n FROM members WHERE gender IS NOT NULL AND is_churn IS NOT NULL "
    "GROUP BY gender, is_churn"
)


def age_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of age over its full range, outliers included."""
    return D.histogram(members(spark, folder), "bd", bins)


AGE_HISTOGRAM_SQL = """
WITH v AS (SELECT bd::DOUBLE AS v FROM members WHERE bd IS NOT NULL),
s AS (SELECT min(v) AS lo, max(v) AS hi FROM v),
b AS (SELECT range::INTEGER AS bin FROM range(10)),
grid AS (SELECT bin, lo + bin * (hi - lo) / CASE WHEN hi = lo THEN 1 ELSE 10 END AS lo,
                lo + (bin + 1) * (hi - lo) / CASE WHEN hi = lo THEN 1 ELSE 10 END AS hi
         FROM b, s WHERE s.lo IS NOT NULL AND (s.hi > s.lo OR bin = 0)),
c AS (SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) * 10 / (hi - lo)), 9) END::INTEGER AS bin,
             count(*) AS n FROM v, s GROUP BY 1)
SELECT grid.bin, grid.lo, grid.hi, coalesce(c.n, 0) AS n FROM grid LEFT JOIN c USING (bin)
"""


def age_kde(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of age on a 200-point grid (Scott bandwidth)."""
    return D.kde(members(spark, folder), "bd", points)


_KDE_SQL = """
WITH v AS (SELECT {by} bd::DOUBLE AS v FROM members WHERE bd IS NOT NULL {where}),
s AS (SELECT {by} count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS mn, max(v) AS mx
      FROM v GROUP BY ALL),
g AS (SELECT {by} n, h, range::INTEGER AS point,
             (mn - 3 * h) + range * ((mx + 3 * h) - (mn - 3 * h)) / 199 AS x
      FROM s, range(200))
SELECT {gby} point, x, sum(exp(-0.5 * ((x - v.v) / h) * ((x - v.v) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v {on} GROUP BY {gby} point, x, n, h
"""

AGE_KDE_SQL = _KDE_SQL.format(by="", where="", gby="", on="ON TRUE")


def age_kde_by_gender(spark: SparkSession, folder: str, points: int = 200) -> DataFrame:
    """Age density separately for ``male`` and ``female`` (exact spellings), each with its own bandwidth."""
    m = members(spark, folder).filter(F.col("gender").isin("male", "female"))
    return D.kde(m, "bd", points, by=["gender"])


AGE_KDE_BY_GENDER_SQL = _KDE_SQL.format(
    by="gender,", where="AND gender IN ('male', 'female')", gby="g.gender,", on="ON g.gender = v.gender"
)


def registration_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The compact registration date as a date; NULL for malformed text instead of failing."""
    m = members(spark, folder)
    return m.select(KEY, "registration_init_time",
                    parse_compact_date("registration_init_time").alias("registration_date"))


REGISTRATION_DATE_PARSE_SQL = """
SELECT member_key, registration_init_time,
       CASE WHEN regexp_full_match(registration_init_time, '[0-9]{8}')
            THEN try_strptime(registration_init_time, '%Y%m%d')::DATE END AS registration_date
FROM members
"""


def member_category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Integer codes over the sorted levels of the categorical columns; NULL is -1."""
    return D.category_codes(members(spark, folder), CATEGORICAL)


MEMBER_CATEGORY_CODES_SQL = """
WITH c AS (
  SELECT feature, value, count(*) AS n
  FROM (SELECT * FROM (SELECT city, gender, registered_via FROM members)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (city, gender, registered_via)))
  GROUP BY feature, value
)
SELECT feature, value,
       CASE WHEN value IS NULL THEN -1
            ELSE dense_rank() OVER (PARTITION BY feature, value IS NULL ORDER BY value) - 1 END::INTEGER AS code,
       n
FROM c
"""


def churn_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Per city code: distinct members, churned members and the churn rate (the churn report's bars)."""
    m = members(spark, folder).dropDuplicates([KEY])
    per_city = m.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_members"), F.sum(F.col("is_churn")).cast("long").alias("n_churned")
    )
    return per_city.withColumn("churn_rate", F.col("n_churned") / F.col("n_members"))


CHURN_RATE_BY_CITY_SQL = """
SELECT city, count(*) AS n_members, sum(is_churn)::BIGINT AS n_churned, sum(is_churn) / count(*) AS churn_rate
FROM (SELECT DISTINCT * FROM members) GROUP BY city
"""
