"""Jobs over weekly bug tallies: cleaning, version trends and priority comparisons.

``bug_tally`` has one row per imported sheet row: project, team, release ``version`` (``1.M.m``),
Monday ``snapshot_date``, ``priority`` (messy spellings), ``category``, weekly counts, the open
bug count and ``loaded_at``. A sheet row re-imported later is a correction: for each natural key
only the latest load counts.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelens.functions.text import normalize_code, whole_number
from tablelens.functions.versions import version_key
from tablelens.operators.joins import add_aligned, add_into
from tablelens.operators.latest import latest_per_key
from tablelens.session import job_dir
from tablelens.sources.store import write_and_read
from tablelens.sources.tables import read_table
from tablelens.sources.workbooks import cells_of

NATURAL_KEY = ("project", "team", "version", "snapshot_date", "priority", "category")
MEASURES = ("cum_reported", "cum_resolved", "cum_closed", "cum_test_cases")
SLOTS = 6


def current_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tally rows with normalised priority, the latest load of each natural key only."""
    raw = read_table(spark, folder, "bug_tally").withColumn("priority", normalize_code("priority"))
    return latest_per_key(raw, NATURAL_KEY, ["loaded_at", "tally_id"])


_CURRENT_SQL = """
current AS (
  SELECT * FROM (SELECT * REPLACE (upper(trim(priority)) AS priority) FROM bug_tally)
  QUALIFY row_number() OVER (PARTITION BY project, team, version, snapshot_date, priority, category
                             ORDER BY loaded_at DESC, tally_id DESC) = 1
)"""


def bug_tally_clean(spark: SparkSession, folder: str) -> DataFrame:
    """The current tally rows, written as the cleaned table."""
    return write_and_read(current_rows(spark, folder), f"{job_dir(spark, 'bug_tally_clean')}/clean")


BUG_TALLY_CLEAN_SQL = f"WITH {_CURRENT_SQL} SELECT * FROM current"


def trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per (project, version): sums and running totals over the project's versions in version order."""
    cur = current_rows(spark, folder)
    per = cur.groupBy("project", "version").agg(
        F.coalesce(F.sum("bugs_reported"), F.lit(0)).cast("long").alias("reported"),
        F.coalesce(F.sum("bugs_resolved"), F.lit(0)).cast("long").alias("resolved"),
        F.coalesce(F.sum("bugs_closed"), F.lit(0)).cast("long").alias("closed"),
        F.coalesce(F.sum("test_cases"), F.lit(0)).cast("long").alias("tests"),
    )
    order = Window.partitionBy("project").orderBy(version_key("version"), "version")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "project",
        "version",
        F.row_number().over(order).cast("int").alias("version_no"),
        "reported",
        F.sum("reported").over(running).alias("cum_reported"),
        F.sum("resolved").over(running).alias("cum_resolved"),
        F.sum("closed").over(running).alias("cum_closed"),
        F.sum("tests").over(running).alias("cum_test_cases"),
        F.count(F.lit(1)).over(Window.partitionBy("project")).alias("_versions"),
    )


def bug_trend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative reported, resolved, closed and test counts per project across its versions."""
    return trend(spark, folder).drop("_versions")


_TREND_SQL = _CURRENT_SQL + """,
per AS (
  SELECT project, version, coalesce(sum(bugs_reported), 0) AS reported, coalesce(sum(bugs_resolved), 0) AS resolved,
         coalesce(sum(bugs_closed), 0) AS closed, coalesce(sum(test_cases), 0) AS tests
  FROM current GROUP BY project, version
), trend AS (
  SELECT project, version,
         row_number() OVER w::INTEGER AS version_no, reported::BIGINT AS reported,
         sum(reported) OVER w::BIGINT AS cum_reported, sum(resolved) OVER w::BIGINT AS cum_resolved,
         sum(closed) OVER w::BIGINT AS cum_closed, sum(tests) OVER w::BIGINT AS cum_test_cases,
         count(*) OVER (PARTITION BY project) AS n_versions
  FROM per
  WINDOW w AS (PARTITION BY project ORDER BY string_split(version, '.')::INTEGER[], version
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

BUG_TREND_TOTALS_SQL = f"WITH {_TREND_SQL} SELECT * EXCLUDE (n_versions) FROM trend"


def latest_versions_trend(spark: SparkSession, folder: str, last: int = SLOTS) -> DataFrame:
    """The trend rows of each project's last ``last`` versions; running totals still count earlier ones."""
    t = trend(spark, folder)
    return t.filter(F.col("version_no") > F.col("_versions") - last).drop("_versions", "reported")


LATEST_VERSIONS_TREND_SQL = (
    f"WITH {_TREND_SQL} SELECT * EXCLUDE (n_versions, reported) FROM trend WHERE version_no > n_versions - 6"
)


def bug_trend_transpose(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's last six versions turned sideways: a row per measure, a column per version slot."""
    t = trend(spark, folder).filter(F.col("version_no") > F.col("_versions") - SLOTS)
    slot = F.col("version_no") - F.greatest(F.col("_versions") - SLOTS, F.lit(0))
    long = t.withColumn("slot", slot).unpivot(["project", "slot"], list(MEASURES), "measure", "value")
    cells = [F.max(F.when(F.col("slot") == i, F.col("value"))).alias(f"v{i}") for i in range(1, SLOTS + 1)]
    return long.groupBy("project", "measure").agg(*cells)


BUG_TREND_TRANSPOSE_SQL = f"""WITH {_TREND_SQL},
last AS (SELECT *, version_no - greatest(n_versions - 6, 0) AS slot FROM trend WHERE version_no > n_versions - 6),
long AS (SELECT * FROM (SELECT project, slot, cum_reported, cum_resolved, cum_closed, cum_test_cases FROM last)
         UNPIVOT (value FOR measure IN (cum_reported, cum_resolved, cum_closed, cum_test_cases)))
SELECT project, measure,
       max(value) FILTER (WHERE slot = 1) AS v1, max(value) FILTER (WHERE slot = 2) AS v2,
       max(value) FILTER (WHERE slot = 3) AS v3, max(value) FILTER (WHERE slot = 4) AS v4,
       max(value) FILTER (WHERE slot = 5) AS v5, max(value) FILTER (WHERE slot = 6) AS v6
FROM long GROUP BY project, measure
"""


def _open_by_priority(cur: DataFrame, team: str) -> DataFrame:
    return cur.filter(F.col("team") == team).groupBy("priority").agg(F.sum("open_bugs").cast("long").alias("open"))


def _latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    cur = current_rows(spark, folder)
    last = cur.agg(F.max("snapshot_date").alias("snapshot_date"))
    # one row: broadcasting it is bounded
    return cur.join(F.broadcast(last), "snapshot_date", "left_semi")


def priority_add_into(spark: SparkSession, folder: str, left_team: str = "core", right_team: str = "edge") -> DataFrame:
    """Open bugs per priority at the latest snapshot: right team's added into the left team's priorities."""
    cur = _latest_snapshot(spark, folder)
    left = _open_by_priority(cur, left_team).withColumnRenamed("open", "left_open")
    right = _open_by_priority(cur, right_team).withColumnRenamed("open", "right_open")
    return add_into(left, right, "priority", "left_open", "right_open")


_SNAPSHOT_SQL = _CURRENT_SQL + """,
snap AS (SELECT * FROM current WHERE snapshot_date = (SELECT max(snapshot_date) FROM current)),
l AS (SELECT priority, sum(open_bugs)::BIGINT AS left_open FROM snap WHERE team = 'core' GROUP BY priority),
r AS (SELECT priority, sum(open_bugs)::BIGINT AS right_open FROM snap WHERE team = 'edge' GROUP BY priority)"""

PRIORITY_ADD_INTO_SQL = f"""WITH {_SNAPSHOT_SQL}
SELECT l.priority, left_open, right_open, left_open + right_open AS total
FROM l LEFT JOIN r ON l.priority IS NOT DISTINCT FROM r.priority
"""


def priority_add_aligned(spark: SparkSession, folder: str, left_team: str = "core",
                         right_team: str = "edge") -> DataFrame:
    """Open bugs per priority at the latest snapshot over the union of both teams' priorities."""
    cur = _latest_snapshot(spark, folder)
    left = _open_by_priority(cur, left_team).withColumnRenamed("open", "left_open")
    right = _open_by_priority(cur, right_team).withColumnRenamed("open", "right_open")
    return add_aligned(left, right, "priority", "left_open", "right_open")


PRIORITY_ADD_ALIGNED_SQL = f"""WITH {_SNAPSHOT_SQL}
SELECT coalesce(l.priority, r.priority) AS priority, left_open, right_open, left_open + right_open AS total
FROM l FULL OUTER JOIN r ON l.priority IS NOT DISTINCT FROM r.priority
"""


def category_means(spark: SparkSession, folder: str) -> DataFrame:
    """Mean open bugs per category over current rows (the bar heights of the open-bug catalogue)."""
    return current_rows(spark, folder).groupBy("category").agg(
        F.avg("open_bugs").alias("mean_open"), F.count("open_bugs").alias("n")
    )


CATEGORY_MEANS_SQL = f"""WITH {_CURRENT_SQL}
SELECT category, avg(open_bugs) AS mean_open, count(open_bugs) AS n FROM current GROUP BY category
"""


#: Columns of a trend sheet by their header: counts of a release, and the totals stored beside them.
TREND_COUNTS = {"new_bugs": "New bugs", "fixed": "Fixed", "verified": "Verified", "tests_run": "Tests run"}
TREND_TOTALS = {"new_bugs_total": "New bugs so far", "fixed_total": "Fixed so far", "verified_total": "Verified so far",
                "tests_total": "Tests so far"}


def workbook_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The release trends of all teams' workbooks, with a mark where stored totals don't match their counts.

    Writes the trends, and a list of the workbooks that can't be read or have no trend sheet with a header.
    """
    out, books = job_dir(spark, "workbook_trends"), read_table(spark, folder, "workbooks")
    cells = write_and_read(cells_of(books, "workbook_id", skip_broken=True), f"{out}/cells")
    broken = cells.filter("sheet is null").select("workbook_id", F.col("value").alias("problem"))
    sheet = cells.filter("sheet = 'Trend'").join(broken, "workbook_id", "left_anti").withColumn("value", F.btrim("value", F.lit(" \t\r\n")))
    header = sheet.filter("col_no = 1 and value = 'Release'").groupBy("workbook_id").agg(F.min("row_no").alias("header_row"))
    sheet = sheet.join(header, "workbook_id")
    columns = sheet.filter("row_no = header_row").groupBy("workbook_id", F.col("value").alias("title")).agg(F.min("col_no").alias("col_no"))
    cell = lambda title: F.max(F.when(F.col("title") == title, F.col("value")))
    named = {"release": "Release"} | TREND_COUNTS | TREND_TOTALS
    rows = sheet.filter("row_no > header_row").join(columns, ["workbook_id", "col_no"]).groupBy("workbook_id", "row_no").agg(
        *[cell(title).alias(name) for name, title in named.items()]).filter("release != ''")
    rows = rows.select("workbook_id", "row_no", "release", *[whole_number(c).alias(c) for c in (*TREND_COUNTS, *TREND_TOTALS)])
    so_far = Window.partitionBy("workbook_id").orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    agree = [F.coalesce(F.sum(F.coalesce(count, F.lit(0))).over(so_far) == F.col(total), F.lit(False))
             for count, total in zip(TREND_COUNTS, TREND_TOTALS, strict=True)]
    unusable = broken.unionByName(books.select("workbook_id").join(header.unionByName(broken, allowMissingColumns=True), "workbook_id", "left_anti")
                                  .withColumn("problem", F.lit("no trend sheet with a header")))
    write_and_read(unusable, f"{out}/unusable")
    return write_and_read(rows.withColumn("totals_agree", reduce(and_, agree)), f"{out}/trends")
