"""Clickstream: referrer -> page click counts, validated, and top-k reports.

``clickstream_prepared`` casts the count to int and renames the columns;
rule ``valid_current_page_title`` warns (rows stay, counted) and rule
``valid_count`` fails the refresh when any click count is not positive, in
which case the previously published table stays unchanged.

Top-k reports never sort all rows: a global top-k plans as
``TakeOrderedAndProject`` (per-task top-k, then a merge), per-page top-k cuts
every page in each task before the shuffle, and page totals are partial
aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.operators.quality import Rule, violation_counts
from martlake.operators.topk import top_rows, top_rows_per_group, with_rank
from martlake.session import new_run_dir
from martlake.sources.files import read_json
from martlake.sources.lakehouse import Lakehouse
from martlake.sources.tables import read_source

CLICKS = "wiki_clicks"

CLICK_RULES = [
    Rule("valid_current_page_title", "current_page_title IS NOT NULL", "warn"),
    Rule("valid_count", "click_count > 0", "fail"),
]
# The same rules stated on the raw column names, for counting over raw rows.
RAW_CLICK_RULES = [
    Rule("valid_current_page_title", "curr_title IS NOT NULL", "warn"),
    Rule("valid_count", "CAST(n AS INT) > 0", "fail"),
]

DEFAULT_PAGE = "Apache_Spark"


def prepare_clicks(raw: DataFrame) -> DataFrame:
    """Cast the click count to int (overflow fails) and rename the title columns."""
    return raw.select(F.col("curr_title").alias("current_page_title"),
                      F.col("n").cast("int").alias("click_count"),
                      F.col("prev_title").alias("previous_page_title"))


def load_prepared(lake: Lakehouse, raw: DataFrame) -> DataFrame:
    """Publish the prepared clickstream, checking the fail rule before publishing."""
    return lake.replace("clickstream_prepared", prepare_clicks(raw), rules=CLICK_RULES,
                        comment="One row per referrer and page with a positive click count",
                        properties={"quality": "silver"})


def page_referrers(prepared: DataFrame, page: str = DEFAULT_PAGE, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest click counts into ``page`` (exact title)."""
    rows = prepared.filter(F.col("current_page_title") == page).select(
        F.col("previous_page_title").alias("referrer"), "click_count")
    return top_rows(rows, "click_count", k, tie_cols=["referrer"])


def referrers_per_page(prepared: DataFrame, k: int = 10) -> DataFrame:
    """Every page's ``k`` rows with the largest click counts, ranked."""
    rows = prepared.filter(F.col("current_page_title").isNotNull()).select(
        "current_page_title", F.col("previous_page_title").alias("referrer"), "click_count")
    top = top_rows_per_group(rows, ["current_page_title"], "click_count", k, tie_cols=["referrer"])
    ranked = with_rank(top, "click_count", group_cols=["current_page_title"])
    return ranked.select("current_page_title", "rank", "referrer", "click_count")


def page_totals(raw: DataFrame) -> DataFrame:
    """Per page: all clicks, clicks from external referrers, and referrer rows."""
    rows = raw.filter(F.col("curr_title").isNotNull())
    external = F.when(F.col("type") == "external", F.col("n")).otherwise(F.lit(0))
    return rows.groupBy(F.col("curr_title").alias("current_page_title")).agg(
        F.sum("n").cast("bigint").alias("clicks"),
        F.sum(external).cast("bigint").alias("external_clicks"),
        F.count(F.lit(1)).alias("referrer_rows"))


def most_clicked_pages(raw: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages with the most clicks in total, ranked."""
    totals = page_totals(raw).select("current_page_title", "clicks")
    top = top_rows(totals, "clicks", k, tie_cols=["current_page_title"])
    return with_rank(top, "clicks").select("current_page_title", "rank", "clicks")


# ------------------------------------------------------------ job entry points
def _prepared(spark: SparkSession, source_dir: str, job: str) -> Lakehouse:
    lake = Lakehouse(spark, new_run_dir(spark, job))
    load_prepared(lake, read_source(spark, source_dir, CLICKS))
    return lake


def publish_raw_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw clickstream JSON files (schema inferred) and publish them."""
    lake = Lakehouse(spark, new_run_dir(spark, "clickstream_raw"))
    return lake.replace("clickstream_raw", read_json(spark, folder),
                        comment="Click rows as their JSON files hold them", properties={"quality": "bronze"})


def clickstream_prepared(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prepared clickstream table."""
    return _prepared(spark, source_dir, "clickstream_prepared").table("clickstream_prepared")


def clickstream_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the two clickstream rules over all raw rows."""
    return violation_counts(read_source(spark, source_dir, CLICKS), RAW_CLICK_RULES)


def top_referrers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten referrers into the default page, published as a table."""
    lake = _prepared(spark, source_dir, "top_referrers")
    return lake.replace("top_spark_referrers", page_referrers(lake.table("clickstream_prepared")),
                        comment="Ten largest click counts into one page, by referrer", properties={"quality": "gold"})


def top_referrers_per_page(spark: SparkSession, source_dir: str) -> DataFrame:
    """Top ten referrer rows into every page."""
    lake = _prepared(spark, source_dir, "top_referrers_per_page")
    return referrers_per_page(lake.table("clickstream_prepared"))


def top_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten pages with the most clicks."""
    return most_clicked_pages(read_source(spark, source_dir, CLICKS))


def page_inbound_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks into each page, overall and from external referrers."""
    return page_totals(read_source(spark, source_dir, CLICKS))


# ------------------------------------------- the same results stated in SQL (DuckDB)
# Independent statements of what the reports return, over the raw table
# registered under its own name; tests compare the jobs with them.
PREPARED_CLICKS_SQL = """
SELECT curr_title AS current_page_title, CAST(n AS INTEGER) AS click_count,
       prev_title AS previous_page_title
FROM wiki_clicks
"""

CLICK_RULE_COUNTS_SQL = """
SELECT 'valid_current_page_title' AS rule, 'warn' AS action,
       CAST(count(*) FILTER (WHERE curr_title IS NULL) AS BIGINT) AS violations
FROM wiki_clicks
UNION ALL
SELECT 'valid_count', 'fail',
       CAST(count(*) FILTER (WHERE NOT coalesce(CAST(n AS INTEGER) > 0, false)) AS BIGINT)
FROM wiki_clicks
"""

PAGE_CLICK_TOTALS_SQL = """
SELECT curr_title AS current_page_title, CAST(sum(n) AS BIGINT) AS clicks,
       CAST(coalesce(sum(n) FILTER (WHERE type = 'external'), 0) AS BIGINT) AS external_clicks,
       CAST(count(*) AS BIGINT) AS referrer_rows
FROM wiki_clicks WHERE curr_title IS NOT NULL
GROUP BY curr_title
"""

TOP_PAGES_SQL = """
WITH totals AS (
  SELECT curr_title AS current_page_title, CAST(sum(n) AS BIGINT) AS clicks
  FROM wiki_clicks WHERE curr_title IS NOT NULL GROUP BY curr_title),
ranked AS (
  SELECT *, CAST(rank() OVER (ORDER BY clicks DESC) AS INTEGER) AS rank,
         row_number() OVER (ORDER BY clicks DESC, current_page_title ASC NULLS FIRST) AS rn
  FROM totals)
SELECT current_page_title, rank, clicks FROM ranked WHERE rn <= 10
"""

TOP_SPARK_REFERRERS_SQL = """
SELECT prev_title AS referrer, CAST(n AS INTEGER) AS click_count
FROM wiki_clicks WHERE curr_title = 'Apache_Spark'
ORDER BY click_count DESC, referrer ASC NULLS FIRST
LIMIT 10
"""

TOP_REFERRERS_PER_PAGE_SQL = """
WITH rows AS (
  SELECT curr_title AS current_page_title, prev_title AS referrer, CAST(n AS INTEGER) AS click_count
  FROM wiki_clicks WHERE curr_title IS NOT NULL),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY current_page_title ORDER BY click_count DESC) AS INTEGER) AS rank,
         row_number() OVER (PARTITION BY current_page_title
                            ORDER BY click_count DESC, referrer ASC NULLS FIRST) AS rn
  FROM rows)
SELECT current_page_title, rank, referrer, click_count FROM ranked WHERE rn <= 10
"""
