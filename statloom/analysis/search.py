"""Reports on search interest and top search terms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.codes import BRAND_KEYWORD, KEYWORD_CATEGORIES, POUCHES, SNUS
from statloom.functions.labels import has_codes, product_category
from statloom.functions.periods import date_parts, month_of_date, period_of
from statloom.operators.panel import top_n_per_group
from statloom.operators.revisions import keep_latest
from statloom.plans import staging
from statloom.sources.tables import read_table

# 2**13 HyperLogLog buckets give distinct counts a standard error of 1.2%.
HLL_LOG_BUCKETS = 13

# A frequent-items sketch of this size has a count error below 0.1% of all rows. A 0.75% threshold
# therefore reports every term above 1% and none below 0.5%; at most 153 terms can reach it.
TRACKED_TERMS = 4096
FREQUENT_SHARE = 0.0075
_CANDIDATE_TERMS = 200
_SKETCH_SHARDS = 256


def search_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's monthly search interest in snus and pouches, with pouch and brand shares."""

    def sum_interest_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("search_interest")).otherwise(0))

    keys = ["country_code", "keyword", "date"]
    scores_df = (
        read_table(spark, data_dir, "search_weekly")
        .filter(has_codes(keyword=KEYWORD_CATEGORIES))
        .dropna(subset=[*keys, "search_interest"])
    )
    category = product_category(F.col("keyword"))
    return (
        keep_latest(scores_df, keys, ["ingested_at", "search_interest"])
        .groupBy("country_code", *date_parts("date"))
        .agg(
            sum_interest_if(category == SNUS).alias("snus_interest"),
            sum_interest_if(category == POUCHES).alias("pouch_interest"),
            sum_interest_if(has_codes(keyword=BRAND_KEYWORD)).alias("brand_interest"),
        )
        .selectExpr(
            "*",
            "try_divide(pouch_interest, snus_interest + pouch_interest) AS pouch_share",
            "try_divide(brand_interest, pouch_interest) AS brand_share",
        )
    )


def search_top_regions(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the top ``n`` regions by search interest per country and keyword, in the latest load.

    Regions are ranked by ingestion time first, so the top rows identify the latest load. Rows from
    older loads are filtered out afterwards, which takes a single scan and avoids a self-join.
    """
    group_keys = ["country_code", "keyword"]
    scores_df = read_table(spark, data_dir, "search_regional").filter(
        "keyword IS NOT NULL"
    )
    valid_interest = F.expr(
        "if(region IS NOT NULL AND search_interest > 0, search_interest, NULL)"
    )
    regions_df = keep_latest(
        scores_df.withColumn("search_interest", valid_interest),
        [*group_keys, "region"],
        ["ingested_at", "search_interest"],
    )
    sort_order = [F.desc("ingested_at"), F.desc_nulls_last("search_interest"), "region"]
    return (
        top_n_per_group(regions_df, group_keys, sort_order, n, "region_rank")
        .withColumn(
            "latest_load", F.max("ingested_at").over(Window.partitionBy(*group_keys))
        )
        .filter("ingested_at = latest_load AND search_interest IS NOT NULL")
        .select(*group_keys, "region_rank", "region", "search_interest")
    )


def search_rising_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` terms by week-over-week score gain for each country and week.

    The previous score defaults to 0 for terms that weren't listed the week before.
    """
    group_keys = ["country_code", "week"]
    previous_week_window = (
        Window.partitionBy("country_code", "term")
        .orderBy(F.unix_date("week"))
        .rangeBetween(-7, -7)
    )
    rising_df = (
        _load_search_terms(spark, data_dir)
        .filter("score IS NOT NULL")
        .groupBy(*group_keys, "term")
        .agg(F.max("score").alias("score"))
        .withColumn(
            "previous_score",
            F.coalesce(F.max("score").over(previous_week_window), F.lit(0)),
        )
        .selectExpr("*", "score - previous_score AS gain")
        .filter("gain > 0")
    )
    top_terms_df = top_n_per_group(
        rising_df, group_keys, [F.desc("gain"), "term"], n, "rise_rank"
    )
    return top_terms_df.select(
        *group_keys, "rise_rank", "term", "score", "previous_score", "gain"
    )


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's distinct term count per month and overall (period ``all``).

    The overall count comes from the union of the monthly sketches, so terms are read and hashed once.
    """
    return (
        _load_search_terms(spark, data_dir)
        .groupBy("country_code", month_of_date("week"))
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg("term", HLL_LOG_BUCKETS).alias("terms"),
        )
        .withColumn("period", F.explode(F.array(period_of(), F.lit("all"))))
        .groupBy("country_code", "period")
        .agg(
            F.sum("n").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("terms")).alias("distinct_terms"),
        )
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the terms that account for about 1% or more of each country's top-term rows.

    Partial sketches are merged in two stages so that no single task receives all of a country's
    sketches.
    """
    shard_sketches_df = (
        _load_search_terms(spark, data_dir)
        .withColumn("shard", F.spark_partition_id() % _SKETCH_SHARDS)
        .groupBy("country_code", "shard")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(term, {TRACKED_TERMS}) AS sketch"),
        )
    )
    return (
        shard_sketches_df.groupBy("country_code")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr(f"approx_top_k_combine(sketch, {TRACKED_TERMS}) AS sketch"),
        )
        .selectExpr("*", f"inline(approx_top_k_estimate(sketch, {_CANDIDATE_TERMS}))")
        .selectExpr("country_code", "item AS term", "count AS est_count", "n_rows")
        .filter(f"est_count >= {FREQUENT_SHARE} * n_rows")
    )


def _load_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    model = staging.SEARCH_TOP_TERMS
    return model.clean(read_table(spark, data_dir, model.source).filter("term <> ''"))
