"""Calibration of keywords from independently normalized search frames to a common scale.

Scores are relative to their frame's peak, so keywords are only comparable within a frame. Frames
that share a keyword are linked by a breadth-first search over the graph of frames and keywords.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.codes import BRAND_KEYWORD
from statloom.decoders.frames import check_frames, frame_scores
from statloom.functions.labels import has_codes
from statloom.operators.panel import union_sources
from statloom.operators.skew import lookup_join
from statloom.session import materialize
from statloom.sources.tables import read_table

_KEYWORD_KEYS = ("country_code", "timeframe", "keyword")


def calibrate_search_keywords(
    spark: SparkSession, data_dir: str, anchor: str = BRAND_KEYWORD
) -> DataFrame:
    """Compute the ``volume`` of each keyword in the weekly frames relative to ``anchor``.

    Each country and timeframe is calibrated separately. ``hops`` is the number of frames on the
    shortest path from the anchor. Both columns are null for unreachable keywords.
    """
    weekly_frames = read_table(spark, data_dir, "search_frames").filter(
        has_codes(kind="weekly")
    )
    totals = (
        frame_scores(check_frames(weekly_frames))
        .groupBy("frame_id", *_KEYWORD_KEYS)
        .agg(F.sum("search_interest").alias("total"))
        .filter("keyword IS NOT NULL AND total > 0")
    )
    return propagate_scales(materialize(totals, "keyword-totals"), anchor)


def propagate_scales(totals: DataFrame, anchor: str) -> DataFrame:
    """Propagate scales breadth-first from ``anchor``, using each frame's keyword ``total``.

    The search stops when no new keyword is reached. Each iteration is materialized to truncate the
    lineage. Visited frames have no keywords left to reach and are dropped, so the input shrinks
    with each iteration.
    """
    anchors = totals.filter(has_codes(keyword=anchor)).select(*_KEYWORD_KEYS).distinct()
    levels = [anchors.selectExpr("*", "0L AS hops", "1D AS volume")]
    pending = totals
    for hops in count(1):
        linked = materialize(_join_frontier(pending, levels[-1]), "keyword-links")
        pending = linked.filter("n_links = 0").select(*totals.columns)
        reached = linked.filter("n_links > 0 AND volume IS NULL")
        if reached.isEmpty():
            break
        mean_volume = F.expr("sum(total * scale_sum) / sum(n_links) AS volume")
        levels.append(
            reached.groupBy(*_KEYWORD_KEYS).agg(F.expr(f"{hops}L AS hops"), mean_volume)
        )
    unreachable = pending.select(*_KEYWORD_KEYS).distinct()
    return union_sources(levels).unionByName(unreachable, allowMissingColumns=True)


def _join_frontier(pending: DataFrame, frontier: DataFrame) -> DataFrame:
    """Join the frontier, adding each frame's count of frontier keywords and sum of their scales.

    The sum allows averaging over all (link, keyword) pairs without a self-join. Each frame comes
    from a single source row, so the window partitions are small.
    """
    frame_window = Window.partitionBy("frame_id")
    return lookup_join(pending, frontier.drop("hops"), _KEYWORD_KEYS, "left").select(
        "*",
        F.count("volume").over(frame_window).alias("n_links"),
        F.expr("sum(volume / total)").over(frame_window).alias("scale_sum"),
    )
