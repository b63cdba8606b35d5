"""Paged swap requests to the query API, from their recorded replies.

A request's swaps come in pages of fixed size, each tried until it succeeds or
is given up. A page shorter than the size is the last one. Only a request with
an unbroken run of pages from 0 to its first short page is complete; anything
less would silently lose swaps, so it is reported with the first page it lacks
and lands nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swaplake.sources.responses import tag_responses


def good_pages(replies: DataFrame) -> DataFrame:
    """The first good reply of each page: its swaps as a list of JSON texts."""
    tagged = tag_responses(replies, ids=("request_id", "page", "attempt"))
    good = tagged.where(F.col("reason").isNull()).select(
        "request_id", "page", "attempt", "fetched_at", F.col("_body.data.raw_swaps").alias("swaps"))
    return (good.groupBy("request_id", "page")
            .agg(F.min_by(F.struct("fetched_at", "swaps"), "attempt").alias("_first"))
            .select("request_id", "page", "_first.*"))


def page_runs(requests: DataFrame, pages: DataFrame, page_size: int) -> DataFrame:
    """Each request with ``complete``, ``pages`` and ``swaps`` of its unbroken run
    of pages, and ``first_missing_page``, NULL for a complete request."""
    sizes = pages.select("request_id", "page", F.size("swaps").alias("n"))
    in_order = Window.partitionBy("request_id").orderBy("page")
    short = F.min(F.when(F.col("n") < page_size, F.col("page"))).over(Window.partitionBy("request_id"))
    run = (sizes.withColumn("_place", F.row_number().over(in_order) - 1).withColumn("_short", short)
           .where((F.col("page") == F.col("_place")) & (F.col("page") <= F.coalesce("_short", "page"))))
    runs = run.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("n").alias("swaps"),
        F.coalesce(F.bool_or(F.col("page") == F.col("_short")), F.lit(False)).alias("complete"))
    out = requests.join(runs, "request_id", "left")
    complete = F.coalesce("complete", F.lit(False))
    pages_read = F.coalesce("pages", F.lit(0))
    return out.select(
        *requests.columns, complete.alias("complete"), pages_read.alias("pages"),
        F.coalesce("swaps", F.lit(0)).alias("swaps"),
        F.when(~complete, pages_read).cast("int").alias("first_missing_page"))


def pages_to_land(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """The pages of complete requests, without what was left over past their end."""
    ends = runs.where("complete").select("request_id", F.col("pages").alias("_end"))
    return pages.join(ends, "request_id").where(F.col("page") < F.col("_end")).drop("_end")
