"""Column expressions for documents, and for spans within them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORIGIN_TYPE = "struct<anonymous: boolean, doc_id: long, variant: long>"
SPANS_TYPE = "array<struct<start: int, end: int>>"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def unicode_text() -> Column:
    """Return ``text()`` with invalid UTF-8 replaced by U+FFFD, for steps that decode characters."""
    return F.make_valid_utf8(text()).alias("text")


def origin_key(variant: Column | None = None) -> Column:
    """Build a non-null document join key that sorts in corpus order.

    The key combines ``doc_id`` and ``variant``, which defaults to the hash of the text.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("anonymous"),
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.xxhash64(text()) if variant is None else variant).alias("variant"),
    ).alias("origin")


def wrap_in_struct(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest the whole row in a ``doc`` struct to avoid column name collisions."""
    return docs.select(key, F.struct("*").alias("doc"))


def merge_intervals(df: DataFrame, keys: list[str], *agg_exprs: Column) -> DataFrame:
    """Merge overlapping or adjacent intervals, returning ``keys, start, end`` and ``agg_exprs``."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = F.when(
        prev_max_end.isNull() | (F.col("start") > prev_max_end), F.col("start")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        df.withColumn("opening", group_start)
        .withColumn("start", F.max("opening").over(running_window))
        .groupBy(*keys, "start")
        .agg(F.max("end").alias("end"), *agg_exprs)
    )


def collect_spans(intervals: DataFrame) -> DataFrame:
    """Return ``origin, spans`` with each document's merged intervals as a sorted array."""
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    return merge_intervals(intervals, ["origin"]).groupBy("origin").agg(spans)


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return ``doc_id, text, spans`` for every row, with non-null binary text and non-null spans."""
    return (
        docs.select(origin_key(), text())
        .join(spans, "origin", "left")
        .select(
            "origin.doc_id",
            F.col("text").cast("binary"),
            F.coalesce("spans", F.array()).cast(SPANS_TYPE).alias("spans"),
        )
    )


def uncovered_slices(spans: list[dict], length: int) -> list[slice]:
    """Return the slices of ``range(length)`` not covered by the sorted, merged ``spans``."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), length]
    return [slice(start, end) for start, end in zip(starts, ends)]
