"""Match product views to the purchases that follow them within an hour.

*Activity* is the union of views and purchases: ``uid, pid, at``, with a ``request_id`` for a view
or an ``event_id`` for a purchase.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketloom.scratch import materialize

_HOUR = "INTERVAL 1 HOUR"


def filter_matchable_activity(activity: DataFrame, batch: DataFrame) -> DataFrame:
    """Filter ``activity`` to the ``uid, pid`` keys and time range (+/- 1 hour) of ``batch``."""
    bounds = [F.min("at") - F.expr(_HOUR), F.max("at") + F.expr(_HOUR)]
    # Collect the bounds as strings so they are pushed down without a time zone conversion.
    bound_strs = batch.agg(*(bound.cast("string") for bound in bounds)).first()
    in_range = activity.filter(
        F.col("at").between(*(F.lit(s).cast("timestamp_ntz") for s in bound_strs))
    )
    return in_range.join(
        materialize(batch.select("uid", "pid").distinct()), ["uid", "pid"], "left_semi"
    )


def match_views(activity: DataFrame) -> DataFrame:
    """Return two ``request_id, uid, pid, purchase`` rows per view for ``earliest_matches``.

    This is a sort-based as-of join, which avoids generating every view-purchase pair. Activity is
    partitioned by user, product and clock hour to split hot keys. Each view looks for the next
    purchase in its own hourly bucket and in the following one.
    """
    is_view = F.col("request_id").isNotNull()
    epoch_hour = F.unix_date(F.to_date("at")) * 24 + F.hour("at")
    hour_buckets = F.explode(F.sequence(epoch_hour, epoch_hour + is_view.cast("int")))
    purchase = F.when(~is_view, F.struct("at", "event_id"))
    lookahead_window = Window.partitionBy("uid", "pid", "hour").orderBy(F.desc("at"))
    within_hour = F.col("next.at") <= F.col("at") + F.expr(_HOUR)
    return (
        activity.distinct()
        .withColumn("hour", hour_buckets)
        .withColumn("next", F.min(purchase).over(lookahead_window))
        .filter(is_view)
        .select(
            "request_id",
            "uid",
            "pid",
            F.when(within_hour, F.col("next")).alias("purchase"),
        )
    )


def earliest_matches(matches: DataFrame) -> DataFrame:
    """Keep each view's earliest ``purchase``, if any, breaking ties by the smallest event_id.

    Recommendation lists can change between purchases, so a view is ``recommended`` if any of its
    matches is.
    """
    return matches.groupBy("request_id").agg(
        F.max("recommended").alias("recommended"), F.min("purchase").alias("purchase")
    )
