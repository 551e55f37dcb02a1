"""Point-in-time features computed from each channel's earlier videos."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, log1p, struct, try_divide, when

from thumbcast.functions.dates import parse_day_first_timestamp
from thumbcast.operators.ordering import with_running_totals
from thumbcast.operators.skew import skew_join

CHANNEL_FEATURES = (
    "channel_videos",
    "channel_avg_dislikes",
    "channel_avg_log_dislikes",
    "channel_reputation",
)


def channel_features(videos: DataFrame) -> DataFrame:
    """Add the count, mean dislikes, mean log dislikes and like share of earlier videos in the same channel.

    Only videos published strictly earlier and with known dislikes are included, which prevents target leakage. A
    video without a channel or a parseable ``published_at`` has no history and is excluded from that of other videos.
    Votes are pre-aggregated by channel and minute before sorting, and a skewed channel is summed across many tasks.
    """
    published = parse_day_first_timestamp("published_at")
    has_valid_key = (col("channel_id") != "") & published.isNotNull()
    keyed = videos.withColumn(
        "_moment",
        when(has_valid_key, struct("channel_id", published.alias("published"))),
    )

    # Cast to decimal so that sums of large integers stay exact.
    likes, dislikes = (
        col(name).cast("decimal(19, 0)") for name in ("likes", "dislikes")
    )
    aggregates = {
        "videos": count("dislikes"),
        "dislikes": F.sum(dislikes),
        "log_dislikes": F.sum(log1p("dislikes")),
        "likes": F.sum(when(likes >= 0, likes)),
        "votes": F.sum(when(likes >= 0, likes + dislikes)),
    }
    has_valid_dislikes = col("dislikes") >= 0
    votes = keyed.filter(col("_moment").isNotNull())
    votes = votes.select(
        "_moment.*",
        *(
            when(has_valid_dislikes, col(name)).alias(name)
            for name in ("likes", "dislikes")
        ),
    )
    minute_totals = votes.groupBy("channel_id", "published").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )

    prior_totals = {name: col(f"{name}_before").cast("double") for name in aggregates}
    history = with_running_totals(
        minute_totals, list(aggregates), ["published"], ["channel_id"]
    ).select(
        struct("channel_id", "published").alias("_moment"),
        col("videos_before").alias("channel_videos"),
        try_divide(prior_totals["dislikes"], prior_totals["videos"]).alias(
            "channel_avg_dislikes"
        ),
        try_divide(prior_totals["log_dislikes"], prior_totals["videos"]).alias(
            "channel_avg_log_dislikes"
        ),
        try_divide(prior_totals["likes"], prior_totals["votes"]).alias(
            "channel_reputation"
        ),
    )
    joined = skew_join(keyed.drop(*CHANNEL_FEATURES), history, "_moment", "left")
    return joined.drop("_moment").fillna({"channel_videos": 0})
