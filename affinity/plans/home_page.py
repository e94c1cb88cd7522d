"""What a home page shows: the most watched unseen videos of each recommended category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.keys import norm_item, norm_user
from affinity.operators.catalog import first_unseen, ranked_within
from affinity.storage import stored

USER, ITEM = "hash_watcher_id", "category_name"


def videos_to_watch(recommended: DataFrame, log: DataFrame, videos: DataFrame, k: int = 5) -> DataFrame:
    """Per watcher and recommended category the ``k`` videos with the most watchers that this watcher hasn't
    watched; ties go to the smaller id. ``recommended`` has a watcher's categories with their ``rank``."""
    recommended = stored(recommended, "recommended")  # used three times below, and costly to compute
    watched = stored(log.where(F.col(USER).isNotNull() & (norm_user(USER) != "") & F.col("video_id").isNotNull())
                     .select(norm_user(USER).alias(USER), "video_id").distinct(), "watched-videos")
    popular = watched.groupBy("video_id").agg(F.count("*").alias("n_watchers"))
    listed = (videos.select("video_id", "title", norm_item(ITEM).alias(ITEM)).where(F.col(ITEM).isNotNull())
              .join(recommended.select(ITEM).distinct(), ITEM, "left_semi").join(popular, "video_id"))
    ranked = stored(ranked_within(listed, ITEM, [F.col("n_watchers").desc(), F.col("video_id").asc()]), "ranked-videos")
    wanted = recommended.select(USER, ITEM, F.col("rank").alias("category_rank"))
    return first_unseen(wanted, watched, ranked, USER, ITEM, "video_id", k).select(
        USER, "category_rank", F.col("rank").alias("video_rank"), ITEM, "video_id", "title", "n_watchers")
