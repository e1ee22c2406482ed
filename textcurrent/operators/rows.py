"""Row identity helpers for the export tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POST_KEY = ["source_file", "line_no"]


def distinct_posts(posts: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per (source_file, line_no) with the given columns.

    Rows equal in file and record number are copies of one record, so keeping any one of
    them is exact. Derived columns are computed before the de-duplicating shuffle, which
    then moves only the keys and the columns the caller asked for.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return posts.select(*[F.col(k) for k in POST_KEY], *cols).dropDuplicates(POST_KEY)


def trimmed_id(post_id: Column | str) -> Column:
    """The post id without surrounding spaces; NULL stays NULL."""
    c = F.col(post_id) if isinstance(post_id, str) else post_id
    return F.trim(c)


def user_key(user_name: Column | str) -> Column:
    c = F.col(user_name) if isinstance(user_name, str) else user_name
    return F.lower(c)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrived in fewer partitions than the cluster has task slots.

    CPU-heavy row work (tokenising, regular expressions) should use every slot. A large
    input already arrives in many splits and is returned unchanged, so this never adds a
    shuffle to a big job.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
