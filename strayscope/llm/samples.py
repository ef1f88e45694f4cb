"""Bounded, deterministic samples of labelled rows for training classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from strayscope.llm.columns import column, unique_column_name
from strayscope.operators.lookup import lookup_join, materialise, repartition_by_key


def balanced_sample(
    df: DataFrame,
    doc_id: str,
    stratum: Column,
    content: Column,
    max_rows: int,
    seed: int,
) -> DataFrame:
    """Sample at most ``max_rows`` rows, balanced across strata as far as their sizes allow.

    The result contains the fields of the ``content`` struct, ``stratum_size`` and ``draw``. When sorted
    by ``draw``, any prefix is also a balanced sample. Ids are sampled by hash before any content is
    read, so the text of unsampled rows is never shuffled. Rows with a null id or stratum are dropped,
    and rows are deduplicated by id, keeping the minimum ``content``.
    """
    ids = (
        df.select(column(doc_id).alias("id"), stratum.alias("stratum"))
        .dropna()
        .distinct()
    )
    stratum_sizes = ids.groupBy("stratum").agg(count("*").alias("stratum_size"))
    sort_key = shiftrightunsigned(xxhash64("id", lit(seed)), 1).cast("double") * col(
        "stratum_size"
    )
    candidates = lookup_join(ids, stratum_sizes, ["stratum"]).select(
        sort_key.alias("draw"), "id", "stratum_size"
    )
    sampled_ids = materialise(candidates.orderBy("draw", "id").limit(max_rows))
    join_key = unique_column_name(df, "_wanted")
    # Unlike an inner join, a semi join is pushed down below any upstream join in ``df``.
    sampled_df = df.join(
        broadcast(sampled_ids.select(col("id").alias(join_key))),
        column(doc_id) == col(join_key),
        "semi",
    )
    content_df = sampled_df.where(stratum.isNotNull()).select(
        column(doc_id).alias("id"), content.alias("content")
    )
    deduplicated_df = (
        repartition_by_key(content_df, ["id"])
        .groupBy("id")
        .agg(F.min("content").alias("content"))
    )
    return deduplicated_df.join(broadcast(sampled_ids), "id").select(
        "content.*", "stratum_size", "draw"
    )
