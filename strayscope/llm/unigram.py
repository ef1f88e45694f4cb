"""An additively smoothed word unigram model with exact counts, the baseline for stronger language models."""

from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    when,
)

from strayscope.llm.columns import unique_column_name
from strayscope.llm.tasks import flat_map_texts, share, map_text_to_columns
from strayscope.llm.text import TextBatch
from strayscope.operators.lookup import salted_join
from strayscope.sources.workspace import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END = ""

_SLICE_BYTES = 4 << 20
_MAX_COMMON_WORD_LENGTH = 48


@dataclass(frozen=True)
class TokenCounts:
    """Corpus token frequencies. ``counts`` stays distributed and holds each distinct ``token`` with its count ``n``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_texts: int


def count_tokens(docs: DataFrame, *, text: str = "text") -> TokenCounts:
    """Count ASCII-lowercased words across all texts, plus one end token per text. Rows are not deduplicated."""

    def count_batch(texts: TextBatch) -> tuple:
        word_ids, vocabulary = texts.lower_ascii().words().encoded()
        words = TextBatch.of(vocabulary)
        words_with_end = TextBatch(
            words.values, np.append(words.offsets, words.offsets[-1])
        )
        return words_with_end.strings(), np.append(
            np.bincount(word_ids.values), len(texts)
        )

    partial_counts_df = flat_map_texts(
        docs, text, count_batch, "token string, n long", _SLICE_BYTES
    )
    counts_df = materialize(
        partial_counts_df.groupBy("token").agg(F.sum("n").alias("n"))
    )
    totals = counts_df.agg(
        F.sum("n"), F.count("*"), F.sum(when(col("token") == END, col("n")))
    ).first()
    return TokenCounts(counts_df, *(total or 0 for total in totals))


def unigram_scores(
    docs: DataFrame,
    model: TokenCounts,
    *,
    text: str = "text",
    smoothing: float = 0.1,
    n_common: int = 400_000,
) -> DataFrame:
    """Replace the text column with ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``base_score``.

    The score is the sum of ``log10((count + smoothing) / (n_tokens + smoothing * (n_distinct + 1)))``
    over the words and the end token. Rows, including duplicates, are scored independently.

    The ``n_common`` most frequent short words are broadcast for a map-side lookup. Only the remaining
    words are joined to the counts, with frequent keys salted to avoid skew. The result does not
    depend on ``n_common``.
    """
    is_short = octet_length("token") <= _MAX_COMMON_WORD_LENGTH
    is_common = is_short & (
        col("n") > _count_at_rank(model.counts.where(is_short), n_common + 1)
    )
    broadcast = share(docs.sparkSession, model.counts.where(is_common).toArrow())

    def score_common_words(texts: TextBatch) -> tuple:
        word_ids, vocabulary = texts.lower_ascii().words().encoded()
        counts = (
            broadcast.value["n"]
            .take(pc.index_in(vocabulary, broadcast.value["token"]))
            .fill_null(0)
            .to_numpy()
        )
        rare_ids = word_ids.where((counts == 0)[word_ids.values])
        gain = word_ids.sums(np.log10(1 + counts / smoothing)[word_ids.values])
        return word_ids.lengths, gain, rare_ids.lists(vocabulary)

    common_col, id_col, rare_col = (
        unique_column_name(docs, name) for name in ("_common", "_row", "_rare")
    )
    fields = map_text_to_columns(
        text,
        score_common_words,
        "n_words long, gain double, rare array<string>",
        _SLICE_BYTES,
    )
    common_stats = struct(*[value.alias(name) for name, value in fields.items()])
    scored_df = materialize(
        docs.withColumn(common_col, common_stats)
        .drop(text)
        .withColumn(id_col, monotonically_increasing_id())
    )

    rare_counts_df = model.counts.where(~is_common).withColumn("n_points", col("n"))
    rare_words_df = salted_join(
        scored_df.select(id_col, explode(col(common_col)["rare"]).alias("token")),
        rare_counts_df,
        ["token"],
    )
    rare_stats = struct(
        F.count("*").alias("n_known"),
        F.sum(F.log10(1 + col("n") / smoothing)).alias("gain"),
    )
    joined_df = scored_df.join(
        rare_words_df.groupBy(id_col).agg(rare_stats.alias(rare_col)), id_col, "left"
    )

    n_tokens = col(common_col)["n_words"] + 1
    n_common_words = col(common_col)["n_words"] - size(col(common_col)["rare"])
    gain = (
        col(common_col)["gain"]
        + coalesce(col(rare_col)["gain"], lit(0.0))
        + log10(1 + model.n_texts / smoothing)
    )
    oov_log_prob = log10(
        smoothing / (model.n_tokens + smoothing * (model.n_distinct + 1))
    )
    output_cols = {
        "n_tokens": n_tokens,
        "n_known": n_common_words
        + coalesce(col(rare_col)["n_known"], lit(0))
        + int(model.n_texts > 0),
        "base_score": n_tokens * oov_log_prob + gain,
    }
    return joined_df.withColumns(output_cols).drop(common_col, id_col, rare_col)


def _count_at_rank(counts_df: DataFrame, rank: int) -> int:
    """Return the count of the token at the given frequency rank, or 0 if there are fewer distinct tokens.

    Collects a histogram of the counts, which is small: ``N`` tokens have fewer than ``sqrt(2 * N)`` distinct counts.
    """
    for count, n_tokens in (
        counts_df.groupBy("n").count().orderBy(desc("n")).limit(rank).collect()
    ):
        rank -= n_tokens
        if rank <= 0:
            return count
    return 0
