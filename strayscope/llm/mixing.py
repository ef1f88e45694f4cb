"""Mix data sources to target weights using built-in SQL functions.

Each source's documents are put in a seeded random order, concatenated and split into blocks with
equal word counts. Blocks are allocated by Sainte-Laguë apportionment, which gives each output shard
an integer quota per source. Each source fills its quotas sequentially from a seeded starting block,
wrapping around as needed. As a result, no word is repeated until a full epoch is complete, and at
most two documents per source are partially sampled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftright,
    struct,
)

from strayscope.functions.expressions import aggregate, double, is_finite, with_columns
from strayscope.llm.apportionment import allocate_capped_targets, apportion_by_shard
from strayscope.llm.columns import (
    left_join_on_key,
    column,
    row_key,
    unique_column_name,
    text_column,
)
from strayscope.operators.lookup import repartition_by_key
from strayscope.session import get_shuffle_partitions
from strayscope.settings import SEED
from strayscope.sources.workspace import materialize

# Words are delimited by ASCII whitespace.
_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix that samples ``total_share`` of all words, with at most ``max_epochs`` passes per source.

    Blocks contain ``block_words`` words, or fewer if sources would otherwise average fewer than
    ``blocks_per_source`` blocks. Each shard contains ``shard_blocks`` blocks.
    """

    total_share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1_024
    blocks_per_source: int = 1_000
    shard_blocks: int = 8_192
    seed: int = SEED


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    * ``quotas``: ``n_blocks`` per ``source`` and ``shard``.
    * ``placements``: the segments in each ``shard``, as ``n_words`` words of a ``doc_id`` starting at
      the zero-based ``first_word``, with their ``source``, ``block`` and ``epoch``.
    * ``documents``: each row's ``key``, ``doc_id``, ``source`` and ``size``, its source's ``source_size``
      and ``target``, and ``taken``, the number of words sampled from the row including repeats.
    """

    quotas: DataFrame
    placements: DataFrame
    documents: DataFrame
    key: Column

    def select_documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows unchanged, each repeated as many times as the plan specifies.

        Texts are not truncated: a partial sample counts as a copy if it covers at least half of the
        document. Copies are split evenly among exact duplicate rows.
        """
        count_col = unique_column_name(docs, "_n_copies")
        copy_counts = aggregate(
            self.documents.where("size > 0"),
            ["key"],
            {count_col: "int(round(avg(taken / size)))"},
        )
        with_counts = left_join_on_key(
            docs, self.key, copy_counts.where(col(count_col) > 0)
        )
        return with_counts.withColumn(
            count_col, explode(array_repeat(lit(0), col(count_col)))
        ).drop(count_col)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    rules: MixConfig = MixConfig(),
) -> MixPlan:
    """Plan a mix of the sources according to ``weights (source, weight)``. Sizes are in words.

    Null is treated as a regular source. Sources without a positive, finite weight are not sampled, and
    a source with multiple weights uses the largest. Each row is a document, even if it is a duplicate
    or has a null id. Documents with no words are never sampled. The plan depends on the seed, but not
    on row order or partitioning. Texts are read once and never shuffled.
    """
    key = row_key(doc_id, text, source)
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            _source_join_key(source),
            regexp_count(text_column(text), lit(_WORD)).cast("long").alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    # Split the random order into range buckets (``lot``) to distribute a source of any size across all tasks.
    bucket_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    hashed_docs = with_columns(doc_sizes, {"turn": f"xxhash64(key, {rules.seed})"})
    hashed_docs = hashed_docs.withColumn("lot", shiftright("turn", 64 - bucket_bits))
    buckets = aggregate(hashed_docs, ["party", "lot"], {"lot_size": "sum(size)"})
    sources = materialize(_compute_source_targets(doc_sizes, weights, rules))
    buckets = with_columns(
        buckets,
        {
            "lot_start": "sum(lot_size) OVER (PARTITION BY party ORDER BY lot) - lot_size"
        },
    )
    bucketed_docs = hashed_docs.join(buckets.join(sources, "party"), ["party", "lot"])

    quotas = apportion_by_shard(sources, rules.shard_blocks)
    # Force a sort-merge join: blocks grow with the corpus, but Spark would estimate their size from
    # the small sources table and broadcast them.
    placements = _split_docs_by_block(bucketed_docs).join(
        _sample_blocks(quotas, sources, rules.seed).hint("merge"), ["party", "block"]
    )
    sampled_counts = aggregate(placements, ["row"], {"taken": "sum(n_words)"})
    id_exprs = "key.id AS doc_id", "party.source AS source"
    return MixPlan(
        quotas.selectExpr("shard", "party.source AS source", "quota AS n_blocks"),
        placements.selectExpr(
            "shard", *id_exprs, "block", "epoch", "first_word", "n_words"
        ),
        bucketed_docs.join(sampled_counts, "row", "left").selectExpr(
            "key",
            *id_exprs,
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
        ),
        key,
    )


def _source_join_key(source: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(column(source).alias("source")).alias("party")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, rules: MixConfig
) -> DataFrame:
    """Compute each source's size, target and block count. ``votes`` is the target measured in blocks."""
    source_sizes = aggregate(
        doc_sizes,
        ["party"],
        {"source_size": "sum(size)", "cap": f"sum(size) * {rules.max_epochs}"},
    )
    finite_weights = weights.select(
        _source_join_key("source"), col("weight").cast("double")
    ).where(is_finite("weight"))
    source_weights = aggregate(finite_weights, ["party"], {"weight": "max(weight)"})
    total_target = f"sum(source_size) OVER () * {double(rules.total_share)}"
    targets = allocate_capped_targets(
        source_sizes.join(source_weights, "party", "left"), total_target
    )
    max_block_words = (
        f"floor(round(avg(target) OVER (), 3) / {rules.blocks_per_source})"
    )
    with_block_size = with_columns(
        targets,
        {"block_words": f"least({rules.block_words}, greatest({max_block_words}, 1))"},
    )
    with_block_count = with_columns(
        with_block_size, {"n_blocks": "ceil(source_size / block_words)"}
    )
    apportionment_inputs = {
        "votes": "try_divide(target, source_size) * n_blocks",
        "max_seats": f"n_blocks * {rules.max_epochs}",
    }
    return with_columns(with_block_count, apportionment_inputs)


def _split_docs_by_block(bucketed_docs: DataFrame) -> DataFrame:
    """Split documents at block boundaries, returning one row per document and block."""
    start = "lot_start + sum(size) OVER (PARTITION BY party, lot ORDER BY turn, key, row) - size"
    with_offsets = with_columns(bucketed_docs.where("size > 0"), {"start": start})
    segments = with_columns(
        with_offsets,
        {
            "block": "explode(sequence(start DIV block_words, (start + size - 1) DIV block_words))"
        },
    )
    first_word = "greatest(block * block_words - start, 0)"
    n_words = f"least((block + 1) * block_words - start, size) - {first_word}"
    return segments.selectExpr(
        "party",
        "block",
        "row",
        "key",
        f"{first_word} AS first_word",
        f"{n_words} AS n_words",
    )


def _sample_blocks(quotas: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Select the blocks that fill each source's quota in each shard."""
    repartitioned = repartition_by_key(
        quotas.join(sources.select("party", "n_blocks"), "party"), ["party", "shard"]
    )
    draws = with_columns(
        repartitioned,
        {"draw": "explode(sequence(seats_before, seats_before + quota - 1))"},
    )
    block = f"(pmod(xxhash64(party, {seed}), n_blocks) + draw) % n_blocks"
    return draws.selectExpr(
        "party", f"{block} AS block", "shard", "int(draw DIV n_blocks) AS epoch"
    )
