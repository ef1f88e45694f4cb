"""Near-duplicate detection with SimHash (Charikar, 2002).

Texts with similar shingles get fingerprints that differ in only a few bits.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from strayscope.llm.columns import left_join_sparse, column, row_key, unique_column_name
from strayscope.llm.components import component_roots
from strayscope.llm.pigeonhole import find_hamming_edges
from strayscope.llm.ragged import RaggedArray, lengths_to_offsets, ranges
from strayscope.llm.tasks import map_text_to_columns
from strayscope.llm.text import TextBatch, hash_strings
from strayscope.operators.lookup import salted_join
from strayscope.sources.workspace import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def shingle_hashes(texts: TextBatch, shingle_words: int) -> RaggedArray:
    """Hash each text's space-joined word shingles with XXH64. A text with too few words forms a single shingle."""
    words = texts.lower_ascii().words()
    n_words = words.starts.lengths
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    widths = np.minimum(n_words, shingle_words).repeat(n_shingles)
    tokens = words.spellings.strings().take(
        ranges(ranges(words.starts.offsets[:-1], n_shingles), widths)
    )
    shingles = pa.LargeListArray.from_arrays(lengths_to_offsets(widths), tokens)
    return RaggedArray(
        hash_strings(pc.binary_join(shingles, pa.scalar(" ", pa.large_string()))),
        lengths_to_offsets(n_shingles),
    )


def majority_bits(hashes: RaggedArray) -> np.ndarray:
    """Return a signed integer per row with the bits that are set in more than half of its hashes."""
    bin_offsets = hashes.owners * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(hashes)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > hashes.lengths[:, None], bitorder="little"
    ).view("<i8")


def fingerprint(text: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the ASCII-lowercased text. Texts with no words hash to 0."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, got {shingle_words}")
    return map_text_to_columns(
        text,
        lambda texts: [majority_bits(shingle_hashes(texts, shingle_words))],
        "bits long",
    )["bits"]


def near_duplicate_groups(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts with no words share fingerprint 0 and hence a component.
    Each input row produces one output row, including duplicates. Rows with a null id still form edges
    but never supply the ``component_id``, which is null if all ids in the component are null.
    """
    fingerprints = materialize(
        docs.select(
            column(doc_id).alias("id"),
            fingerprint(text, shingle_words).alias("fingerprint"),
        )
    )
    return _with_component_min_id(fingerprints, max_distance).selectExpr(
        "id AS doc_id", "fingerprint", "least_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each ``near_duplicate_groups`` component, unchanged.

    If that row has duplicates, exactly one copy is kept.
    """
    sort_key = struct(
        column(doc_id).isNull().alias("nameless"), row_key(doc_id, text).alias("key")
    )
    fingerprints = materialize(
        docs.select(
            sort_key.alias("id"), fingerprint(text, shingle_words).alias("fingerprint")
        )
    )
    canonical_col = unique_column_name(docs, "_leads")
    canonical_flags = _with_component_min_id(fingerprints, max_distance).select(
        "id.key", (col("id") == col("least_id")).alias(canonical_col)
    )
    duplicate_keys = (
        canonical_flags.groupBy("key", canonical_col)
        .count()
        .where(~col(canonical_col) | (col("count") > 1))
        .drop("count")
    )
    flagged_df = left_join_sparse(docs, row_key(doc_id, text), duplicate_keys)
    deduplicated_df = flagged_df.where(col(canonical_col)).dropDuplicates(
        [doc_id, text]
    )
    return (
        flagged_df.where(col(canonical_col).isNull())
        .union(deduplicated_df)
        .drop(canonical_col)
    )


def _with_component_min_id(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add the component's minimum id to each ``(id, fingerprint)`` row as ``least_id``.

    Fingerprints are deduplicated before the search.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("id"))
    )
    roots = component_roots(find_hamming_edges(nodes, max_distance)).withColumnRenamed(
        "node", "fingerprint"
    )
    nodes_with_root = materialize(
        nodes.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    min_ids = nodes_with_root.groupBy("root").agg(F.min("id").alias("least_id"))
    components = salted_join(nodes_with_root.drop("id"), min_ids, ["root"]).drop("root")
    return salted_join(fingerprints, components, ["fingerprint"])
