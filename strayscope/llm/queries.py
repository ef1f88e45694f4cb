"""Predefined jobs over a directory of corpus tables. Each applies one operator to an entire table.

| Table        | Columns                                    |
| ------------ | ------------------------------------------ |
| `documents`  | `doc_id`, `text`, `lang`, `source`         |
| `labels`     | `doc_id`, `quality` and `toxic` (0 or 1)   |
| `benchmark`  | `item_id`, `text`                          |
| `pages`      | `page_id`, `url`                           |
| `embeddings` | `vec_id`, `embedding`                      |
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    lit,
    lower,
    lpad,
    row_number,
)

from strayscope.llm.context_mixing import fit_context_mixing, score_texts
from strayscope.llm.decontamination import flag_contamination
from strayscope.llm.language import fit_language_model, identify_languages
from strayscope.llm.mixing import plan_mix
from strayscope.llm.neighbours import build_index, nearest_neighbours
from strayscope.llm.quality import fit_quality_model, quality_statistics, score_quality
from strayscope.llm.simhash import near_duplicate_groups
from strayscope.llm.token_dataset import read_token_dataset, write_token_dataset
from strayscope.llm.toxicity import (
    derive_weak_labels,
    fit_classifier_chain,
    score_toxicity,
)
from strayscope.llm.unigram import count_tokens, unigram_scores
from strayscope.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import materialize, new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# URL allow/block rules as (host, path, verdict).
URL_RULES = [
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(docs, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest cosine neighbours of each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.where("vec_id % 50 = 0"), 5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language. A third are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _fold(3) == 1
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's ``toxic`` flag, its probability as ``score``, and a probability per abuse category.

    The labels only cover overall toxicity, so the categories earlier in the classifier chain are
    trained on weak labels derived from keywords in the toxic documents.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labelled_df = docs.join(
        read_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id"
    )
    is_toxic = col("toxic") == 1
    weak_labels = derive_weak_labels(is_toxic)
    scored_df = score_toxicity(
        docs, fit_classifier_chain(labelled_df, {**weak_labels, "toxic": is_toxic})
    )
    prediction_exprs = "toxic_score >= 0.5 AS toxic", "toxic_score AS score"
    return scored_df.selectExpr(
        "doc_id", *prediction_exprs, *[f"{category}_score" for category in weak_labels]
    )


def tokenized_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to Arrow token files, then read them back to report each document's offset and checksum."""
    return export_tokens(
        read_table(spark, data_dir, "documents"), output_dir, tokenizer_dir
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context-mixing model and a word unigram baseline.

    A tenth of the documents are ``held_out`` from training.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", (_fold(10) == 0).alias("held_out")
    )
    train_df = docs.where("NOT held_out")
    counts = count_tokens(train_df)
    scored_df = unigram_scores(score_texts(docs, fit_context_mixing(train_df)), counts)
    train_tokens = lit(counts.n_tokens).cast("long").alias("train_tokens")
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "n_bytes",
        "bits_per_byte",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict. Unmatched pages are allowed.

    Any user name or port in the URL is kept as part of the host, for both matching and output.
    """
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules, bare_hosts=False).drop("url")


PAGE_VERDICTS_SQL = f"""
WITH rules (host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS u FROM pages),
urls AS (SELECT page_id, translate(u.host, '{ascii_uppercase}', '{ascii_lowercase}') AS host, u.path FROM parts)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, '{ALLOW}') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count taken from each document, and its source's target, in a ``cycling_weights`` mix."""
    docs = read_table(spark, data_dir, "documents")
    mix = plan_mix(docs, cycling_weights(docs))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, and classify it at a threshold of 0.3.

    A fifth of the documents are ``held_out`` from training.
    """
    docs = read_table(spark, data_dir, "documents")
    columns = (_fold(5) == 0).alias("held_out"), quality_statistics().alias(
        "statistics"
    )
    features = materialize(docs.select("doc_id", *columns))
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_quality_model(features.where("NOT held_out").join(labels, "doc_id"))
    return score_quality(features, model, threshold=0.3).drop("statistics")


def cycling_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return docs.select("source").distinct().withColumn("weight", position % 3 + 1)


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token dataset and read it back, returning ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a new scratch directory, and ``tokenizer_dir`` to the ``TOKENIZER_DIR``
    environment variable.
    """
    spark = docs.sparkSession
    dataset_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_dataset(docs, dataset_dir, tokenizer_file, END_ID)
    tokenized_df = read_token_dataset(spark, dataset_dir, packed=True)
    return tokenized_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
