"""Pipeline that converts raw documents into token files for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve the columns of ``docs``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from strayscope.llm.decontamination import drop_contaminated
from strayscope.llm.language import fit_language_model, filter_by_language_score
from strayscope.llm.mixing import plan_mix
from strayscope.llm.queries import cycling_weights, export_tokens
from strayscope.llm.simhash import drop_near_duplicates
from strayscope.session import build_session
from strayscope.sources.tables import read_table
from strayscope.sources.workspace import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or in which no learned language accounts for half of the words."""
    return filter_by_language_score(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate group (SimHash over 3-word shingles, Hamming distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times, with its original id."""
    return plan_mix(docs, cycling_weights(docs)).select_documents(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write Arrow token files (default: a new temp directory) and return each document's location and checksum."""
    return export_tokens(docs, output_dir)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (_, write) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(
        write(spark, docs, sf_dir, output_dir)
        if output_dir
        else write(spark, docs, sf_dir)
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token files for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder of the tables documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the token files"
    )
    args = parser.parse_args(argv)
    manifest_df = run(build_session(), args.data, args.output)
    n_docs, n_tokens = manifest_df.selectExpr(
        "count(*)", "coalesce(sum(n_tokens), 0)"
    ).first()
    print(f"wrote {n_docs} documents with {n_tokens} tokens to {args.output}")


if __name__ == "__main__":
    main()
