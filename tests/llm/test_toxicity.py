import numpy as np
import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from strayscope.llm import queries, toxicity
from strayscope.llm.ragged import RaggedArray
from strayscope.llm.sparse_logistic import fit_linear
from strayscope.llm.toxicity import (
    derive_weak_labels,
    fit_classifier_chain,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)
from tests.tables import run_sql, to_pandas

# Made-up words that stand in for toxic terms in these tests.
JEERS = ["blorg", "snarfle", "grubbin"]
THREATS = ["zappo", "kronch"]
CATEGORIES = ("jeer", "threat", "toxic")


def make_labelled_docs(spark, seeds):
    jeer = [seed % 5 == 0 for seed in seeds]
    threat = [seed % 7 == 0 for seed in seeds]
    texts = [
        f"{generate_text('ka', 5 + seed % 90, seed)} {JEERS[seed % 3] * is_jeer}, {THREATS[seed % 2].upper() * is_threat}!"
        for seed, is_jeer, is_threat in zip(seeds, jeer, threat, strict=True)
    ]
    return with_conflicting_columns(
        documents(
            spark,
            texts,
            seeds,
            jeer=jeer,
            threat=threat,
            toxic=np.logical_or(jeer, threat),
        )
    )


def fit(docs_df, **options):
    return fit_classifier_chain(
        docs_df, {name: col(name) for name in CATEGORIES}, **options
    )


@pytest.fixture(scope="module")
def chain(spark):
    docs_df = make_labelled_docs(spark, range(700))
    columns_with_nulls = {
        name: when(col("doc_id") % 23 != i, col(name))
        for i, name in enumerate([*CATEGORIES, "doc_id"])
    }
    return fit(docs_df.union(docs_df).withColumns(columns_with_nulls))


def test_predicts_categories_for_unseen_texts(spark, chain):
    scored_pdf = to_pandas(
        score_toxicity(make_labelled_docs(spark, range(1000, 1300)), chain)
    )
    for name in CATEGORIES:
        assert (scored_pdf[f"{name}_score"] >= 0.5).tolist() == scored_pdf[
            name
        ].tolist()


def test_final_classifier_uses_earlier_predictions(chain):
    assert [len(model.dense_weights) for model in chain.links.values()] == [1, 2, 3]
    assert (chain.links["toxic"].dense_weights[1:] > 0.5).all()


def test_later_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    folds = np.arange(400) % 4
    labels = np.arange(400) % 5 == 0
    # Positive rows contain a term unique to their fold, so it cannot be learned from the other folds.
    term_ids = RaggedArray(np.where(labels, folds, 4), np.arange(401))
    dense_inputs = []
    monkeypatch.setattr(
        toxicity,
        "fit_linear",
        lambda *args: dense_inputs.append(args[2]) or fit_linear(*args),
    )
    first_model, _ = toxicity.fit_chain_models(
        term_ids, 5, np.stack([labels, labels]).astype(int), np.ones(400), folds
    )
    assert (
        first_model.probabilities(term_ids, 5, dense_inputs[0])[labels].min() > 0.9
        and dense_inputs[-1].max() < 0.1
    )


def test_word_list_features_generalize_to_unseen_words(spark):
    toxic_words = [f"{letter}urgle" for letter in "abcdefghijklmnopqrstu"]
    labels = [seed % 5 == 0 for seed in range(300)]
    texts = [
        f"{generate_text('ka', 30, seed)} {toxic_words[seed // 5 % 20] if is_toxic else 'plum'}"
        for seed, is_toxic in enumerate(labels)
    ]
    word_lists = {"rude": toxic_words, "fruit": ["plum", "pear"]}
    chain = fit_classifier_chain(
        documents(spark, texts, toxic=labels),
        {"toxic": col("toxic")},
        word_lists=word_lists,
    )
    scores = collect_sorted_rows(
        score_toxicity(documents(spark, [toxic_words[-1], "plum pear"]), chain),
        "doc_id",
        "toxic_score",
    )
    assert [score >= 0.5 for _, score in scores] == [True, False]


def test_detects_stem_that_is_toxic_only_when_repeated(spark):
    def make_docs(seeds):
        labels = [seed % 4 == 0 for seed in seeds]
        suffix_lists = [
            generate_text("öl", 5 if is_toxic else 1, seed).split()
            for seed, is_toxic in zip(seeds, labels, strict=True)
        ]
        texts = [
            " grubbin".join([generate_text("ka", 80, seed), *suffixes])
            for seed, suffixes in zip(seeds, suffix_lists, strict=True)
        ]
        return documents(spark, texts, toxic=labels)

    chain = fit_classifier_chain(make_docs(range(200)), {"toxic": col("toxic")})
    scored_pdf = to_pandas(score_toxicity(make_docs(range(200, 300)), chain))
    assert (scored_pdf.toxic_score >= 0.5).tolist() == scored_pdf.toxic.tolist()

    clean_text = lit(generate_text("ka", 20_000, 0))
    padded_df = make_docs(range(200, 208)).withColumn(
        "text", concat_ws(" ", clean_text, "text", clean_text)
    )
    scored_pdf = to_pandas(score_toxicity(padded_df, chain))
    assert (scored_pdf.toxic_score >= 0.5).tolist() == scored_pdf.toxic.tolist()


def test_scores_edge_case_rows(spark, chain):
    long_text = generate_text("ka", 400_000, 0)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} blorg", "Blorg!", "Blorg!"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(10), None, None])
    )
    scores = collect_sorted_rows(
        score_toxicity(docs_df, chain), "doc_id", "toxic_score"
    )
    assert [score >= 0.5 for _, score in scores] == [False] * 9 + [True] * 3
    assert score_toxicity(docs_df.limit(0), chain).collect() == []


@pytest.mark.parametrize(
    ("seeds", "options"),
    [([1, 2, 3], {}), ([5], {"max_rows": 0}), (range(99), {"max_entries": 1})],
)
def test_predicts_non_toxic_without_positive_examples(spark, seeds, options):
    chain = fit(make_labelled_docs(spark, seeds), **options)
    assert score_toxicity(documents(spark, ["blorg"]), chain).first().toxic_score < 0.05


def test_weak_labels_apply_keywords_only_to_toxic_texts(spark):
    docs_df = documents(
        spark,
        ["You FOOL.", "foolproof", "a fool", "a fool", None],
        toxic=[True, True, False, None, True],
    )
    labelled_df = docs_df.withColumns(derive_weak_labels(col("toxic")))
    assert [
        label for _, label in collect_sorted_rows(labelled_df, "doc_id", "insult")
    ] == [True, False, False, None, False]


def test_holdout_false_positive_rate_and_recall_meet_thresholds(
    spark, medium_dir, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labels_df.where("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    result_pdf = to_pandas(queries.document_toxicity(spark, str(tmp_path)))
    holdout_pdf = result_pdf.merge(
        to_pandas(labels_df.where("doc_id % 3 = 0")),
        on="doc_id",
        suffixes=("", "_label"),
    )
    assert len(result_pdf) == run_sql(medium_dir, "FROM documents").num_rows
    false_positive_rate, recall = holdout_pdf.groupby("toxic_label").toxic.mean()
    assert false_positive_rate < 0.02 and recall > 0.5
