"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are a text's words, its word families and the
predicted probabilities of the preceding categories. Training uses out-of-fold probabilities, so
later models weight them according to how well they generalize to unseen text.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, pmod, struct, when, xxhash64

from strayscope.functions.expressions import quote
from strayscope.llm.columns import text_column
from strayscope.llm.ragged import RaggedArray
from strayscope.llm.samples import balanced_sample
from strayscope.llm.sparse_logistic import LinearModel, fit_linear
from strayscope.llm.tasks import map_text_to_columns
from strayscope.llm.terms import WordLists, extract_terms
from strayscope.llm.text import TextBatch
from strayscope.settings import SEED

# English keywords that indicate the abuse category of a text already labelled toxic.
CATEGORY_KEYWORDS = {
    "insult": "clown dumb fool idiot imbecile jerk loser moron stupid".split(),
    "contempt": "disgusting filth garbage pathetic scum trash vermin vile worthless".split(),
    "threat": "beat destroy die hurt kill murder shoot stab strangle".split(),
}

_N_FOLDS = 4


@dataclass(frozen=True)
class ClassifierChain:
    """One linear model per category, in order. Each uses at most a few thousand of the sorted hashes in ``terms``."""

    links: dict[str, LinearModel]
    terms: np.ndarray
    word_lists: WordLists

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return predicted probabilities, with one row per category and one column per text."""
        term_hashes = extract_terms(texts, self.word_lists, self.terms)
        features = RaggedArray(
            np.searchsorted(self.terms, term_hashes.values), term_hashes.offsets
        )
        probs = np.zeros((0, len(texts)))
        for model in self.links.values():
            probs = np.vstack(
                [probs, model.probabilities(features, len(self.terms), probs)]
            )
        return probs


def derive_weak_labels(
    is_toxic: Column, text: str = "text", keywords: WordLists = CATEGORY_KEYWORDS
) -> dict[str, Column]:
    """Derive weak category labels from an overall label: true if the text is toxic and contains a category keyword."""
    patterns = {
        name: r"(?iu)\b(?:" + "|".join(rf"\Q{word}\E" for word in words) + r")\b"
        for name, words in keywords.items()
    }
    return {
        name: when(is_toxic, text_column(text).rlike(regex)).otherwise(is_toxic)
        for name, regex in patterns.items()
    }


def fit_classifier_chain(
    docs: DataFrame,
    categories: Mapping[str, Column],
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    word_lists: WordLists = CATEGORY_KEYWORDS,
    max_rows: int = 12_000,
    max_entries: int = 8_000_000,
    seed: int = SEED,
) -> ClassifierChain:
    """Fit one model per boolean label in ``categories``, in order. The last label is the overall toxicity label.

    Training uses at most ``max_rows`` documents, balanced on the overall label and reweighted to the true
    class proportions. Fewer are used if their distinct term counts sum to more than ``max_entries``.
    A null label excludes a row from that model; a null id or overall label excludes it from all. Rows are
    deduplicated by id, and identical texts share a fold. A category without examples is never predicted.
    ``word_lists`` only supplies candidate features, whose weights are learned from the labels.
    """
    label_cols = [label.cast("boolean") for label in categories.values()]
    payload = struct(
        text_column(text).alias("text"), array(*label_cols).alias("labels")
    )
    sample_df = balanced_sample(docs, doc_id, label_cols[-1], payload, max_rows, seed)
    features, hashes, table = _collect_terms(sample_df, word_lists, max_entries, seed)
    labels = (
        pc.list_flatten(table["labels"])
        .cast(pa.int8())
        .fill_null(-1)
        .to_numpy()
        .reshape(-1, len(label_cols))
        .T
    )
    weights = table["stratum_size"].to_numpy() / np.bincount(labels[-1])[labels[-1]]
    weights /= weights.min(initial=np.inf)
    models = fit_chain_models(
        features, len(hashes), labels, weights, table["fold"].to_numpy()
    )

    used_terms = np.unique(np.concatenate([hashes[model.terms] for model in models]))
    reindexed_models = [
        replace(model, terms=np.searchsorted(used_terms, hashes[model.terms]))
        for model in models
    ]
    return ClassifierChain(
        dict(zip(categories, reindexed_models, strict=True)), used_terms, word_lists
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, *, text: str = "text"
) -> DataFrame:
    """Add each category's probability as ``<category>_score``.

    Rows, including duplicates, are scored independently without a shuffle. An empty text gets the
    same score as any text containing none of the model's terms.
    """
    schema = ", ".join(f"{quote(f'{name}_score')} double" for name in chain.links)
    return docs.withColumns(map_text_to_columns(text, chain.probabilities, schema))


def fit_chain_models(
    features: RaggedArray,
    n_terms: int,
    labels: np.ndarray,
    weights: np.ndarray,
    folds: np.ndarray,
) -> list[LinearModel]:
    """Fit each model in the chain using the out-of-fold probabilities of the preceding models.

    ``labels`` has one row per category, with 1 for positive, 0 for negative and -1 for unknown.
    """
    models = []
    prev_probs = np.zeros((0, len(features)))
    for category_labels in labels:
        targets = category_labels == 1
        sample_weights = weights * (category_labels >= 0)
        models.append(
            fit_linear(features, n_terms, prev_probs, targets, sample_weights)
        )
        if len(models) < len(labels):
            oof_probs = np.zeros(len(features))
            for holdout in (folds == fold for fold in range(_N_FOLDS)):
                model = fit_linear(
                    features, n_terms, prev_probs, targets, sample_weights * ~holdout
                )
                oof_probs[holdout] = model.probabilities(
                    features.take(np.flatnonzero(holdout)),
                    n_terms,
                    prev_probs[:, holdout],
                )
            prev_probs = np.vstack([prev_probs, oof_probs])
    return models


def _collect_terms(
    sample_df: DataFrame, word_lists: WordLists, max_entries: int, seed: int
) -> tuple[RaggedArray, np.ndarray, pa.Table]:
    """Collect the first sample rows within ``max_entries``, returning term indices, term hashes and other columns."""
    terms = map_text_to_columns(
        "text",
        lambda texts: [extract_terms(texts, word_lists).lists()],
        "terms array<int>",
    )["terms"]
    sample_df = sample_df.withColumns(
        {"terms": terms, "fold": pmod(xxhash64("text", lit(seed)), _N_FOLDS)}
    )
    cumulative_df = sample_df.selectExpr(
        "* EXCEPT (text)", "sum(size(terms)) OVER (ORDER BY draw) AS n_entries"
    )
    table = cumulative_df.where(col("n_entries") <= max_entries).toArrow()
    hashes = RaggedArray.of_lists(table["terms"].combine_chunks())
    encoded = pa.array(hashes.values).dictionary_encode()
    return (
        RaggedArray(encoded.indices.to_numpy(), hashes.offsets),
        encoded.dictionary.to_numpy(),
        table.drop(["terms"]),
    )
