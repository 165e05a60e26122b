"""Toxicity scoring with weak supervision (Ratner et al., 2016).

1. Lexicon and regex labeling functions vote on every document in the corpus.
2. A label model uses the vote pattern counts to estimate the accuracy of each labeling function
   and the correlations between them.
3. A logistic regression on words and stems is trained on the label model's posteriors. It produces
   the final scores and also learns terms that no labeling function covers.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate
from understudy.llm.arrays import Ragged
from understudy.llm.documents import TEXT_BYTES
from understudy.llm.label_model import LabelModel
from understudy.llm.stages import materialize
from understudy.llm.tasks import Columns, map_texts, score_text_column
from understudy.llm.terms import TermMatches, Vocabulary, hash_words
from understudy.llm.training import (
    sample_labelled_docs,
    minimise_with_adam,
    sigmoid,
    sample_distinct_texts,
)
from understudy.llm.voters import LEXICONS, PATTERNS, LabelingFunctions, induce_lexicons

# Bounds the number of distinct vote patterns, the label model's only input from the corpus.
MAX_LABELING_FUNCTIONS = 24
# With no toxic labels, this prior weight on the lexicons anchors the latent label to toxicity.
LEXICON_PRIOR_WEIGHT = 0.25

TRAINING_STEPS = 400
LEARNING_RATE = 0.3
# L1 penalty, in nats per unit of weight. Keeps the weights of redundant terms at 0.
SPARSITY_PENALTY = 0.3

_INITIAL_BIAS = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    vocabulary: Vocabulary
    weights: np.ndarray
    length_weight: float
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], replacing any existing column with that name.

        The score depends only on the full, untruncated text, so duplicate rows get the same score.
        Null and empty texts score like any short text with no vocabulary terms.
        """
        return docs.withColumn("score", score_text_column(self._probabilities))

    def _probabilities(self, texts: Ragged) -> np.ndarray:
        term_ids, counts = self.vocabulary.find(texts)
        term_scores = term_ids.sums(self.weights[term_ids.values] * np.log2(1 + counts))
        return sigmoid(
            term_scores - self.length_weight * _length_feature(texts.sizes) + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_docs: int = 20_000,
) -> ToxicityModel:
    """Fit a model from the votes on all ``docs`` and any ``labels`` (``doc_id``, ``label``).

    Labels are used to induce additional lexicons and to anchor the label model; the table may be
    empty. See :func:`sample_labelled_docs` for null and duplicate handling. At most ``max_docs``
    labelled texts are used, each with its label as its posterior. The classifier is trained on
    these and up to ``max_docs`` other texts, using every term associated with toxicity in that
    sample as a feature. Raises an error if the label model does not converge.
    """
    labelled_docs = sample_labelled_docs(docs, labels, max_docs)
    hashed_lexicons = {name: hash_words(words) for name, words in lexicons.items()}
    labeling_functions = LabelingFunctions(
        hashed_lexicons | induce_lexicons(TermMatches.gather(labelled_docs)), patterns
    )
    if len(labeling_functions.names) > MAX_LABELING_FUNCTIONS:
        raise SettingsError(
            f"there may be {MAX_LABELING_FUNCTIONS} voters, the induced ones included"
        )
    label_model = _fit_label_model(docs, labelled_docs, labeling_functions)

    posterior = score_text_column(
        lambda texts: label_model.posterior(labeling_functions.vote(texts))
    )
    labelled_hashes = labelled_docs.selectExpr("xxhash64(text) AS draw")
    remaining = sample_distinct_texts(docs, max_docs).join(
        broadcast(labelled_hashes), "draw", "left_anti"
    )
    training_df = materialize(
        remaining.withColumn("label", posterior)
    ).rows.unionByName(labelled_docs)
    matches = TermMatches.gather(training_df)
    weights, *remaining = _fit_classifier(matches)
    selected_terms = Vocabulary(matches.vocabulary.hashes[weights > 0])
    return ToxicityModel(
        labeling_functions,
        label_model,
        selected_terms,
        weights[weights > 0],
        *remaining,
    )


def _fit_label_model(
    docs: DataFrame, labelled_docs: DataFrame, labeling_functions: LabelingFunctions
) -> LabelModel:
    bit_masks = 1 << np.arange(len(labeling_functions.names))

    def encode_votes(batch: pa.RecordBatch) -> Columns:
        return {
            "pattern": labeling_functions.vote(Ragged.of(batch["text"])) @ bit_masks,
            "label": batch["label"],
        }

    texts = docs.selectExpr(f"{TEXT_BYTES} AS text", "double(NULL) AS label")
    votes_df = map_texts(
        texts.unionByName(labelled_docs.drop("draw")),
        encode_votes,
        "pattern long, label double",
    )
    pattern_counts = aggregate(
        votes_df,
        ["pattern", "label IS NOT NULL AS known"],
        "double(count(*)) AS n",
        "coalesce(avg(label), 0D) AS label",
    )
    table = pattern_counts.toArrow().sort_by(
        [("pattern", "ascending"), ("known", "ascending")]
    )
    patterns, is_labelled, counts, labels = (
        column.to_numpy() for column in table.columns
    )
    votes = patterns[:, None] & bit_masks > 0
    if is_labelled.any():
        # Weight the labelled texts and the corpus equally to anchor the latent label to toxicity.
        counts = np.where(
            is_labelled,
            counts,
            counts * counts[is_labelled].sum() / counts[~is_labelled].sum(),
        )
    prior_labels = np.where(
        is_labelled, labels, votes[:, : labeling_functions.lexicon_count].any(1)
    )
    prior_weights = np.where(
        is_labelled, 1.0, 0.0 if labels.any() else LEXICON_PRIOR_WEIGHT
    )
    return LabelModel.fit(votes, counts, prior_labels, prior_weights)


def _fit_classifier(matches: TermMatches) -> tuple[np.ndarray, float, float]:
    """Fit a sparse logistic regression on soft labels. Return term weights, length weight and bias.

    Terms can only raise a score. Length can only lower it, which offsets chance matches.
    """
    term_ids = matches.found
    vocab_size = len(matches.vocabulary)
    doc_indices = term_ids.owners
    log_counts = np.log2(1 + matches.counts)
    log_lengths = _length_feature(matches.sizes)
    initial_params = np.append(np.zeros(vocab_size + 1), _INITIAL_BIAS)

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        logits = (
            term_ids.sums(params[term_ids.values] * log_counts)
            - params[-2] * log_lengths
            + params[-1]
        )
        errors = sigmoid(logits) - matches.labels
        term_grads = np.bincount(
            term_ids.values, errors[doc_indices] * log_counts, vocab_size
        )
        weight_grads = np.append(term_grads, -errors @ log_lengths)
        return np.append(
            weight_grads + SPARSITY_PENALTY,
            errors.sum() + SPARSITY_PENALTY * (params[-1] - _INITIAL_BIAS),
        )

    lower_bounds = np.append(np.zeros(vocab_size + 1), -np.inf)
    params = minimise_with_adam(
        compute_gradient, initial_params, TRAINING_STEPS, LEARNING_RATE, lower_bounds
    )
    return params[:-2], *params[-2:]


def _length_feature(sizes: np.ndarray) -> np.ndarray:
    return np.log2(1 + sizes / 1024)
