"""Noisy toxicity labeling functions: curated lexicons, regexes and lexicons induced from labels."""

from collections.abc import Mapping

import numpy as np
import pyarrow.compute as pc

from understudy.llm.arrays import Ragged
from understudy.llm.terms import MAX_DENSITY, TermMatches, Vocabulary, hit_density

# Abusive English words, by category.
LEXICONS = {
    "mockery": "cretin dimwit dumb dumbass fool halfwit idiot idiots imbecile moron morons stupid",
    "contempt": "clown coward freak jerk loser losers pathetic useless worthless",
    "disgust": "disgusting filth filthy garbage repulsive scum scumbag trash vermin vile",
    "profanity": "asshole bastard bitch bullshit fuck fucker fucking shit",
}

# RE2 patterns for personal attacks, threats, dismissals, masked profanity and shouting.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such |nothing but |just )an? ",
    "threat": r"(?i)\b(?:kill|hurt|destroy) you(?:rself)?\b|\bhope you die\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you)\b",
    "masked_word": r"\b[a-z][*]{2,3}[a-z]{1,3}\b",
    "shouting": r"[A-Z]{4} [A-Z]+!!",
}

# One lexicon is induced from the full sample, plus one with each fold held out.
NUM_FOLDS = 3
# Minimum marginal gain (hits in under-covered toxic texts) and precision for an induced term.
MIN_GAIN = 3
MIN_PRECISION = 0.7


class LabelingFunctions:
    """One labeling function per pattern and two per lexicon: one for any hit, one for dense hits."""

    def __init__(
        self, lexicons: Mapping[str, np.ndarray], patterns: Mapping[str, str]
    ) -> None:
        self.names = [*lexicons, *(f"{name}_dense" for name in lexicons), *patterns]
        self.lexicon_count = len(lexicons)
        self._patterns = list(patterns.values())
        self._vocabulary = Vocabulary(np.concatenate(list(lexicons.values())))
        self._lexicons = [
            np.isin(self._vocabulary.hashes, lexicon) for lexicon in lexicons.values()
        ]

    def vote(self, texts: Ragged) -> np.ndarray:
        """Return a boolean vote matrix with one row per text and one column per labeling function."""
        (term_ids, counts), binary_texts = (
            self._vocabulary.find(texts),
            texts.as_binary(),
        )
        hits = np.column_stack(
            [term_ids.sums(counts * mask[term_ids.values]) for mask in self._lexicons]
        )
        matches = [
            np.asarray(pc.match_substring_regex(binary_texts, pattern))
            for pattern in self._patterns
        ]
        return np.column_stack(
            [hits >= 1, hit_density(hits, texts.sizes[:, None]) >= 2, *matches]
        )


def induce_lexicons(matches: TermMatches) -> dict[str, np.ndarray]:
    """Learn lexicons of words and stems to cover languages and abuse the curated lexicons miss."""
    fold_ids = np.arange(len(matches.labels)) % NUM_FOLDS
    return {
        f"induced_{fold}": _greedy_set_cover(matches, fold_ids != fold)
        for fold in range(NUM_FOLDS + 1)
    }


def _greedy_set_cover(matches: TermMatches, train_mask: np.ndarray) -> np.ndarray:
    """Greedily select high-precision terms until each toxic text in ``train_mask`` has a few hits.

    A word that appears in toxic texts only by chance has no gain once predictive terms are selected.
    """
    doc_indices = matches.found.owners
    term_ids = matches.found.values
    vocab_size = len(matches.vocabulary)
    weights = (
        hit_density(matches.counts, matches.sizes[doc_indices])
        * train_mask[doc_indices]
    )
    true_positives = np.bincount(
        term_ids, weights**2 * matches.labels[doc_indices], vocab_size
    )
    precisions = true_positives / (
        np.bincount(term_ids, weights**2, vocab_size) + MAX_DENSITY
    )
    is_eligible = precisions >= MIN_PRECISION
    hits_needed = MAX_DENSITY * matches.labels
    selected = []
    while is_eligible.any():
        marginal_hits = np.minimum(weights, hits_needed[doc_indices])
        gains = (
            is_eligible * precisions * np.bincount(term_ids, marginal_hits, vocab_size)
        )
        if gains.max() < MIN_GAIN:
            break
        selected.append(gains.argmax())
        is_eligible[selected[-1]] = False
        hits = np.bincount(
            doc_indices, weights * (term_ids == selected[-1]), len(hits_needed)
        )
        hits_needed = np.maximum(hits_needed - hits, 0)
    return matches.vocabulary.hashes[selected]
