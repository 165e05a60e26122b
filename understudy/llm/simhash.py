"""SimHash fingerprints of lines (Charikar, 2002), split into blocks that serve as join keys.

Each bit is a majority vote over one hash bit of the line's distinct words. Voting is sparse: words
are hashed into groups of three or four, and each block of bits depends on a single group. An edit
therefore changes at most two blocks, however many of their bits it flips. By the pigeonhole
principle, lines that differ in fewer words than they have groups and blocks match on a whole
block. Blocks can thus be wide enough that unrelated lines match only if they share a block's words.

A line's *level* is log2 of its group count. A short line is regrouped several times to fill all
blocks. A long line keeps only its first groups, each of which is a random sample of the line.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate

# A 128-bit sketch, with one bit set for each word that contributes to a block.
SKETCH_COLUMNS = ["sketch_0", "sketch_1"]

# Each counter packs 14 vote counts into 4-bit lanes; its highest bits hold the feature count.
_NUM_COUNTERS = 3
_LANE_MASK = sum(1 << 4 * lane for lane in range(14))
_FEATURE_SHIFT = 56
# Below this distinct-word ratio, repeated words distinguish a line, so they become features too.
_REPETITION_THRESHOLD = 0.5


@dataclass(frozen=True)
class LineDedupConfig:
    """Two lines match if 1 - word edits / word count of the longer is at least ``similarity``.

    More ``blocks`` improve recall near that threshold, at a proportional cost.
    """

    similarity: float = 0.8
    blocks: int = 8

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1 or not 1 <= self.blocks <= 32:
            raise SettingsError(
                "similarity must lie in (0, 1], and blocks from 1 to 32"
            )

    def allowed_edits(self, n_words: str) -> str:
        """Return SQL for a match's maximum edit distance, given the longer line's word count."""
        return f"int({self._edit_bound(n_words)})"

    def _edit_bound(self, n_words: str) -> str:
        """Return SQL for the unrounded edit limit, an equivalent upper bound for integers."""
        return f"({n_words}) * {1 - self.similarity + 1e-12}D"

    def level(self, n_words: str) -> str:
        """Return SQL for the lowest level, at least 2, with more groups than allowed edits."""
        return f"int(log2(greatest({self.allowed_edits(n_words)}, 2) + 0.5D)) + 1"

    def may_link(self) -> str:
        """Return a SQL predicate that prefilters distinct lines ``a``, ``b`` by length and sketch.

        Each bit set in one sketch but not the other requires an edit. A long line's sketch is
        only a sample, in which true matches rarely differ by twice the allowed fraction.
        """
        max_edits = self._edit_bound("greatest(a.n_words, b.n_words)")
        conditions = [f"greatest(abs(a.n_words - b.n_words), 1) <= {max_edits}"]
        for left, right in ("ab", "ba"):
            missing_bits = " + ".join(
                f"bit_count({left}.{name} & ~{right}.{name})" for name in SKETCH_COLUMNS
            )
            conditions.append(f"{missing_bits} <= {max_edits}")
        hamming_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in SKETCH_COLUMNS
        )
        total_bits = " + ".join(
            f"bit_count({alias}.{name})" for alias in "ab" for name in SKETCH_COLUMNS
        )
        max_distance = (
            f"greatest({2 * (1 - self.similarity)}D * ({total_bits}), {self.blocks})"
        )
        conditions.append(
            f"({max_edits} < {self.blocks} OR {hamming_distance} <= {max_distance})"
        )
        return " AND ".join(conditions)


def compute_fingerprints(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Replace ``line`` (``n_words`` words separated by single spaces) with its fingerprint.

    A fingerprint is a ``level``, an array of ``blocks`` and a sketch. Two lines join at the longer
    one's level, so a line gets a row for each level that a match of equal or greater length can
    have. A repetitive line can have two rows per level, distinguished by ``with_repeats``.
    """
    group_columns = [*lines.drop("line").columns, "with_repeats", "level"]
    max_match_words = f"int(n_words * {1 / config.similarity + 1e-12}D)"
    levels = f"sequence({config.level('n_words')}, {config.level(max_match_words)})"
    features = (
        _with_features(lines, config)
        .selectExpr("*", f"explode_outer({levels}) AS level")
        .selectExpr(*group_columns, "explode_outer(voters) AS voter")
        .selectExpr(
            *group_columns,
            "xxhash64(voter) AS bits",
            "shiftleft(1L, level) - 1 AS last_group",
        )
        .selectExpr("*", "xxhash64(bits) AS lots")
        .filter(f"(lots & last_group) < {config.blocks}")
    )
    blocks = range(config.blocks)
    counters = range(_NUM_COUNTERS)
    votes = features.selectExpr(
        *group_columns,
        "bits",
        *(
            f"((bits >> {counter}) & {_LANE_MASK}L) | {1 << _FEATURE_SHIFT}L AS votes_{counter}"
            for counter in counters
        ),
        *(
            f"(((lots >>> (({block} >> level) * level)) ^ {block}) & last_group) = 0 AS in_{block}"
            for block in blocks
        ),
    )
    sketch_bit = "1L << int((bits >> 57) & 63)"
    vote_counts = aggregate(
        votes,
        group_columns,
        *(
            f"sum(if(in_{b}, votes_{c}, 0L)) AS tally_{b}_{c}"
            for b in blocks
            for c in counters
        ),
        *(
            f"bit_or(if(bits >>> 63 = {i}, {sketch_bit}, 0L)) AS {name}"
            for i, name in enumerate(SKETCH_COLUMNS)
        ),
    )
    blocks_expr = f"array({', '.join(map(_block, blocks))}) AS blocks"
    return vote_counts.selectExpr(*group_columns, *SKETCH_COLUMNS, blocks_expr)


def _with_features(lines: DataFrame, config: LineDedupConfig) -> DataFrame:
    """Replace ``line`` with its SimHash features in ``voters``.

    Features are the distinct words or, if ``with_repeats``, all words numbered by occurrence.
    A repetitive line gets both rows if it is near enough the threshold to match a non-repetitive one.
    """
    run_ends = "filter(sequence(1, n_words), i -> NOT sorted[i - 1] <=> get(sorted, i))"
    numbered_run = "transform(sequence(1, end - nvl(get(ends, i - 1), 0)), n -> sorted[end - 1] || ' ' || n)"
    numbered_words = _let_expr(
        "ends", run_ends, f"flatten(transform(ends, (end, i) -> {numbered_run}))"
    )
    numbered_words = _let_expr("sorted", "sort_array(split(line, ' '))", numbered_words)
    distinct_ratio = "size(different) / n_words"
    margin = 1 - config.similarity
    variants = f"""array(struct(false, if({distinct_ratio} >= {_REPETITION_THRESHOLD - margin}D, different, NULL)),
                     struct(true, if({distinct_ratio} < {_REPETITION_THRESHOLD}D, {numbered_words}, NULL)))"""
    variants = _let_expr("different", "array_distinct(split(line, ' '))", variants)
    features = lines.selectExpr(
        "* EXCEPT (line)", f"inline_outer({variants}) AS (with_repeats, voters)"
    )
    return features.filter("voters IS NOT NULL")


def _let_expr(name: str, value: str, body: str) -> str:
    """Return SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _block(block: int) -> str:
    """Return SQL for a block's 42 majority bits. Each lane is biased so a majority reaches 8."""
    bias = f"(7 - shiftright(tally_{block}_0, {_FEATURE_SHIFT + 1})) * {_LANE_MASK}L"
    majority_bits = (
        f"shiftright((tally_{block}_{counter} + {bias}) & {8 * _LANE_MASK}L, {counter})"
        for counter in range(_NUM_COUNTERS)
    )
    return " | ".join(majority_bits)
