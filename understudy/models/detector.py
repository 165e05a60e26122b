"""Classifier that detects synthetic rows. Higher accuracy indicates less realistic synthetic data.

Uses a tree-augmented naive Bayes model over binned numeric features (Friedman, Geiger and
Goldszmidt, 1997). Training is a single aggregation, and the model has one row per bin regardless
of input size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.numbers import is_finite, round_to_decimals
from understudy.functions.sql import aggregate, ident, literal, with_columns
from understudy.operators.integrity import compare_key_counts
from understudy.operators.joins import lookup_join
from understudy.sources.scratch import pin, pin_and_measure

# Pseudocount that shrinks each bin's synthetic fraction towards that of its parent bin (context).
_SMOOTHING = 8


def score_rows(
    history: DataFrame,
    synthetic: DataFrame,
    columns: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the probability that each distinct finite combination of ``columns`` is synthetic.

    Combinations are hashed into two folds, and each fold is scored by the model trained on the
    other, so duplicates cannot leak between training and scoring. The first column should be the
    most informative, because the others are conditioned on its order of magnitude.
    """
    quoted_columns = [ident(name) for name in columns]
    all_finite = " AND ".join(map(is_finite, quoted_columns))
    counts_df = compare_key_counts(
        history.filter(all_finite), synthetic.filter(all_finite), columns
    )
    # The model scores unseen combinations, so downweight frequent ones to stop them dominating.
    damping = "sqrt(left_rows + right_rows)"
    combinations, totals = pin_and_measure(
        with_columns(
            counts_df,
            fold=f"int({Draws.of(seed, *quoted_columns).below(2, 'fold')}) + 1",
            _real=f"left_rows / {damping}",
            _fake=f"right_rows / {damping}",
        ),
        *(
            f"sum(if(fold = {fold}, {weight_column}, 0))"
            for fold in (1, 2)
            for weight_column in ("_real", "_fake")
        ),
    )
    features = _feature_exprs(quoted_columns)
    model_df = pin(_fit_log_odds(combinations, features))

    scored_df = combinations
    for index, (context_expr, bin_expr) in enumerate(features):
        join_keys = {"_context": context_expr, "_bin": bin_expr}
        evidence_df = model_df.filter(f"feature = {index}").selectExpr(
            "3 - fold AS fold", "_context", "_bin", f"evidence AS _evidence{index}"
        )
        scored_df = lookup_join(
            with_columns(scored_df, **join_keys),
            evidence_df,
            ["fold", *join_keys],
            "left",
            keys_like=with_columns(combinations, **join_keys),
        )
    fold1_prior, fold2_prior = (
        literal(
            math.log(synthetic_total / real_total)
            if real_total and synthetic_total
            else None
        )
        for real_total, synthetic_total in (totals[:2], totals[2:])
    )
    terms = [f"coalesce(_evidence{index}, 0D)" for index in range(len(features))]
    log_odds = " + ".join(
        [f"double(if(fold = 1, {fold2_prior}, {fold1_prior}))", *terms]
    )
    return scored_df.selectExpr(
        *quoted_columns,
        "left_rows AS history_rows",
        "right_rows AS synthetic_rows",
        "fold",
        f"coalesce({round_to_decimals(f'1 / (1 + exp(-({log_odds})))', 8)}, 0.5D) AS score",
    )


def _feature_exprs(quoted_columns: Sequence[str]) -> list[tuple[str, str]]:
    """Return a (context, bin) pair of SQL expressions for each feature."""

    def log_bin_expr(column: str, bins_per_doubling: int) -> str:
        return f"floor(signum({column}) * log2(1 + abs(double({column}))) * {bins_per_doubling})"

    root_column, *other_columns = quoted_columns
    last_two_decimals = f"bigint(rint(pmod(double({root_column}), 1) * 100))"
    return [
        ("0L", log_bin_expr(root_column, 1)),
        (log_bin_expr(root_column, 1), log_bin_expr(root_column, 8)),
        (f"bigint({root_column} = 0)", last_two_decimals),
        *(
            (log_bin_expr(root_column, 1), log_bin_expr(column, 3))
            for column in other_columns
        ),
    ]


def _fit_log_odds(
    combinations: DataFrame, features: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute each bin's smoothed log odds relative to its context, per fold and feature."""
    bins = ", ".join(
        f"struct({context_expr} AS _context, {bin_expr} AS _bin)"
        for context_expr, bin_expr in features
    )
    bin_totals = aggregate(
        combinations.selectExpr(
            "fold", "_real", "_fake", f"posexplode(array({bins})) AS (feature, at)"
        ),
        ["fold", "feature", "at._context AS _context", "at._bin AS _bin"],
        "sum(_real) AS real",
        "sum(_fake) AS fake",
    )
    context_window = "OVER (PARTITION BY fold, feature, _context)"
    base_rate = (
        f"(sum(fake) {context_window} + 0.5D) / (sum(fake + real) {context_window} + 1)"
    )
    return with_columns(bin_totals, usual=base_rate).selectExpr(
        "fold",
        "feature",
        "_context",
        "_bin",
        f"ln((fake / usual + {_SMOOTHING}) / (real / (1 - usual) + {_SMOOTHING})) AS evidence",
    )
