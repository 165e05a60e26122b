"""Corpus sampling that matches several target token distributions at once.

Tokens are counted per cell, a combination of source, language, topic or any other categories.
Iterative proportional fitting (raking) then scales the cells' sampling probabilities to each
marginal in turn, capped at 1, and each document is sampled with the probability of its cell. Only
DataFrame operations are used.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.errors import ConvergenceError, SettingsError
from understudy.functions.sql import aggregate, literal, with_columns
from understudy.llm.documents import once, restore_input_columns, prefix_input_columns
from understudy.llm.stages import materialize
from understudy.operators.joins import lookup_join
from understudy.sources.scratch import pin_and_measure

WORD_COUNT = r"size(array_remove(split(coalesce(text, ''), '\\s'), ''))"

SWEEPS_PER_JOB = 6
# Up to this many cells are raked in a single partition to avoid shuffling on every sweep.
SMALL_CELL_COUNT = 100_000


@dataclass(frozen=True)
class Marginal:
    """The target token distribution over the values of one expression, such as a column name.

    ``shares`` sets the targets explicitly, in any scale; omitted values are not sampled. Without
    it, shares are proportional to each value's token count raised to ``exponent``: 1 preserves the
    current distribution and 0 makes it uniform. Null is treated like any other value, unless
    ``null_as_is`` preserves its current share.

    ``within`` names the category of an earlier marginal. The shares then apply within each of its
    values, such as topics within each language, so the two marginals cannot conflict.
    """

    category: str
    shares: Mapping[str | None, float] | None = None
    exponent: float = 1.0
    within: str | None = None
    null_as_is: bool = False

    def __post_init__(self) -> None:
        if not all(0 <= share < math.inf for share in (self.shares or {}).values()):
            raise SettingsError(
                f"the shares of {self.category} must be finite and not negative"
            )

    def share(self, value: str, tokens: str) -> str:
        """Return a SQL expression for a value's unnormalised share, given its token count."""
        if self.shares is None:
            return f"pow({tokens}, {literal(float(self.exponent))})"
        branches = " ".join(
            f"WHEN {value} <=> string({literal(name)}) THEN {literal(float(share))}"
            for name, share in self.shares.items()
        )
        return f"CASE {branches} ELSE 0D END" if branches else "0D"


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling probabilities for each cell.

    ``cells`` has the columns ``cell`` (one value per marginal), ``tokens`` and ``probability``.
    ``gap`` is the largest error between a value's expected and target token counts, as a fraction
    of the sample. ``noise`` is the standard deviation of the sample's token count on that scale.
    """

    marginals: Sequence[Marginal]
    cells: DataFrame
    gap: float
    noise: float

    def sample(
        self, docs: DataFrame, seed: int = 0, max_gap: float = 0.01
    ) -> DataFrame:
        """Sample rows without replacement, preserving all input columns regardless of their names.

        Sampling hashes the seed, id and text, so duplicate rows are selected together and the
        result does not depend on partitioning. Raises ``ConvergenceError`` if the gap exceeds
        ``max_gap`` by more than twice the noise, which allows for normal sampling variation.
        """
        if self.gap > max_gap + 2 * self.noise:
            raise ConvergenceError(
                f"raking misses a marginal by {self.gap:.3g} of the sample"
            )
        draw_expr = (
            f"pmod(xxhash64({seed}L, doc_id, text), {1 << 53}L) / {1 << 53}D AS draw"
        )
        keyed_docs = prefix_input_columns(
            docs, draw_expr, once(_cell_key(self.marginals), "cell")
        )
        joined = lookup_join(
            keyed_docs, self.cells.select("cell", "probability"), ["cell"]
        )
        return restore_input_columns(joined.filter("draw < probability"))


def fit_mixture(
    docs: DataFrame,
    marginals: Sequence[Marginal],
    token_share: float = 0.5,
    tokens: str = WORD_COUNT,
    tolerance: float = 1e-4,
    max_sweeps: int = 300,
) -> Mixture:
    """Fit probabilities so that a sample of ``token_share`` of all tokens matches every marginal.

    A value with too few tokens for its share is sampled in full, and the shortfall is redistributed
    among the others. If the marginals still conflict, raking stops once it no longer improves. The
    remaining gap is returned, and sampling fails if it is too large. Null and empty texts have no
    tokens, but are sampled like the other documents in their cell. Long texts are counted in full,
    and duplicate rows are counted each time.
    """
    if not marginals or not 0 < token_share <= 1:
        raise SettingsError("mixing needs a marginal, and a token share in (0, 1]")
    value_exprs = [_value(marginals, axis) for axis in range(len(marginals))]
    token_counts = docs.selectExpr(f"{_cell_key(marginals)} AS cell", once(tokens, "n"))
    cell_stats = aggregate(
        token_counts, ["cell"], "sum(n) AS tokens", "sum(pow(n, 2)) AS squares"
    )
    is_eligible = " AND ".join(
        f"{marginal.share(f'cell[{axis}]', '1')} > 0"
        for axis, marginal in enumerate(marginals)
    )
    cell_stats = cell_stats.selectExpr(
        "*", f"if({is_eligible}, {literal(float(token_share))}, 0D) AS weight"
    )
    cells, (n_cells, total_tokens, eligible_tokens) = pin_and_measure(
        cell_stats, "count(*)", "sum(tokens)", "sum(if(weight > 0, tokens, 0))"
    )
    budget = float(min(token_share * (total_tokens or 0), eligible_tokens or 0))
    for axis, value_expr in enumerate(value_exprs):
        parent = _parent(marginals, axis)
        budget_expr = literal(budget) if parent is None else f"target_{parent}"
        cells = _with_target_tokens(
            cells, marginals[axis], value_expr, budget_expr, f"target_{axis}"
        )
    cells = materialize(cells).rows

    gap = variance = math.inf
    for _ in range(math.ceil(max_sweeps / SWEEPS_PER_JOB)):
        raked = _rake_weights(
            cells.coalesce(1) if n_cells <= SMALL_CELL_COUNT else cells, value_exprs
        )
        cells, (max_error, variance) = pin_and_measure(
            with_columns(raked, probability="least(weight, 1D)"),
            "coalesce(max(missed), 0D)",
            "coalesce(sum(squares * probability * (1 - probability)), 0D)",
        )
        previous_gap = gap
        gap = max_error / max(budget, 1.0)
        if gap <= tolerance or abs(previous_gap - gap) < tolerance / 2:
            break
    noise = math.sqrt(variance) / max(budget, 1.0)
    return Mixture(marginals, cells.select("cell", "tokens", "probability"), gap, noise)


def _cell_key(marginals: Sequence[Marginal]) -> str:
    return (
        f"array({', '.join(f'string({marginal.category})' for marginal in marginals)})"
    )


def _parent(marginals: Sequence[Marginal], axis: int) -> int | None:
    """Return the axis that a marginal is nested within, or None if it has no parent."""
    parent_category = marginals[axis].within
    earlier_categories = [m.category for m in marginals[:axis]]
    if parent_category is None:
        return None
    if (
        parent_category not in earlier_categories
        or marginals[earlier_categories.index(parent_category)].within
    ):
        raise SettingsError(
            f"{parent_category} must be an earlier marginal that is not within another"
        )
    return earlier_categories.index(parent_category)


def _value(marginals: Sequence[Marginal], axis: int) -> str:
    """Return a SQL array expression of a cell's values on ``axis`` and its parent axis, if any."""
    axes = (i for i in (axis, _parent(marginals, axis)) if i is not None)
    return f"array({', '.join(f'cell[{i}]' for i in axes)})"


def _with_target_tokens(
    cells: DataFrame,
    marginal: Marginal,
    value_expr: str,
    budget_expr: str,
    output_column: str,
) -> DataFrame:
    """Add the target token count for each cell's marginal value, allocated from ``budget_expr``."""
    cells = cells.selectExpr("*", f"{value_expr} AS value")
    value_stats = aggregate(
        cells.filter("weight > 0 AND tokens > 0"),
        ["value"],
        "sum(tokens) AS tokens",
        f"max({budget_expr}) AS budget",
    ).selectExpr("*", f"{marginal.share('value[0]', 'tokens')} AS share")
    parent_window = "PARTITION BY slice(value, 2, 1)"
    if marginal.null_as_is:
        non_null_sum = f"sum(if(value[0] IS NULL, NULL, {{}})) OVER ({parent_window})"
        share_per_token = f"coalesce({non_null_sum.format('share')} / {non_null_sum.format('tokens')}, 1D)"
        value_stats = with_columns(
            value_stats,
            share=f"if(value[0] IS NULL, tokens * {share_per_token}, share)",
        )
    # Water-filling: exhausting the scarcest values raises the others' tokens per share, up to a maximum.
    allocated_tokens = (
        f"sum(tokens) OVER ({parent_window} ORDER BY tokens / share, value) - tokens"
    )
    remaining_share = (
        f"sum(share) OVER ({parent_window} ORDER BY tokens / share DESC, value DESC)"
    )
    targets = value_stats.selectExpr(
        "*", f"(budget - ({allocated_tokens})) / {remaining_share} AS level"
    ).selectExpr(
        "value",
        f"least(tokens, share * max(level) OVER ({parent_window})) AS {output_column}",
    )
    return cells.join(materialize(targets).rows, "value", "left").drop("value")


def _rake_weights(cells: DataFrame, value_exprs: Sequence[str]) -> DataFrame:
    """Scale the weights to each marginal in turn, and add the largest token error as ``missed``."""
    expected_tokens = [
        f"sum(tokens * least(weight, 1D)) OVER (PARTITION BY {expr})"
        for expr in value_exprs
    ]
    for axis in [*range(len(value_exprs))] * SWEEPS_PER_JOB:
        factor = f"coalesce(try_divide(target_{axis}, {expected_tokens[axis]}), 1D)"
        cells = with_columns(cells, weight=f"least(weight * {factor}, 1e12D)")
    abs_errors = ", ".join(
        f"abs(target_{axis} - {expr})" for axis, expr in enumerate(expected_tokens)
    )
    return with_columns(cells, missed=f"greatest(0D, {abs_errors})")
