"""Resolve the source that each foreign key is sampled from."""

import logging
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from understudy.errors import MissingInputError
from understudy.functions.draws import Draws
from understudy.functions.sql import ident, literal
from understudy.operators.keys import GroupedKeyPool, KeyPool, KeySource, GeneratedKeys
from understudy.plans.workspace import Workspace
from understudy.session import memoize
from understudy.settings import RANDOM, RECENT, Dataset, Dependency
from understudy.sources.inspection import require_readable
from understudy.sources.key_index import KeyIndex
from understudy.sources.ledger import LedgerEntry, VerifiedBatches, batch_number
from understudy.sources.progress import Progress

log = logging.getLogger(__name__)


class ParentKeyPools:
    """Per-job cache of the parent key pools that child datasets sample foreign keys from.

    Each parent is inspected once and each pool is built once and shared by all children, so a job
    must write a parent before requesting its keys. A corrupt parent table raises an error, or is
    treated as absent if ``skip_unreadable`` is set here or on the parent dataset.
    """

    def __init__(
        self,
        workspace: Workspace,
        *,
        use_history_keys: bool = True,
        skip_unreadable: bool = False,
    ) -> None:
        self._workspace = workspace
        self._use_history_keys = use_history_keys
        self._skip_unreadable = skip_unreadable
        self._verified = memoize(self._verify)
        self._stored_pool = memoize(self._pool_stored_keys)
        self._history_pool = memoize(self._pool_history_keys)

    def skipped(self, dataset: Dataset) -> dict[str, str]:
        """Map each corrupt parent table to the reason it was skipped."""
        parents = (self._verified(dep.dataset) for dep in dataset.dependencies)
        return {
            name: reason
            for parent in parents
            for name, reason in parent.damaged.items()
        }

    def key_source(
        self, dataset: Dataset, dep: Dependency, num_batches: int = 1
    ) -> KeySource:
        """Return a key source over the parent's stored batches, falling back to its history.

        With the ``recent`` strategy, the ``num_batches`` new child batches are matched to the
        parent's latest batches by the child's ``_step`` column.
        """
        verified = self._verified(dep.dataset)
        key_col = dep.reference_key
        progress = _trusted_progress(verified)
        if progress and progress.last_run:
            if generated_keys := _formula_keys(
                verified.dataset, progress, dep, num_batches
            ):
                return generated_keys
            if (
                dep.sample_strategy == RECENT
                and 1 < num_batches <= progress.last_run.batches
            ):
                first_batch_no = batch_number(progress.latest_batch) - num_batches + 1
                df = verified.read_batches(
                    first_batch_no, first_batch_no + num_batches - 1, key_col
                )
                keys_df = df.selectExpr(
                    ident(key_col), f"_number - {first_batch_no} AS _step"
                )
                return GroupedKeyPool.of(
                    keys_df, key_col, self._pool_draws(dep.dataset, key_col), "_step"
                )

        def iter_candidate_pools() -> Iterator[KeyPool | None]:
            """Yield candidate key pools in priority order, building each one lazily."""
            yield self._stored_pool(dep.dataset, key_col, dep.sample_strategy)
            if self._use_history_keys:
                yield self._history_pool(dep.dataset, key_col)
                if dataset.places and dataset.places.code == dep.foreign_key:
                    yield self._history_pool(dataset.name, dep.foreign_key)

        if pool := next(filter(None, iter_candidate_pools()), None):
            return pool
        raise MissingInputError(f"{dataset.name}: {dep.dataset} offers no {key_col}")

    def all_keys(self, name: str, key_col: str) -> DataFrame:
        """Return the ``key_column``, ``key_value`` and ``source`` of every key a child can sample.

        Uses the parent's ``synthetic`` keys, falling back to ``history`` only if there are none.
        """
        source = "synthetic"
        pool = self._stored_pool(name, key_col, RANDOM)
        if pool is None and self._use_history_keys:
            source = "history"
            pool = self._history_pool(name, key_col)
        if pool is None:
            raise MissingInputError(f"{name} offers no {key_col}")
        return pool.table.selectExpr(
            f"{literal(key_col)} AS key_column",
            "key AS key_value",
            f"'{source}' AS source",
        )

    def _verify(self, name: str) -> VerifiedBatches:
        catalog = self._workspace.catalog
        output = self._workspace.output
        verified = VerifiedBatches.of(
            output, catalog[name], catalog.referenced_columns(name)
        )
        if not (self._skip_unreadable or catalog[name].skip_unreadable):
            require_readable(output.folder, verified.damaged)
        for table, reason in verified.damaged.items():
            log.warning("%s: skipped %s, %s", name, table, reason)
        return verified

    def _pool_stored_keys(
        self, name: str, key_col: str, strategy: str
    ) -> KeyPool | None:
        verified = self._verified(name)
        if not verified.receipts:
            return None
        if strategy == RECENT:
            progress = _trusted_progress(verified)
            latest = (
                batch_number(progress.latest_batch)
                if progress
                else verified.latest_batch
            )
            df = verified.read_batches(latest, latest, key_col)
            return KeyPool.first_of([(df, key_col)], self._pool_draws(name, key_col))

        def read_keys(tables: Sequence[str]) -> DataFrame:
            return verified.read(tables, key_col).selectExpr(
                f"{ident(key_col)} AS key", "_number"
            )

        return KeyIndex(verified.output.folder, "stored", name, key_col).pool(
            verified.receipts, read_keys
        )

    def _pool_history_keys(self, name: str, key_col: str) -> KeyPool | None:
        history = self._workspace.history
        dataset = self._workspace.catalog[name]

        def read_keys(_: Sequence[str]) -> DataFrame:
            return history.read(dataset).selectExpr(
                f"{ident(key_col)} AS key", "0L AS _number"
            )

        single_batch_ledger = {
            name: LedgerEntry(history.fingerprint(dataset), range(1))
        }
        index = KeyIndex(self._workspace.output.folder, "history", name, key_col)
        return index.pool(single_batch_ledger, read_keys)

    def _pool_draws(self, name: str, key_col: str) -> Draws:
        return Draws.of(self._workspace.seed).within(name, "pool", key_col)


def link_draws(workspace: Workspace, dataset: Dataset, dep: Dependency) -> Draws:
    """Return a random stream for this foreign key, independent of other keys and columns."""
    return Draws.of(workspace.seed).within(dataset.name, "link", dep.foreign_key)


def _trusted_progress(verified: VerifiedBatches) -> Progress | None:
    """Return the recorded progress, or None if corrupt tables make it unreliable."""
    return (
        None
        if verified.damaged
        else verified.output.recorded_progress(verified.dataset)
    )


def _formula_keys(
    parent: Dataset, progress: Progress, dep: Dependency, num_batches: int
) -> GeneratedKeys | None:
    """Return a computed key source if the parent's last run generated all eligible keys."""
    run = progress.last_run
    id_spec = progress.id_recipes.get(dep.reference_key)
    if id_spec is None:
        return None
    if dep.sample_strategy == RECENT and num_batches <= run.batches:
        batch_expr = run.batch(f"_step + {run.batches - num_batches}")
    elif run.batches == 1 and run.first_row_id == 1:
        batch_expr = run.batch("0")
    else:
        return None
    return GeneratedKeys(id_spec, run.rows_per_batch, parent.batch_key(batch_expr))
