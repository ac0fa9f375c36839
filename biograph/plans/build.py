"""Run build steps and write their tables under an output directory.

::

    stage-0/<table>     nodes, lookup tables and the database export
    stage-1/<table>     edges
    rejected/<feed>     malformed lines with their file name, line number and reason
"""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from biograph.errors import MissingInputError
from biograph.feeds.readers import FeedReader, open_feeds
from biograph.plans.steps import (
    NODES,
    STAGE_FOLDERS,
    STEP_BY_TABLE,
    STEPS,
    Step,
    find_step,
    get_stage_steps,
)
from biograph.session import OnceCache, run_concurrently
from biograph.storage.filesystem import safe_join_path, list_matching_names
from biograph.storage.scratch import resolve_output_dir
from biograph.storage.tables import StoredTable

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "kept"


class BuildOutcome(NamedTuple):
    """The result of a run for one table: whether it was written or skipped, and its location."""

    table_name: str
    stage: str
    action: str
    stored: StoredTable


class Build:
    """Builds tables in ``output_root`` from ``feeds``, a feed reader or an input directory.

    Without an ``output_root``, tables exist only for the lifetime of the Spark application.
    ``compat`` enables legacy-compatible output.
    """

    def __init__(
        self,
        spark: SparkSession,
        feeds: FeedReader | str,
        output_root: str | None = None,
        *,
        compat: bool = False,
    ):
        self.spark = spark
        self.feeds = open_feeds(spark, feeds) if isinstance(feeds, str) else feeds
        self.output_root = resolve_output_dir(spark, output_root)
        self.compat = compat
        self._derived = OnceCache()

    def run(
        self, steps: Iterable[str] | None = None, *, resume: bool = False
    ) -> list[BuildOutcome]:
        """Run all steps or only the named ones: stage 0 concurrently, then the remaining steps.

        With ``resume``, a table is skipped if it is complete, was built in the same mode, and its
        source feeds and upstream tables have not been replaced since.
        """
        selected = (
            STEPS
            if steps is None
            else [find_step(name) for name in dict.fromkeys(steps)]
        )
        self._require_inputs(selected)
        node_steps = [step for step in selected if step.stage == NODES]
        edge_steps = [step for step in selected if step.stage != NODES]
        return self._run_together(node_steps, resume) + self._run_together(
            edge_steps, resume
        )

    def run_stage(self, stage: str) -> list[BuildOutcome]:
        """Run every step of stage ``0``, ``1_td`` or ``1_tt``."""
        return self.run(step.name for step in get_stage_steps(stage))

    def run_step(self, stage: str, step_name: str) -> list[BuildOutcome]:
        """Run one step. An unknown name or missing input raises before anything is written."""
        return self.run([find_step(step_name, get_stage_steps(stage)).name])

    def refresh(self, name: str) -> DataFrame:
        """Rebuild a table and read it back, first building any missing or stale dependencies."""
        step = STEP_BY_TABLE[name]
        stale_steps = [
            STEP_BY_TABLE[dep].name for dep in step.needs if not self.is_current(dep)
        ]
        self.run([*stale_steps, step.name])
        return self.stored(name).read()

    def table(self, name: str) -> DataFrame:
        """Read a table from storage if it is up to date; otherwise compute it from the feeds."""
        if self.is_current(name):
            return self.stored(name).read()
        return self._derived(
            name, lambda: self._derive(STEP_BY_TABLE[name], name, self.table)
        )

    def stored(self, name: str) -> StoredTable:
        """Return the storage handle for a table under the output directory."""
        return self._place(STEP_BY_TABLE[name], name)

    def stored_in(self, stage: str) -> dict[str, StoredTable]:
        """Return all complete tables in a stage's directory, regardless of which job wrote them."""
        stage_dir = f"{self.output_root}/{STAGE_FOLDERS[stage]}"
        names = list_matching_names(self.spark, f"{stage_dir}/[!_.]*")
        tables = {
            name: StoredTable(self.spark, f"{stage_dir}/{name}") for name in names
        }
        return {name: table for name, table in tables.items() if table.receipt()}

    def rejected(self, feed: str) -> StoredTable:
        """Return the storage handle for a feed's malformed lines."""
        return StoredTable(self.spark, f"{self.output_root}/rejected/{feed}")

    def is_current(self, name: str) -> bool:
        """Check that a table and its dependencies are complete and match this mode and feeds."""
        step = STEP_BY_TABLE[name]
        matches_provenance = self.stored(name).is_made_from(self._provenance(step))
        return matches_provenance and all(map(self.is_current, step.needs))

    def origin(self, name: str) -> dict:
        """Return lineage metadata that changes whenever the result of `table` may have changed."""
        step = STEP_BY_TABLE[name]
        upstream = {dep: self.origin(dep) for dep in step.needs}
        return (
            self._provenance(step) | upstream | {"version": self.stored(name).version()}
        )

    def _require_inputs(self, steps: Sequence[Step]) -> None:
        planned_tables = {table for step in steps for table in step.known_tables}
        for step in steps:
            missing = [
                dep
                for dep in step.needs
                if not (dep in planned_tables or self.is_current(dep))
            ]
            if missing:
                paths = ", ".join(self.stored(dep).path for dep in missing)
                raise MissingInputError(
                    f"step {step.name} needs {paths}; "
                    f"run stage {NODES} first, on the same feeds and in the same mode"
                )

    def _run_together(self, steps: Sequence[Step], resume: bool) -> list[BuildOutcome]:
        by_step = run_concurrently(
            self.spark, (partial(self._run_one, s, resume) for s in steps)
        )
        return [outcome for outcomes in by_step for outcome in outcomes]

    def _run_one(self, step: Step, resume: bool) -> list[BuildOutcome]:
        log.info("stage %s, step %s: started", step.stage, step.name)
        start_time = time.monotonic()
        try:
            writes = [
                partial(self._write, step, name, resume)
                for name in step.tables(self.feeds)
            ]
            outcomes = run_concurrently(self.spark, writes)
        except Exception:
            log.error("stage %s, step %s: failed", step.stage, step.name)
            raise
        summary = ", ".join(
            f"{outcome.table_name} {outcome.action}" for outcome in outcomes
        )
        elapsed = time.monotonic() - start_time
        log.info(
            "stage %s, step %s: finished in %.1f s (%s)",
            step.stage,
            step.name,
            elapsed,
            summary,
        )
        return outcomes

    def _write(self, step: Step, name: str, resume: bool) -> BuildOutcome:
        target = self._place(step, name)
        provenance = self._provenance(step)
        if resume and target.is_made_from(provenance):
            return BuildOutcome(name, step.stage, SKIPPED, target)
        df = self._derive(step, name, lambda dep: self.stored(dep).read())
        target.write(
            df, provenance, [partial(self._set_aside, feed) for feed in step.feeds]
        )
        self._derived = OnceCache()
        return BuildOutcome(name, step.stage, WRITTEN, target)

    def _set_aside(self, feed: str) -> None:
        parsed = self.feeds.parsed(feed)
        if parsed is not None:
            self.rejected(feed).write(parsed.rejects())

    def _derive(
        self, step: Step, name: str, read_table: Callable[[str], DataFrame]
    ) -> DataFrame:
        input_dfs = [*step.inputs(name, self.feeds), *map(read_table, step.needs)]
        return step.transform(*input_dfs, **self._options(step))

    def _options(self, step: Step) -> dict[str, bool]:
        return {"compat": self.compat} if step.has_compat else {}

    def _provenance(self, step: Step) -> dict:
        fingerprints = {
            f"feed {feed}": self.feeds.fingerprint(feed) for feed in step.sources
        }
        upstream_versions = {dep: self.stored(dep).version() for dep in step.needs}
        return self._options(step) | fingerprints | upstream_versions

    def _place(self, step: Step, name: str) -> StoredTable:
        stage_dir = f"{self.output_root}/{STAGE_FOLDERS[step.stage]}"
        return StoredTable(self.spark, safe_join_path(stage_dir, name))
