"""Definitions of the thirteen build steps."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from biograph.datasets import diseases, drug_targets, genes, interactions, proteins
from biograph.errors import UnknownStageError, UnknownStepError
from biograph.feeds.catalog import DATABASE_FEED, DATABASE_TABLES
from biograph.feeds.readers import FeedReader
from biograph.session import run_concurrently

NODES = "0"
GENE_DISEASE = "1_td"
GENE_GENE = "1_tt"
STAGE_FOLDERS = {NODES: "stage-0", GENE_DISEASE: "stage-1", GENE_GENE: "stage-1"}

EVIDENCE_TABLES = tuple(DATABASE_TABLES.values())


@dataclass(frozen=True)
class Step:
    """A build step that calls ``transform`` with its ``feeds``, then the tables in ``needs``.

    The output table is named after the step unless ``writes`` overrides it. ``has_compat`` marks
    steps whose transform supports legacy-compatible output.
    """

    stage: str
    name: str
    transform: Callable[..., DataFrame]
    feeds: tuple[str, ...] = ()
    needs: tuple[str, ...] = ()
    writes: tuple[str, ...] = ()
    has_compat: bool = False

    @property
    def known_tables(self) -> tuple[str, ...]:
        """The tables that this step always writes."""
        return self.writes or (self.name,)

    @property
    def sources(self) -> tuple[str, ...]:
        """The feeds that invalidate this step's tables when they change."""
        return self.feeds

    def tables(self, feeds: FeedReader) -> Sequence[str]:
        """Return the names of the tables that this step writes for the given feeds."""
        return self.known_tables

    def inputs(self, table_name: str, feeds: FeedReader) -> list[DataFrame]:
        """Read the feed DataFrames required to build ``table_name``."""
        return run_concurrently(
            feeds.spark, (partial(feeds.records, feed) for feed in self.feeds)
        )


class DatabaseStep(Step):
    """A step that applies its transform to every table discovered in the database."""

    @property
    def sources(self) -> tuple[str, ...]:
        return (DATABASE_FEED,)

    def tables(self, feeds: FeedReader) -> Sequence[str]:
        return feeds.database_tables()

    def inputs(self, table_name: str, feeds: FeedReader) -> list[DataFrame]:
        return [feeds.database_table(table_name)]


STEPS = (
    Step(
        NODES,
        "entrez_genes",
        genes.gene_table,
        feeds=("gene_info", "hgnc", "gene2accession"),
    ),
    Step(NODES, "uniprot_proteins", proteins.protein_table, feeds=("uniprot",)),
    Step(
        NODES,
        "string_protein",
        proteins.network_proteins,
        feeds=("string_info",),
        writes=("string_proteins",),
    ),
    DatabaseStep(
        NODES,
        "disgenet",
        diseases.clean_database_table,
        writes=EVIDENCE_TABLES,
        has_compat=True,
    ),
    Step(
        GENE_DISEASE,
        "ctd_target_disease",
        diseases.ctd_edges,
        feeds=("ctd",),
        has_compat=True,
    ),
    Step(
        GENE_DISEASE,
        "disgenet_target_disease",
        diseases.disgenet_edges,
        needs=EVIDENCE_TABLES,
    ),
    Step(
        GENE_DISEASE,
        "jensenlab_target_disease",
        diseases.jensenlab_edges,
        feeds=diseases.EVIDENCE_CHANNELS,
        needs=("entrez_genes",),
        has_compat=True,
    ),
    Step(
        GENE_DISEASE,
        "psygene_target_disease",
        diseases.psygene_edges,
        feeds=("psygenet",),
    ),
    Step(
        GENE_DISEASE,
        "ttd_target_disease",
        drug_targets.ttd_edges,
        feeds=("ttd_disease", "ttd_uniprot"),
        has_compat=True,
    ),
    Step(
        GENE_GENE,
        "biogrid_target_target",
        interactions.biogrid_edges,
        feeds=("biogrid",),
        has_compat=True,
    ),
    Step(
        GENE_GENE,
        "human_interactome_target_target",
        interactions.interactome_edges,
        feeds=("interactome",),
        needs=("entrez_genes",),
    ),
    Step(
        GENE_GENE,
        "pathwaycommons_target_target",
        interactions.pathway_edges,
        feeds=("pathwaycommons",),
        needs=("entrez_genes",),
        has_compat=True,
    ),
    Step(
        GENE_GENE,
        "string_target_target",
        interactions.string_edges,
        feeds=("string_links",),
        needs=("entrez_genes", "string_proteins"),
        has_compat=True,
    ),
)

STEP_BY_TABLE = {table: step for step in STEPS for table in step.known_tables}


def get_stage_steps(stage: str) -> list[Step]:
    """Return the steps of a stage, or raise `UnknownStageError` listing the valid choices."""
    if stage not in STAGE_FOLDERS:
        raise UnknownStageError(
            f"unknown stage {stage!r}; choose from: {', '.join(STAGE_FOLDERS)}"
        )
    return [step for step in STEPS if step.stage == stage]


def find_step(name: str, steps: Sequence[Step] = STEPS) -> Step:
    """Look up a step by name, or raise `UnknownStepError` listing the valid choices."""
    by_name = {step.name: step for step in steps}
    if name not in by_name:
        raise UnknownStepError(
            f"unknown step {name!r}; choose from: {', '.join(by_name)}"
        )
    return by_name[name]
