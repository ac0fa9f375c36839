"""Jobs that run all or part of the build and summarize the output tables."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.datasets.diseases import clean_database_table
from biograph.operators.profiling import profile_columns, profile_rows
from biograph.operators.unions import union_all, union_tagged
from biograph.plans.build import Build, BuildOutcome
from biograph.plans.steps import GENE_DISEASE, NODES, STAGE_FOLDERS
from biograph.session import apply_defaults, run_concurrently
from biograph.sources.sqlite import SqliteDatabase
from biograph.storage.filesystem import Paths, safe_join_path
from biograph.storage.scratch import resolve_output_dir
from biograph.storage.tables import StoredTable


def build_graph_tables(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    steps: Iterable[str] | None = None,
    *,
    compat: bool = False,
) -> DataFrame:
    """Run the full build, or only the named steps, and profile each output table."""
    outcomes = Build(spark, input_root, output_root, compat=compat).run(steps)
    return union_all(
        profile_rows(outcome.stored.read()).select(
            *_to_literal_columns(outcome, "table_name", "stage"), "*"
        )
        for outcome in outcomes
    )


def build_and_measure_text(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Run the full build and profile each table, including its total ``text_length``.

    This helps detect characters lost from the source files to quoting, encoding or decompression.
    """
    outcomes = Build(spark, input_root, output_root).run()
    profiles = {
        o.table_name: profile_rows(o.stored.read(), text_length=True) for o in outcomes
    }
    return union_tagged(profiles, "table_name")


def resume_build(
    spark: SparkSession,
    input_root: str,
    output_root: str | None = None,
    *,
    compat: bool = False,
) -> DataFrame:
    """Run an incremental build and report which tables were skipped and which were written.

    Only tables that are incomplete or depend on a feed whose files have changed are rebuilt.
    """
    outcomes = Build(spark, input_root, output_root, compat=compat).run(resume=True)
    return union_all(
        outcome.stored.read().select(
            *_to_literal_columns(outcome, "table_name", "action"),
            F.count("*").alias("row_count"),
        )
        for outcome in outcomes
    )


def gene_disease_stage(
    spark: SparkSession, input_root: str, output_root: str | None = None
) -> DataFrame:
    """Run stage 0 and the gene-disease stage; count rows and diseases per ``stage-1`` table."""
    build = Build(spark, input_root, output_root)
    build.run_stage(NODES)
    build.run_stage(GENE_DISEASE)

    def summarize(df: DataFrame) -> DataFrame:
        disease_id = F.col("disease_id") if "disease_id" in df.columns else F.lit(None)
        return df.agg(F.count("*"), F.count_distinct(disease_id)).toDF(
            "row_count", "disease_count"
        )

    tables = build.stored_in(GENE_DISEASE)
    return union_tagged(
        {name: summarize(tables[name].read()) for name in tables}, "table_name"
    )


def export_database(
    spark: SparkSession,
    database: Paths,
    output_root: str | None = None,
    *,
    compat: bool = False,
) -> DataFrame:
    """Export every SQLite table to Parquet with NA markers set to null, and profile the output.

    Works with any SQLite file. Table and column names are preserved.
    """
    source = SqliteDatabase(apply_defaults(spark), database)
    stage_dir = f"{resolve_output_dir(spark, output_root)}/{STAGE_FOLDERS[NODES]}"
    targets = {
        name: StoredTable(spark, safe_join_path(stage_dir, name))
        for name in source.table_names()
    }

    def export_table(name: str) -> None:
        cleaned_df = clean_database_table(source.table(name), compat=compat)
        targets[name].write(cleaned_df, {"compat": compat})

    run_concurrently(spark, (partial(export_table, name) for name in targets))
    profile_df = profile_columns(
        {name: target.read() for name, target in targets.items()}
    )
    return profile_df.select(
        "table_name", "column_name", "row_count", "null_count", "distinct_count"
    )


def _to_literal_columns(outcome: BuildOutcome, *names: str) -> list[Column]:
    return [F.lit(getattr(outcome, name)).alias(name) for name in names]
