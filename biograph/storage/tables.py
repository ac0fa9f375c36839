"""Parquet tables with a manifest that marks the write as complete.

A table is a plain Parquet directory that any tool can read. After Spark commits it, a manifest is
written next to the data files. A directory without a matching manifest is treated as incomplete.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from biograph.errors import MissingInputError
from biograph.session import run_concurrently
from biograph.sources.parquet import write_new_parquet
from biograph.storage import filesystem

MANIFEST_FILE = "_receipt.json"


@dataclass(frozen=True)
class TableManifest:
    """Metadata for a completed write: unique version ID, part file count, schema and provenance."""

    version: str
    part_files: int
    schema: dict
    made_from: dict


@dataclass(frozen=True)
class StoredTable:
    """A handle to the table at ``path``, which may not exist yet."""

    spark: SparkSession
    path: str

    def write(
        self,
        df: DataFrame,
        provenance: Mapping | None = None,
        concurrent_actions: Sequence[Callable[[], None]] = (),
    ) -> None:
        """Overwrite the table, committing only if the write and ``concurrent_actions`` succeed."""
        with filesystem.replacing(self.spark, self.path) as staging_dir:
            run_concurrently(
                self.spark,
                [partial(write_new_parquet, df, staging_dir), *concurrent_actions],
            )
            manifest = TableManifest(
                version=uuid.uuid4().hex,
                part_files=filesystem.count_part_files(self.spark, staging_dir),
                schema=df.schema.jsonValue(),
                made_from=dict(provenance or {}),
            )
            manifest_json = json.dumps(asdict(manifest))
            filesystem.write_text(
                self.spark, f"{staging_dir}/{MANIFEST_FILE}", manifest_json
            )

    def receipt(self) -> TableManifest | None:
        """Return the manifest; ``None`` if it is missing, corrupt or has the wrong file count."""
        manifest_json = filesystem.read_text(self.spark, f"{self.path}/{MANIFEST_FILE}")
        try:
            manifest = TableManifest(**json.loads(manifest_json or ""))
        except json.JSONDecodeError:
            return None
        is_complete = manifest.part_files == filesystem.count_part_files(
            self.spark, self.path
        )
        return manifest if is_complete else None

    def version(self) -> str | None:
        """Return an ID that changes with every write, or ``None`` if the table is incomplete."""
        manifest = self.receipt()
        return manifest.version if manifest else None

    def is_made_from(self, provenance: Mapping) -> bool:
        """Return whether the table is complete and was written with exactly this provenance."""
        manifest = self.receipt()
        return manifest is not None and manifest.made_from == provenance

    def read(self) -> DataFrame:
        """Read the table, raising ``MissingInputError`` if it is missing or incomplete."""
        manifest = self.receipt()
        if manifest is None:
            raise MissingInputError(f"no complete table is stored at {self.path}")
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            self.path
        )
