"""Read SQLite files into DataFrames in parallel, read-only and without a server.

The first job runs one task per table and splits it into key ranges of equal row counts, regardless
of gaps in the keys. The second infers the schema from the values in every range, because a SQLite
column may hold any type regardless of its declaration. A table is then read with a task per range.

SQLite cannot seek in remote or gzipped files. `get_seekable_path` streams such a file, of any size,
to local disk once per executor; a task holds only the pages it reads in memory.
"""

import sqlite3
from ast import literal_eval
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from biograph.errors import MissingInputError
from biograph.session import get_shuffle_partitions
from biograph.sources.streams import distribute_files, get_seekable_path, iter_task_rows
from biograph.storage.filesystem import Paths
from biograph.storage.scratch import materialize

ROWS_PER_RANGE = 250_000

_ROWS_PER_BATCH = 10_000
_RANGES_SCHEMA = "path string, table string, key string, start string, rows bigint"
_COLUMNS_SCHEMA = (
    "table string, column string, place bigint, declared string, classes string"
)
_USER_TABLES_QUERY = "SELECT name FROM sqlite_master WHERE type = 'table' AND substr(name, 1, 7) <> 'sqlite_'"


class SqliteDatabase:
    """Reader for the tables in one SQLite file, or sharded by row across several files."""

    def __init__(
        self, spark: SparkSession, paths: Paths, rows_per_range: int = ROWS_PER_RANGE
    ):
        tables = distribute_files(spark, paths).mapInArrow(
            _find_tables, "path string, table string"
        )
        ranges = _repartition_ranges(tables).mapInArrow(
            partial(_find_ranges, rows_per_range), _RANGES_SCHEMA
        )
        self._ranges = materialize(ranges)
        self._schemas = _schemas(
            _repartition_ranges(self._ranges).mapInArrow(
                _inspect_ranges, _COLUMNS_SCHEMA
            )
        )

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding SQLite's internal tables."""
        return sorted(self._schemas)

    def table(self, name: str) -> DataFrame:
        """Read all rows of a table. Columns that mix numbers and text are cast to string."""
        if name not in self._schemas:
            raise MissingInputError(
                f"the database has no table {name}; it has: {', '.join(self.table_names())}"
            )
        schema = self._schemas[name]
        ranges = _repartition_ranges(self._ranges.filter(F.col("table") == name))
        return ranges.mapInArrow(
            partial(_read_ranges, schema), from_arrow_schema(schema)
        )


def _repartition_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.repartition(get_shuffle_partitions(ranges.sparkSession))


def _schemas(column_info: DataFrame) -> dict[str, pa.Schema]:
    """Infer each table's schema across all ranges, collecting one row per column to the driver."""
    summary = (
        column_info.withColumn("class", F.explode_outer(F.split("classes", ",")))
        .groupBy("table", "column")
        .agg(
            F.min("place").alias("place"),
            F.min("declared").alias("declared"),
            F.collect_set("class").alias("classes"),
        )
    )
    fields_by_table: dict[str, list[pa.Field]] = {}
    for row in sorted(summary.collect(), key=lambda row: (row.place, row.column)):
        field = pa.field(
            row.column, _infer_column_type(row.declared, set(row.classes) - {"null"})
        )
        fields_by_table.setdefault(row.table, []).append(field)
    return {table: pa.schema(fields) for table, fields in fields_by_table.items()}


def _infer_column_type(declared_type: str, storage_classes: set[str]) -> pa.DataType:
    """Return the widest type of the observed storage classes, or use the declared type if none."""
    if not storage_classes:
        if "INT" in declared_type.upper():
            return pa.int64()
        is_real = any(
            keyword in declared_type.upper() for keyword in ("REAL", "FLOA", "DOUB")
        )
        return pa.float64() if is_real else pa.string()
    if "blob" in storage_classes:
        return pa.binary()
    if "text" in storage_classes:
        return pa.string()
    return pa.float64() if "real" in storage_classes else pa.int64()


def _connect(uri: str) -> closing[sqlite3.Connection]:
    connection = sqlite3.connect(
        f"file:{quote(get_seekable_path(uri))}?mode=ro", uri=True
    )
    connection.text_factory = partial(str, encoding="utf-8", errors="replace")
    return closing(connection)


def _quote_identifier(name: str) -> str:
    # SQLite treats an unknown double-quoted identifier as a string literal; backticks make it fail.
    return "`" + name.replace("`", "``") + "`"


def _get_column_info(
    connection: sqlite3.Connection, table: str
) -> list[tuple[str, str, int]]:
    """Return each column's name, declared type and primary key position (0 if not in the key)."""
    query = "SELECT name, type, pk FROM pragma_table_xinfo(?) WHERE hidden <> 1 ORDER BY cid"
    return connection.execute(query, [table]).fetchall()


def _get_storage_key(connection: sqlite3.Connection, table: str) -> str:
    """Return the clustering key: the rowid, or the primary key of a WITHOUT ROWID table."""
    columns = _get_column_info(connection, table)
    (without_rowid,) = connection.execute(
        "SELECT wr FROM pragma_table_list(?)", [table]
    ).fetchone()
    if without_rowid:
        pk_columns = sorted(
            (position, name) for name, _, position in columns if position
        )
        return ", ".join(_quote_identifier(name) for _, name in pk_columns)
    column_names = {name.lower() for name, _, _ in columns}
    return next(
        alias for alias in ("rowid", "_rowid_", "oid") if alias not in column_names
    )


def _build_key_scan_clause(table: str, key: str, start: tuple) -> str:
    """Build the SQL clauses to scan a table in key order from ``start`` (first row if empty)."""
    where_clause = f"WHERE ({key}) >= ({', '.join('?' * len(start))})" if start else ""
    return f"FROM {_quote_identifier(table)} {where_clause} ORDER BY {key}"


def _select_range(
    connection: sqlite3.Connection, key_range: dict, expressions: list[str]
) -> sqlite3.Cursor:
    start = literal_eval(key_range["start"])
    subquery = f"SELECT * {_build_key_scan_clause(key_range['table'], key_range['key'], start)} LIMIT {key_range['rows']}"
    return connection.execute(
        f"SELECT {', '.join(expressions)} FROM ({subquery})", start
    )


def _find_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in iter_task_rows(batches):
        with _connect(file["path"]) as connection:
            for (table,) in connection.execute(_USER_TABLES_QUERY).fetchall():
                yield pa.RecordBatch.from_pylist([file | {"table": table}])


def _find_ranges(
    rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table_ref in iter_task_rows(batches):
        with _connect(table_ref["path"]) as connection:
            key, start = _get_storage_key(connection, table_ref["table"]), ()
            while start is not None:
                key_range = {"key": key, "start": repr(start), "rows": rows}
                yield pa.RecordBatch.from_pylist([table_ref | key_range])
                next_start_clause = f"{_build_key_scan_clause(table_ref['table'], key, start)} LIMIT 1 OFFSET {rows}"
                start = connection.execute(
                    f"SELECT {key} {next_start_clause}", start
                ).fetchone()


def _inspect_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for key_range in iter_task_rows(batches):
        with _connect(key_range["path"]) as connection:
            names, declared_types, _ = zip(
                *_get_column_info(connection, key_range["table"]), strict=True
            )
            typeof_exprs = [
                f"group_concat(DISTINCT typeof({_quote_identifier(name)}))"
                for name in names
            ]
            storage_classes = _select_range(
                connection, key_range, typeof_exprs
            ).fetchone()
        yield pa.record_batch(
            {
                "table": [key_range["table"]] * len(names),
                "column": names,
                "place": range(len(names)),
                "declared": declared_types,
                "classes": pa.array(storage_classes, pa.string()),
            }
        )


def _read_ranges(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sqlite_types = {
        "int64": "INTEGER",
        "double": "REAL",
        "string": "TEXT",
        "binary": "BLOB",
    }
    casts = [
        f"CAST({_quote_identifier(field.name)} AS {sqlite_types[str(field.type)]})"
        for field in schema
    ]
    for key_range in iter_task_rows(batches):
        with _connect(key_range["path"]) as connection:
            cursor = _select_range(connection, key_range, casts)
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*rows, strict=True)), schema=schema)
