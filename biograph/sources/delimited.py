"""Read and write well-formed delimited text using Spark's CSV data source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from biograph.functions.text import named
from biograph.sources.lines import read_compressed_lines
from biograph.storage.filesystem import Paths, to_path_list, replacing
from biograph.storage.scratch import scratch_folder

# Quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
_CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With column pruning, a wrong field count goes undetected if the missing fields are not selected.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "columnPruning": False,
    "enforceSchema": False,
}


def read_delimited(
    spark: SparkSession,
    paths: Paths,
    *,
    delimiter: str = ",",
    column_names: Sequence[str] | None = None,
    codec: str | None = None,
    infer_types: bool = True,
) -> DataFrame:
    """Read one or more delimited files with the same layout into a DataFrame.

    The first line of each file is its header, unless ``column_names`` is given. Compression is
    inferred from the file extension unless ``codec`` is set. Empty fields are read as empty strings
    in string columns and as null otherwise. A line with the wrong number of fields or a file with
    a mismatched header fails the job. Schema inference requires an extra pass over the data.
    """
    if codec is not None:
        paths = _decompress(spark, paths, codec)
    df = spark.read.options(**_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS).csv(
        to_path_list(paths),
        sep=delimiter,
        header=column_names is None,
        inferSchema=infer_types,
    )
    if column_names is not None:
        if not df.columns:
            df = df.select(*(F.lit("") for _ in column_names))
        df = df.toDF(*column_names)
    return df.select(*map(_widen_type, df.schema))


def write_delimited(df: DataFrame, path: str, delimiter: str = "\t") -> None:
    """Write a directory of UTF-8 files, each with a header, overwriting any existing export.

    Nulls are written as empty fields. Fields containing the delimiter, a quote or a line break
    are quoted.
    """
    extension = "tsv" if delimiter == "\t" else "csv"
    writer = df.write.options(
        **_CSV_DIALECT_OPTIONS, extension=extension, emptyValue=""
    )
    with replacing(df.sparkSession, path) as staging_path:
        writer.csv(staging_path, sep=delimiter, header=True)


def read_export(
    spark: SparkSession, path: str, schema: StructType | str, delimiter: str = "\t"
) -> DataFrame:
    """Read the output of `write_delimited`, including multiline fields; empty fields are null."""
    reader = spark.read.options(
        **_CSV_DIALECT_OPTIONS, **_STRICT_READ_OPTIONS, multiLine=True, lineSep="\n"
    )
    return reader.csv(path, schema=schema, sep=delimiter, header=True)


def _widen_type(field: StructField) -> Column:
    """Cast int to bigint and fill null strings with "" to keep the schema stable across inputs."""
    column = named(field.name)
    if isinstance(field.dataType, IntegerType):
        column = column.cast("bigint")
    elif isinstance(field.dataType, StringType):
        column = F.coalesce(column, F.lit(""))
    return column.alias(field.name)


def _decompress(spark: SparkSession, paths: Paths, codec: str) -> str:
    """Decompress files into the scratch directory, since Spark only infers codecs by extension."""
    scratch_dir = scratch_folder(spark, "plain")
    lines = read_compressed_lines(spark, paths, codec).withColumn(
        "file_name", F.md5("file_name")
    )
    sorted_lines = lines.sortWithinPartitions("file_name", "line_no")
    sorted_lines.drop("line_no").write.partitionBy("file_name").text(scratch_dir)
    return f"{scratch_dir}/*/part-*"
