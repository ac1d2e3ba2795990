"""Delimited files and partitioned Parquet: loading, exporting and replacing.

Executors read and write every file in parallel; nothing passes through the
driver.  Only the single-file export is one task by definition.

Text formats follow these rules:

* TSV has no quote character.  A value holding a tab or line break would
  corrupt the line, so the write fails instead (checked per row in the JVM).
* CSV quotes a field holding a comma, quote or line break and doubles its
  quotes; leading and trailing spaces are kept.
* Timestamps are written in ISO form with microseconds, so a round trip is
  exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
DATE_FORMAT = "yyyy-MM-dd"
# Largest single export file, in bytes (5 GiB).
SINGLE_FILE_LIMIT_BYTES = 5_368_709_120


# ---------------------------------------------------------------------------
# Hadoop filesystem access (works for any filesystem URI Spark can reach).


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        str(s.getPath().toString())
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
        and not s.getPath().getName().startswith(("_", "."))
    )


def list_folders(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the folders directly in ``folder``; none if it doesn't exist."""
    fs, p = _fs_path(spark, folder)
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []


def file_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs_path(spark, path)
    return int(fs.getFileStatus(p).getLen())


def delete_own_output(spark: SparkSession, path: str) -> None:
    """Delete a file or folder the calling function wrote in the same call."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


# ---------------------------------------------------------------------------
# Writing delimited text


def reject_separators(df: DataFrame, pattern: str = "[\t\r\n]") -> DataFrame:
    """Fail the job on any string value holding a tab or line break."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(
                c.rlike(pattern),
                F.raise_error(F.lit(f"value of {f.name} holds a tab or line break")),
            ).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def _tsv_writer(df: DataFrame, header: bool):
    return (
        df.write.option("sep", "\t")
        .option("header", header)
        .option("compression", "gzip")
        .option("quote", "")
        .option("escapeQuotes", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
    )


def export_tsv_plain(df: DataFrame, target: str, single_file: bool = False) -> None:
    """Headerless gzipped TSV, NULL as an empty field; any error fails the job.

    Writes parallel part files unless ``single_file``.
    """
    out = reject_separators(df)
    if single_file:
        out = out.repartition(1)
    _tsv_writer(out, header=False).mode("overwrite").csv(target)


def export_tsv_chunked(df: DataFrame, target: str, lines: int = 1_000_000) -> None:
    """Gzipped TSV chunks: each file is a header plus at most ``lines - 1`` rows."""
    if lines < 2:
        raise ValueError("a chunk needs room for the header and one row")
    _tsv_writer(reject_separators(df), header=True).option("maxRecordsPerFile", lines - 1).mode(
        "overwrite"
    ).csv(target)


def read_tsv(spark: SparkSession, path: str, schema: StructType, header: bool) -> DataFrame:
    """Read TSV written by this module with ``schema``; empty fields read as NULL.

    Spark's CSV reader skips lines of nothing but white space, which rows of
    nothing but NULLs are.  Files without a header are therefore read as lines.
    """
    options = {
        "sep": "\t",
        "quote": "",
        "nullValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
        "dateFormat": DATE_FORMAT,
        "mode": "FAILFAST",
    }
    if not header:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        return spark.read.text(path).select(F.from_csv("value", ddl, options).alias("row")).select("row.*")
    return (
        spark.read.options(**options)
        .option("header", True)
        .schema(schema)
        .csv(path)
    )


def export_csv_single(
    df: DataFrame,
    folder: str,
    null_value: str = "NULL",
    max_bytes: int = SINGLE_FILE_LIMIT_BYTES,
) -> str:
    """Replace ``folder`` with exactly one gzipped CSV file holding one header.

    Fields holding a comma, quote or line break are quoted with quotes
    doubled; NULL is written as ``null_value``; spaces are kept.  The last
    stage is one task by definition (``repartition(1)`` keeps the work before
    it parallel).  Returns the file's path.  When the file exceeds
    ``max_bytes`` the export just written is removed and the call fails.
    """
    spark = df.sparkSession
    (
        df.repartition(1)
        .write.option("header", True)
        .option("compression", "gzip")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .mode("overwrite")
        .csv(folder)
    )
    parts = list_files(spark, folder, ".csv.gz")
    if len(parts) != 1:
        raise RuntimeError(f"expected one export file, found {len(parts)}")
    size = file_size(spark, parts[0])
    if size > max_bytes:
        delete_own_output(spark, folder)
        raise RuntimeError(f"export is {size} bytes, above the {max_bytes} byte limit")
    return parts[0]


def read_csv(spark: SparkSession, path: str, schema: StructType, null_value: str = "NULL") -> DataFrame:
    """Read a CSV written by :func:`export_csv_single`."""
    return (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("dateFormat", DATE_FORMAT)
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


# ---------------------------------------------------------------------------
# Loading delimited text by position


@dataclass(frozen=True)
class Field:
    """A target column: name, Spark type and, for text, a length limit in characters."""

    name: str
    data_type: str
    max_length: int | None = None


def load_delimited(
    spark: SparkSession, path: str, fields: list[Field], sep: str = "\t"
) -> tuple[DataFrame, DataFrame]:
    """Parse headerless delimited lines by position into (accepted, rejected).

    A line is rejected when its field count differs, a non-empty field fails
    its cast, or a text exceeds its length; ``rejected`` has the line and a
    reason.  Empty fields and ``\\N`` load as NULL.  There is no quote
    character.  Gzipped files are read one task per file.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), sep.replace("\\", "\\\\").replace("\t", "\\t"), -1)
    raw_cols: list[Column] = []
    for i, _ in enumerate(fields):
        v = F.get(parts, i)
        raw_cols.append(F.when(v.isin("", "\\N"), F.lit(None)).otherwise(v))
    staged = lines.select(
        F.col("value").alias("line"),
        F.size(parts).alias("__n"),
        *[c.alias(f"__raw{i}") for i, c in enumerate(raw_cols)],
    )
    typed = []
    problems = []
    for i, f in enumerate(fields):
        raw = F.col(f"__raw{i}")
        value = raw if f.data_type == "string" else raw.try_cast(f.data_type)
        typed.append(value.alias(f.name))
        problems.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad {f.name}")))
        if f.max_length is not None:
            problems.append(F.when(F.length(raw) > f.max_length, F.lit(f"too long {f.name}")))
    reason = F.when(F.col("__n") != len(fields), F.lit("field count")).otherwise(
        F.coalesce(*problems) if problems else F.lit(None)
    )
    checked = staged.select("line", reason.alias("reason"), *typed)
    accepted = checked.where(F.col("reason").isNull()).select(*[f.name for f in fields])
    rejected = checked.where(F.col("reason").isNotNull()).select("line", "reason")
    return accepted, rejected


_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def schema_of(fields: list[Field]) -> StructType:
    """The Spark schema of a list of target fields."""
    return StructType([StructField(f.name, _TYPES[f.data_type]) for f in fields])


# ---------------------------------------------------------------------------
# Partitioned Parquet


def gather_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Put rows of one folder into few tasks, and a large folder into several.

    Without this every task opens a file in every folder.  Rows are dealt by
    ranges of (columns, row hash), so there are at most as many files as tasks
    and folders together, and no folder has to pass through one task.
    """
    return df.repartitionByRange(*columns, F.xxhash64(*df.columns))


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Overwrite ``path`` entirely with one folder per value of ``column``."""
    gather_partitions(df, column).write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(column).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Replace only the partitions by ``columns`` present in ``df``; keep all others.

    Rows are written as they are dealt; see :func:`gather_partitions`.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_partitioned(spark: SparkSession, path: str, columns: list[str], column: str, data_type: str) -> DataFrame:
    """Read a partitioned table back with the partition column typed and in place."""
    df = spark.read.parquet(path)
    return df.withColumn(column, F.col(column).cast(data_type)).select(*columns)


def scan_date_partition(spark: SparkSession, root: str, run_date: str, column: str = "dt") -> DataFrame:
    """Read one ``column=YYYY-MM-DD`` folder of a date-partitioned Parquet dataset."""
    return spark.read.parquet(f"{root.rstrip('/')}/{column}={run_date}")
