"""Delimited-text sinks and scans with an explicit dialect.

Two dialects occur: plain comma CSV with ``NA`` for missing values, and the
continental dialect with ``;`` between fields and ``,`` as decimal mark.
Spark's CSV reader cannot parse a decimal comma into a double (it yields
NULL), so the continental scan reads doubles as text and converts them with
``translate`` before a strict cast.  Lines that do not parse are kept aside
through the reader's corrupt-record column rather than silently dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"
FILE_NAME = "_file_name"


@dataclass(frozen=True)
class Dialect:
    sep: str = ","
    decimal: str = "."
    null_value: str = "NA"
    quote: str = '"'
    header: bool = True
    # Microseconds and the zone offset are written, so timestamps read back exactly.
    timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


COMMA = Dialect()
SEMICOLON = Dialect(sep=";", decimal=",")


def write_delimited(df: DataFrame, path: str, dialect: Dialect = COMMA, partition_by=None) -> None:
    """Write ``df`` as delimited text; doubles use the dialect's decimal mark."""
    out = df
    if dialect.decimal != ".":
        out = out.select(
            *[
                F.translate(F.col(f.name).cast("string"), ".", dialect.decimal).alias(f.name)
                if isinstance(f.dataType, (T.DoubleType, T.FloatType))
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
    writer = (
        out.write.mode("errorifexists")
        .option("header", dialect.header)
        .option("sep", dialect.sep)
        .option("nullValue", dialect.null_value)
        .option("quote", dialect.quote)
        .option("escape", dialect.quote)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", dialect.timestamp_format)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


@dataclass
class ScanResult:
    """Parsed rows and the raw lines that failed to parse."""

    rows: DataFrame
    rejected: DataFrame


def parse_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    dialect: Dialect = COMMA,
    glob: str | None = None,
    with_file_name: bool = False,
) -> DataFrame:
    """Parse delimited text with ``schema`` (no inference) into typed rows flagged ``_bad``.

    With a decimal comma, double columns are read as text and converted.  A
    line that does not fit the schema gets ``_bad`` true and its raw text in
    ``_line``.  The header of every file must name the schema's columns in
    order, or the scan fails.  ``glob`` keeps only matching file names;
    ``with_file_name`` adds the source file's name as ``_file_name``.
    """
    decimal_cols = {
        f.name
        for f in schema.fields
        if dialect.decimal != "." and isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    read_fields = [
        T.StructField(f.name, T.StringType() if f.name in decimal_cols else f.dataType, True)
        for f in schema.fields
    ]
    read_schema = T.StructType(read_fields + [T.StructField(CORRUPT, T.StringType(), True)])
    reader = (
        spark.read.schema(read_schema)
        .option("header", dialect.header)
        .option("sep", dialect.sep)
        .option("nullValue", dialect.null_value)
        .option("quote", dialect.quote)
        .option("escape", dialect.quote)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", dialect.timestamp_format)
    )
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.csv(path)
    texts = sorted(decimal_cols)
    converted = raw.select(
        *[
            F.expr(f"try_cast(translate(`{f.name}`, '{dialect.decimal}', '.') AS DOUBLE)").alias(f.name)
            if f.name in decimal_cols
            else F.col(f.name)
            for f in schema.fields
        ],
        *([F.col("_metadata.file_name").alias(FILE_NAME)] if with_file_name else []),
        F.col(CORRUPT),
        *[F.col(name).alias(f"_text_{i}") for i, name in enumerate(texts)],
    )
    # A decimal field whose text does not convert is a malformed line as well.
    bad = F.col(CORRUPT).isNotNull()
    for i, name in enumerate(texts):
        bad = bad | (F.col(f"_text_{i}").isNotNull() & F.col(name).isNull())
    line = F.when(bad, F.coalesce(F.col(CORRUPT), F.to_json(F.struct(*[F.col(f"_text_{i}") for i in range(len(texts))]))))
    return converted.select(
        *[f.name for f in schema.fields], *([FILE_NAME] if with_file_name else []),
        bad.alias("_bad"), line.alias("_line"),
    )


def import_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    out: str,
    dialect: Dialect = COMMA,
    glob: str | None = None,
    with_file_name: bool = False,
) -> ScanResult:
    """Parse delimited text once into Parquet below ``out``, good and bad lines apart.

    One pass over the text writes ``out`` partitioned by ``_bad``; the typed
    rows and the set-aside lines are then Parquet scans of their partitions,
    so later counts and filters never re-parse the text.
    """
    parsed = parse_delimited(spark, path, schema, dialect, glob, with_file_name)
    parsed.write.mode("errorifexists").partitionBy("_bad").parquet(out)
    landed = spark.read.parquet(out)
    # Partition values come back as text: "true" holds the bad lines.
    is_bad = F.col("_bad").cast("string") == F.lit("true")
    keep = [f.name for f in schema.fields] + ([FILE_NAME] if with_file_name else [])
    rows = landed.where(~is_bad).select(*[F.col(c).cast(schema[c].dataType) if c in schema.names else F.col(c) for c in keep])
    rejected = landed.where(is_bad).select(
        *([FILE_NAME] if with_file_name else []), F.col("_line").alias("line")
    )
    return ScanResult(rows=rows, rejected=rejected)


def import_named_files(
    spark: SparkSession, folder: str, schema: T.StructType, name_col: str, out: str,
    dialect: Dialect = COMMA, extension: str = "csv", prefix: str = "",
) -> ScanResult:
    """Import every ``*.<extension>`` file of ``folder``; ``name_col`` is the file name without its last extension.

    A ``prefix`` that all file names share is taken off; one is needed where a
    name could begin with ``_`` or ``.``, as Spark passes over such files.
    Files of other kinds in the folder are ignored.  A file whose header does
    not name the schema's columns fails the import.
    """
    res = import_delimited(spark, folder, schema, out, dialect, glob=f"{prefix}*.{extension}", with_file_name=True)
    stem = F.substring(F.regexp_replace(F.col(FILE_NAME), r"\.[^.]*$", ""), len(prefix) + 1, 1 << 20)
    rows = res.rows.select(stem.alias(name_col), *[f.name for f in schema.fields])
    return ScanResult(rows=rows, rejected=res.rejected)
