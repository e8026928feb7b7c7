"""Read and write CSV files with a header row, untrimmed text and quotes escaped by doubling."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from operator import call

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.columns import conform_to_schema
from farelake.schemas import Table
from farelake.session import run_in_parallel, materialize_measured, observe_metrics

RECORDS_PER_PIECE = 250_000
MALFORMED_TEXT = "malformed_text"

_RECORD = r'((?:[^"\n]++|"[^"]*+")*+)\n'
_PIECE_NAME = r"part-(\d+)-(.*)-c(\d+)\.csv"
# A quote between two ordinary characters can neither open nor close a field.
_FIELD_QUOTE = r'(?<![^,"\ufeff])"|"(?![^,"])'


class MissingColumns(ValueError):
    """Raised when a file's header is missing required columns."""


class MalformedFile(ValueError):
    """Raised for malformed CSV. ``malformed_rows`` is None if record boundaries are ambiguous."""

    def __init__(self, path: str, malformed_rows: int | None = None):
        reason = "a quote that is never closed"
        if malformed_rows is not None:
            reason = (
                f"{malformed_rows} records with more or fewer fields than its header"
            )
        super().__init__(f"{path} has {reason}")
        self.malformed_rows = malformed_rows


@dataclass(frozen=True)
class ParsedFile:
    """A file's valid ``records``, plus the raw text and count of its ``malformed`` records."""

    records: DataFrame
    malformed: DataFrame
    malformed_rows: int


def parse_csv(
    spark: SparkSession,
    path: str,
    table: Table,
    required: tuple[str, ...] = (),
    multiline: bool = True,
    strict: bool = False,
) -> ParsedFile:
    """Parse a CSV file or folder once, returning the table's columns as strings.

    Columns are matched by header name: missing columns are null unless ``required``, unknown
    columns are dropped, and empty fields are null. All files in a folder must share one header.

    A record with more or fewer fields than the header is malformed, and fails the file if
    ``strict`` is set. An unclosed quote always fails it, as it consumes the following records.

    Fields may contain line breaks, so each file is read by a single task. Split a large feed into
    many files, or pass ``multiline=False`` if no field contains a line break.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=multiline,
        enforceSchema=False,
        encoding="UTF-8",
        columnNameOfCorruptRecord=MALFORMED_TEXT,
    )
    schema = reader.csv(path).schema
    header = {name.lower() for name in schema.names}
    if missing := [name for name in required if name not in header]:
        raise MissingColumns(f"{path} has no column {', '.join(missing)}")

    reader = reader.schema(schema.add(MALFORMED_TEXT, "string"))
    parsed_df = reader.csv(path, unescapedQuoteHandling="RAISE_ERROR")
    check_quotes = partial(_check_quotes, spark, path)
    parse = partial(materialize_measured, parsed_df, malformed=F.count(MALFORMED_TEXT))
    try:
        _, (parsed_df, metrics) = run_in_parallel(spark, call, [check_quotes, parse])
    except Py4JJavaError as error:
        if "Unescaped quote character" not in str(error):
            raise
        raise MalformedFile(path) from error
    if strict and metrics["malformed"]:
        raise MalformedFile(path, metrics["malformed"])
    is_valid = F.col(MALFORMED_TEXT).isNull()
    valid_df = conform_to_schema(parsed_df.filter(is_valid), table.as_text().types)
    malformed_df = parsed_df.filter(~is_valid).select(MALFORMED_TEXT)
    return ParsedFile(valid_df, malformed_df, metrics["malformed"])


def read_csv(
    spark: SparkSession, path: str, table: Table, required: tuple[str, ...] = ()
) -> DataFrame:
    """Read all records with :func:`parse_csv`, raising an error if any are malformed."""
    return parse_csv(spark, path, table, required, strict=True).records


def _check_quotes(spark: SparkSession, path: str) -> None:
    """Raise on unbalanced quotes, which the CSV parser only detects if another quote follows."""
    quote_count = F.regexp_count("value", F.lit(_FIELD_QUOTE))
    lines_df = spark.read.text(path).filter(F.col("value").contains('"'))
    counts_df = lines_df.groupBy("_metadata.file_path").agg(
        F.sum(quote_count).alias("quotes")
    )
    if malformed_file := counts_df.filter("quotes % 2 = 1").first():
        raise MalformedFile(malformed_file.file_path)


def write_csv(rows: DataFrame, folder: str, line_sep: str = "\n") -> int:
    """Write rows to a new folder as ordered part files and return the row count.

    Every part file has a header. Booleans are written as ``True`` and ``False``, timestamps have
    microsecond precision, and both nulls and empty strings become empty fields.
    """
    bool_cols = [name for name, dtype in rows.dtypes if dtype == "boolean"]
    as_text = {
        name: F.when(F.col(name), "True").when(~F.col(name), "False")
        for name in bool_cols
    }
    rows, observation = observe_metrics(rows.withColumns(as_text), rows=F.count("*"))
    rows.write.options(
        header=True,
        escape='"',
        emptyValue="",
        lineSep=line_sep,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
        maxRecordsPerFile=RECORDS_PER_PIECE,
    ).csv(folder)
    return observation.get["rows"]


def read_csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw records of a folder written by :func:`write_csv` as if it were a single file.

    ``line_no`` 0 is the header and ``line`` is a record's text without its line terminator.
    """
    parts_df = spark.read.text(folder, wholetext=True).select(
        "_metadata.file_name",
        F.regexp_extract_all("value", F.lit(_RECORD), 1).alias("records"),
    )
    sizes_df = parts_df.select(
        "file_name",
        F.regexp_extract("file_name", _PIECE_NAME, 1).cast("long").alias("task"),
        F.regexp_extract("file_name", _PIECE_NAME, 2).alias("job"),
        F.regexp_extract("file_name", _PIECE_NAME, 3).cast("long").alias("piece"),
        (F.size("records") - 1).alias("size"),
    )
    part_window = Window.partitionBy("job").orderBy("task", "piece")
    offsets_df = sizes_df.select(
        "file_name",
        (F.row_number().over(part_window) == 1).alias("is_first"),
        (F.sum("size").over(part_window) - F.col("size")).alias("offset"),
    )
    df = parts_df.join(offsets_df, "file_name").select(
        "is_first", "offset", F.posexplode("records")
    )
    return df.filter("pos > 0 OR is_first").selectExpr(
        "offset + pos AS line_no", "col AS line"
    )
