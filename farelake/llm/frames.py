"""Shared DataFrame and column helpers for corpus operators. All data processing runs in the JVM."""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable
from contextvars import ContextVar, copy_context

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.session import new_scratch_path, get_shared_dir
from farelake.sources.filesystem import FolderManager

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_SKEWED_KEYS = 20_000
_WORKING_FOLDER: ContextVar[str | None] = ContextVar("working_folder", default=None)


def text_or_empty(column: str = "text") -> Column:
    """Cast ``column`` to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Build a key that distinguishes documents with null or duplicate ids; equal rows share it."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def pack_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Select ``row_key`` and ``text``, packing all other columns into the ``rest`` struct."""
    passthrough = F.struct(
        *[_quote_identifier(name) for name in docs.columns if name != "text"]
    )
    return docs.select(row_key(), text_or_empty(), passthrough).toDF(
        "row_key", "text", "rest"
    )


def restore_passthrough_columns(
    df: DataFrame, columns: list[str], **overrides: Column
) -> DataFrame:
    """Undo :func:`pack_passthrough_columns`, replacing or appending columns from ``overrides``."""
    projection = {
        name.lower(): F.col("rest").getField(name).alias(name) for name in columns
    }
    projection |= {name: value.alias(name) for name, value in overrides.items()}
    return df.select(*projection.values())


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the much faster ``lower`` when the text is pure ASCII."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func`` so nested lambdas do not recompute it per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back so the data survives executor loss.

    Upstream shuffle files are not needed after the write, so Spark is told to delete them
    immediately. Shuffle disk usage is then bounded by the largest step, not the sum of all steps.
    """
    spark = df.sparkSession
    working_dir = _WORKING_FOLDER.get()
    path = (
        f"{working_dir}/{uuid.uuid4().hex}"
        if working_dir
        else new_scratch_path(spark, "corpus")
    )
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job`` and delete its intermediate tables, even on failure.

    Intermediate tables are written to a new directory for each call, and nothing else is deleted.
    """
    folder_manager = FolderManager(spark, get_shared_dir(spark))
    folder_name = folder_manager.new_name("farelake/working-")
    context = copy_context()
    context.run(_WORKING_FOLDER.set, f"{folder_manager.path}/{folder_name}")
    try:
        return materialize(context.run(job))
    finally:
        folder_manager.remove_if_own(folder_name)


def skew_aware_join(
    facts: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner- or anti-join ``facts`` with a narrow ``summary`` that has one row per join key.

    Both inputs should be materialized. The summary's ``n_rows`` is the fact count per key. Summary
    rows for hot keys, those with more than 1/20,000 of the total count, are broadcast; there can be
    at most 20,000 of them. The remaining keys have too few rows to skew a shuffle.
    """
    total_rows = summary.agg(F.sum("n_rows")).first()[0] or 0
    is_hot = F.col("n_rows") > total_rows // _MAX_SKEWED_KEYS
    hot_keys = F.broadcast(summary.filter(is_hot))
    non_skewed = facts.join(hot_keys, key, "left_anti").join(
        summary.filter(~is_hot), key, how
    )
    return (
        non_skewed
        if how == "left_anti"
        else facts.join(hot_keys, key).unionByName(non_skewed)
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
