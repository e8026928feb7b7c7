"""Load tap CSV files into the typed source tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.jobs.erasure import apply_prior_erasures
from farelake.operators.columns import union_all
from farelake.plans.bronze import SOURCE_TABLES, Feed
from farelake.plans.seed import accepted_rows, judge_records, rejected_records
from farelake.schemas import Table
from farelake.session import run_in_parallel, materialize
from farelake.sources.csv_files import MALFORMED_TEXT, parse_csv
from farelake.sources.warehouse import StagedWrite, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SeedCounts:
    """Record counts for one input file. ``rejected`` includes the malformed records."""

    loaded: int
    rejected: int
    malformed: int = 0

    @property
    def read(self) -> int:
        """Total number of records read from the file."""
        return self.loaded + self.rejected


def seed_sources(
    warehouse: Warehouse,
    files: Mapping[Feed, str],
    multiline: bool = True,
    strict: bool = False,
) -> dict[Feed, SeedCounts]:
    """Overwrite each feed's source table with the valid records from its file.

    Invalid records go to the quarantine table; those with the wrong number of fields are stored as
    raw text. With ``strict``, a wrong field count fails the whole file. An unclosed quote always
    does. If any file fails to load, no table is modified.
    """

    def stage_file(feed: Feed) -> tuple[list[StagedWrite], SeedCounts]:
        table = SOURCE_TABLES[feed]
        parsed = parse_csv(
            warehouse.spark, files[feed], table, table.key, multiline, strict
        )
        validated_df = materialize(judge_records(parsed.records, table))
        malformed_df = parsed.malformed.withColumn("reason", F.lit("malformed"))
        rejected_df = union_all([rejected_records(validated_df), malformed_df])
        outputs = {
            table: accepted_rows(validated_df, table),
            get_quarantine_table(feed): rejected_df,
        }

        def stage_table(target: Table) -> StagedWrite:
            return warehouse.stage(
                target, apply_prior_erasures(warehouse, target, outputs[target])
            )

        accepted, rejected = run_in_parallel(warehouse.spark, stage_table, outputs)
        return [accepted, rejected], SeedCounts(
            accepted.rows, rejected.rows, parsed.malformed_rows
        )

    results = run_in_parallel(warehouse.spark, stage_file, files)
    warehouse.publish(*(write for writes, _ in results for write in writes))
    counts = {feed: count for feed, (_, count) in zip(files, results)}
    for feed, count in counts.items():
        log.info(
            "%s: read %d records and loaded %d", files[feed], count.read, count.loaded
        )
    return counts


def validate_records(
    warehouse: Warehouse, records: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Dry-run a load: count each feed's records by outcome and quarantine the rejected ones."""

    def validate_feed(feed: Feed) -> tuple[StagedWrite, DataFrame]:
        table = SOURCE_TABLES[feed]
        validated_df = materialize(judge_records(records[feed], table))
        outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
        return (
            warehouse.stage(get_quarantine_table(feed), rejected_records(validated_df)),
            validated_df.select(F.lit(feed.name).alias("sumber"), outcome),
        )

    staged, outcomes = zip(*run_in_parallel(warehouse.spark, validate_feed, records))
    warehouse.publish(*staged)
    return (
        union_all(outcomes)
        .groupBy("sumber", "outcome")
        .agg(F.count("*").alias("row_count"))
    )


def get_quarantine_table(feed: Feed) -> Table:
    """Return the table that stores rejected records from the feed's latest file as strings."""
    text_table = SOURCE_TABLES[feed].as_text()
    return Table(
        text_table.name, {**text_table.columns, MALFORMED_TEXT: "string"}
    ).quarantine()


def read_stored_feeds(warehouse: Warehouse) -> dict[Feed, DataFrame]:
    """Read both feeds from the warehouse's source tables."""
    return {feed: warehouse.read(table) for feed, table in SOURCE_TABLES.items()}
