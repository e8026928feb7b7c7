"""Silver layer: deduplicated taps with a standardized location and a success flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.text import ascii_upper, normalize_body_number, strip_key
from farelake.operators.columns import conform_to_schema, filter_not_null
from farelake.operators.merge import keep_first, upsert
from farelake.operators.skew import Lookup
from farelake.plans.bronze import BUS
from farelake.schemas import AUDIT_COLUMNS, SILVER

CARD = "card_number_var"

# Sort order for the taps of a card or gate; the id breaks timestamp ties.
TAP_ORDER = ("waktu_transaksi", "uuid")

# The only columns that a later run may update on an existing tap.
UPDATABLE_COLUMNS = ("lokasi_standardized", "is_pelanggan", *AUDIT_COLUMNS)

# The size of a row that holds only an :func:`id_hash`.
HASH_ROW_BYTES = 16


def id_hash() -> Column:
    """Return a 64-bit hash of the tap id. Hashes can collide, so use it only to find candidates."""
    return F.xxhash64("uuid")


def is_success() -> Column:
    """Return a predicate that is true for status ``S`` exactly, and null for a null status."""
    return F.col("status_var") == "S"


def card_brand() -> Column:
    """Return the trimmed, uppercased card type, or ``UNKNOWN`` if it is missing."""
    return F.coalesce(ascii_upper(strip_key(F.col("card_type_var"))), F.lit("UNKNOWN"))


def copy_precedence() -> list[Column]:
    """Return the deduplication sort order: earliest insert time (nulls last), then feed name."""
    return [F.asc_nulls_last("insert_on_dtm"), F.asc("sumber")]


def dedup_earliest(taps: DataFrame, unique_per_feed: bool = False) -> DataFrame:
    """Keep the earliest inserted row per tap id. Cheaper if ids are known to be unique per feed."""
    return keep_first(taps, SILVER.key, copy_precedence(), few_copies=unique_per_feed)


def drop_superseded_duplicates(taps: DataFrame) -> DataFrame:
    """Like :func:`dedup_earliest` for ids that are unique per feed, but without a full shuffle.

    The few superseded rows are computed once from three columns, and later passes only anti-join
    against them. Falls back to shuffling the taps by id if there are too many to broadcast.
    """
    join_keys = ["uuid", "sumber"]
    rank = F.row_number().over(Window.partitionBy("uuid").orderBy(*copy_precedence()))
    superseded = Lookup.measure(
        taps.withColumn("place", rank).filter("place > 1").select(*join_keys)
    )
    if not superseded.is_small:
        return dedup_earliest(taps, unique_per_feed=True)
    return taps.join(superseded.side(), join_keys, "anti").select(*taps.columns)


def standardize(taps: DataFrame) -> DataFrame:
    """Add the standardized location and the success flag to taps in the common schema."""
    raw_location = F.col("lokasi_var")
    location = F.when(BUS.sent(), normalize_body_number(raw_location)).otherwise(
        raw_location
    )
    return taps.withColumns(
        {"lokasi_standardized": location, "is_pelanggan": is_success()}
    )


def clean_taps(taps: DataFrame, unique_per_feed: bool = False) -> DataFrame:
    """Deduplicate and standardize taps in the common schema, preserving all input columns."""
    return standardize(dedup_earliest(taps, unique_per_feed))


def clean_taps_with_partial_shuffle(taps: DataFrame) -> DataFrame | None:
    """Like :func:`clean_taps`, but shuffle only the taps whose id may be duplicated.

    Returns None if there are too many such ids to broadcast. Scans the input three times.
    """
    counts = taps.groupBy(id_hash().alias("id_hash")).count()
    dup_hashes = Lookup.measure(
        counts.filter("count > 1").select("id_hash"), HASH_ROW_BYTES
    )
    if not dup_hashes.is_small:
        return None
    unique_taps, dup_candidates = (
        taps.join(dup_hashes.side(), id_hash() == F.col("id_hash"), how)
        for how in ("anti", "semi")
    )
    return standardize(unique_taps).unionByName(clean_taps(dup_candidates))


def merge_taps(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert taps, updating only ``UPDATABLE_COLUMNS``: fare and time corrections are ignored."""
    return upsert(
        target, conform_to_schema(source, SILVER.types), SILVER.key, UPDATABLE_COLUMNS
    )


def successful_taps(taps: DataFrame, *required_cols: str) -> DataFrame:
    """Return the successful taps that have no nulls in ``required_cols``."""
    return filter_not_null(taps, "is_pelanggan", *required_cols).filter("is_pelanggan")


def card_taps(taps: DataFrame, *required_cols: str) -> DataFrame:
    """Return the successful taps with a non-null card number, timestamp and ``required_cols``."""
    return successful_taps(taps, CARD, "waktu_transaksi", *required_cols)
