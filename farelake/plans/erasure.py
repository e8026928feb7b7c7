"""Redact or drop the rows of erased cards, which are tracked by a digest of the card number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.text import strip_key
from farelake.operators.skew import lookup_join
from farelake.plans.silver import CARD
from farelake.schemas import Table

# PII columns that identify or locate a rider. No report depends on them.
PERSONAL_COLUMNS = (
    CARD,
    "balance_before_int",
    "balance_after_int",
    "transcode_txt",
    "p_latitude_flo",
    "p_longitude_flo",
)


def requested_card_digests(requests: DataFrame) -> DataFrame:
    """Return the distinct ``card_digest`` values of the requests' trimmed, non-blank card numbers."""
    return requests.select(_card_digest(strip_key(F.col(CARD)))).dropna().distinct()


def flag_erased_cards(df: DataFrame, erased_cards: DataFrame) -> DataFrame:
    """Add ``is_erased``, true where the row's untrimmed card number matches an erased card."""
    flags = erased_cards.withColumn("is_erased", F.lit(True))
    joined = lookup_join(
        df.select("*", _card_digest(F.col(CARD))), flags, ["card_digest"], "left"
    )
    return joined.select(*df.columns, F.col("is_erased").isNotNull().alias("is_erased"))


def redact_erased_cards(taps: DataFrame, erased_cards: DataFrame) -> DataFrame:
    """Set the PII columns of erased cards to null, without dropping any taps."""
    pii_columns = [name for name in PERSONAL_COLUMNS if name in taps.columns]
    redactions = {
        name: F.when(~F.col("is_erased"), F.col(name)) for name in pii_columns
    }
    return (
        flag_erased_cards(taps, erased_cards).withColumns(redactions).drop("is_erased")
    )


def apply_erasure(df: DataFrame, table: Table, erased_cards: DataFrame) -> DataFrame:
    """Redact erased cards' rows if the target table has fares that reports need, else drop them."""
    if "fare_int" in table.columns:
        return redact_erased_cards(df, erased_cards)
    return flag_erased_cards(df, erased_cards).filter("NOT is_erased").drop("is_erased")


def _card_digest(card_number: Column) -> Column:
    return F.sha2(card_number, 256).alias("card_digest")
