"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the dataset directory. All but the
last preserve their input columns and keep ``n_chars`` in sync with the text. In every stage, null
text is treated as empty and retained, extra columns pass through regardless of their names, and
empty input yields no rows. Text is never truncated. The third stage also deduplicates identical
rows; ties between near duplicates with the same id are broken by a hash of their text.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.frames import materialize_with_cleanup
from farelake.llm.jaccard_join import drop_near_duplicates
from farelake.llm.line_dedup import drop_common_lines
from farelake.llm.packing import assemble_sequences, pack_pieces
from farelake.llm.queries import (
    TOXIC_FROM_SCORE,
    tokenize_with_checksums,
    read_table,
    train_toxicity_model,
)
from farelake.llm.repeats import remove_repeats
from farelake.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels."""
    return docs.filter(
        train_toxicity_model(spark, docs, sf_dir).score(F.col("text"))
        < TOXIC_FROM_SCORE
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. No documents are dropped."""
    return _apply_operator(drop_common_lines, docs, min_documents=10)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of each near-duplicate group (five-word shingles, Jaccard threshold 0.8)."""
    return _apply_operator(drop_near_duplicates, docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages of 200+ bytes. No documents are dropped."""
    return _apply_operator(remove_repeats, docs, min_length=200)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 4,096-token sequence."""
    return pack_pieces(tokenize_with_checksums(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("ngram_jaccard_join", keep_one_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each result in the shared directory.

    A stage's intermediate tables are released as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline on a dataset folder and write its padded training sequences."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args()
    chunks = run(build_session("corpus pipeline"), args.data)
    assemble_sequences(chunks, args.pad_id).write.parquet(args.output)


def _apply_operator(
    operator: Callable[..., DataFrame], docs: DataFrame, **kwargs: float
) -> DataFrame:
    """Apply an operator and recompute ``n_chars``, aliasing extra columns to avoid collisions."""
    core_columns = ("doc_id", "text", "n_chars")
    aliases = [
        name if name in core_columns else f"column_{i}"
        for i, name in enumerate(docs.columns)
    ]
    result = operator(docs.toDF(*aliases), **kwargs)
    with_lengths = result.withColumn("n_chars", F.length("text").cast("long"))
    return with_lengths.select(*aliases).toDF(*docs.columns)


if __name__ == "__main__":
    main()
