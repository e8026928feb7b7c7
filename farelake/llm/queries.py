"""Queries that run each corpus operator on a full dataset table and report counts and digests."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.llm import bpe, licences, packing, quality, toxicity
from farelake.llm.embedding_dedup import find_near_duplicate_vectors
from farelake.llm.jaccard_join import find_near_duplicate_groups
from farelake.llm.line_dedup import drop_common_lines
from farelake.llm.repeats import remove_repeats
from farelake.llm.wrappers import extract_main_text

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
TOXIC_FROM_SCORE = 0.3

_SMALL_FILE = 128 * 2**20

# SQL fragments shared by the DuckDB reference queries.
_CASES = f"'{ascii_uppercase}', '{ascii_lowercase}'"
_COMPONENTS = """reach AS (
    SELECT a AS member, a FROM links UNION SELECT member, b FROM reach JOIN links USING (a)),
components AS (SELECT member, min(a) AS smallest FROM reach GROUP BY 1)"""


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def read_partitioned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents, repartitioning a single small file so it does not run as one task."""
    docs = read_table(spark, sf_dir, "documents")
    if len(docs.inputFiles()) > 1 or docs.filter(
        f"_metadata.file_size > {_SMALL_FILE}"
    ).take(1):
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    return bpe.round_trip(read_partitioned_documents(spark, sf_dir), ranks).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules."""
    evaluated_df = quality.apply_quality_rules(
        read_partitioned_documents(spark, sf_dir)
    )
    base_failed = F.array_contains(F.array(*quality.base_rules().values()), True)
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated_df.select(
        "doc_id", *metric_columns, base_failed.alias("base_failed"), "kept"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans of at least 200 bytes; return counts and a digest per document."""
    deduped_df = remove_repeats(read_table(spark, sf_dir, "documents"), min_length=200)
    span_lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        F.aggregate(span_lengths, F.lit(0).cast("long"), lambda acc, n: acc + n).alias(
            "n_removed"
        ),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines shared by at least ten documents; return counts and a digest per document."""
    deduped_df = drop_common_lines(
        read_table(spark, sf_dir, "documents"), min_documents=10
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)),
keyed AS (
    SELECT *, regexp_replace(translate(line, {_CASES}), '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key
    FROM lines),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS goes FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '')) kept_sha256
FROM judged GROUP BY 1"""


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at cosine similarity >= 0.95."""
    return find_near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), threshold=0.95
    )


EMBEDDING_DEDUP_SQL = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN v IF isfinite(x)]) = len(v) AND len([x FOR x IN v IF x <> 0]) > 0),
links AS (
    SELECT a.vec_id AS a, b.vec_id AS b FROM usable a, usable b
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.v, b.v) >= 0.95),
{_COMPONENTS}
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    coalesce(smallest, vec_id) AS component_id, component_id = vec_id AS kept
FROM embeddings LEFT JOIN components ON member = vec_id"""


def ngram_jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by three-word shingles at Jaccard similarity >= 0.9."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), words=3, threshold=0.9
    )


NGRAM_JACCARD_JOIN_SQL = rf"""
WITH RECURSIVE spelled AS (
    SELECT doc_id, regexp_extract_all(translate(text, {_CASES}), '[^ \t-\r]+') AS w FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2])
        FOR i IN range(1, greatest(len(w) - 1, 2))]) AS shingle
    FROM spelled WHERE len(w) > 0),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 90 * (a.n + b.n - count(*))),
{_COMPONENTS}
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = d.doc_id) AS n_shingles,
    coalesce(smallest, doc_id) AS component_id
FROM documents d LEFT JOIN components ON member = doc_id"""


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and split the documents, adding an ``ids_crc32`` checksum to each piece."""
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    )
    pieces_df = packing.tokenize_and_split(docs, tokenizer, END_OF_DOCUMENT_ID)
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def sequence_packing(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's sequence and offset."""
    pieces_df = tokenize_with_checksums(
        read_partitioned_documents(spark, sf_dir), tokenizer_dir
    )
    return packing.pack_pieces(pieces_df.drop("ids"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    scanned_df = licences.scan_licences(read_partitioned_documents(spark, sf_dir))
    return licences.summarize_matches(scanned_df)


def html_extraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted_df = extract_main_text(read_table(spark, sf_dir, "pages"))
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def is_held_out() -> Column:
    """Flag the 25% holdout split, whose labels must not be used for training. Never null."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on the dataset's labels, excluding the holdout split."""
    return toxicity.train(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out())
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, sf_dir, "documents")
    score = train_toxicity_model(spark, docs, sf_dir).score(F.col("text"))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM_SCORE).cast("int")
    )
