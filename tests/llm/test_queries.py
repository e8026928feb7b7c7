"""Test the corpus queries on the sample dataset against SQL, brute-force results and labels."""

import hashlib
import html
import re
import zlib

import pyarrow.parquet as pq
import pytest

from farelake.llm import queries
from farelake.queries.catalog import sql_of
from tests.compare import assert_matches_sql, recorded_plans
from tests.llm.corpora import to_multiset
from tests.llm.test_repeats import brute_force


@pytest.fixture
def sample(sample_dir):
    """Return a function that reads two columns of a sample table as a key-value dict."""

    def read_as_dict(table_name, *columns):
        table = pq.read_table(
            f"{sample_dir}/{table_name}.parquet", columns=list(columns)
        )
        return dict(zip(*table.to_pydict().values()))

    return read_as_dict


@pytest.mark.parametrize(
    "name", ["line_dedup", "embedding_dedup", "ngram_jaccard_join"]
)
def test_results_match_sql(spark, sample_dir, name):
    query = getattr(queries, name)
    assert_matches_sql(query(spark, sample_dir), sql_of(query), sample_dir)


def test_suffix_array_dedup_matches_brute_force(spark, sample_dir, sample):
    expected = brute_force(sample("documents", "doc_id", "text").items(), 200)
    assert to_multiset(queries.suffix_array_dedup(spark, sample_dir)) == to_multiset(
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, retained in expected
    )


def test_bpe_round_trip_is_lossless(spark, sample_dir, sample):
    texts = sample("documents", "doc_id", "text")
    result_df = queries.bpe_round_trip(spark, sample_dir).select(
        "doc_id", "decoded_sha256"
    )
    assert to_multiset(result_df) == to_multiset(
        (n, hashlib.sha256(texts[n].encode()).hexdigest()) for n in texts
    )


def test_quality_rules_agree_with_labels(spark, sample_dir, sample):
    labels = sample("labels", "doc_id", "quality")
    results = (
        queries.quality_rules(spark, sample_dir).where("NOT base_failed").collect()
    )
    label_matches = [
        row.kept == labels[row.doc_id] for row in results if row.doc_id in labels
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches) > 0


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, sample, tmp_path):
    labels = sample("labels", "doc_id", "toxic")
    scored = queries.toxicity_scores(spark, sample_dir).collect()
    held_out = {row.doc_id: row.predicted for row in scored if row.held_out}
    assert set(held_out) == {
        r.doc_id for r in scored if zlib.crc32(b"%d" % r.doc_id) % 4 == 2
    }
    confusion_matrix = to_multiset(
        (labels[n], predicted) for n, predicted in held_out.items() if n in labels
    )
    assert confusion_matrix[1, 1] > confusion_matrix[1, 0] + confusion_matrix[0, 1]

    flipped_labels = [
        (n, 1 - label if n in held_out else label) for n, label in labels.items()
    ]
    spark.createDataFrame(flipped_labels, ["doc_id", "toxic"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        scored
    )


def test_extracts_article_from_every_page(spark, sample_dir, sample):
    def extract_article(page):
        blocks = re.split(
            "<h1>|<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        block_words = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n\n".join(" ".join(words) for words in block_words if words)

    pages = sample("pages", "page_id", "html")
    result_df = queries.html_extraction(spark, sample_dir).select("page_id", "text")
    assert to_multiset(result_df) == to_multiset(
        (page_id, extract_article(page)) for page_id, page in pages.items()
    )


def test_line_dedup_quality_and_licence_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir
):
    with recorded_plans(spark) as plans:
        for query in (queries.line_dedup, queries.quality_rules, queries.licence_scan):
            query(spark, sample_dir).write.format("noop").mode("append").save()
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )
