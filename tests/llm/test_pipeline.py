"""Test the pipeline stages on a synthetic corpus with injected defects and edge-case rows."""

import corpus_pipeline
from farelake.llm.frames import materialize
from farelake.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, to_multiset, make_near_duplicate, prose
from tests.llm.test_toxicity import insulting


def write_corpus(corpus_dir, docs_df, labels):
    corpus_df = docs_df.selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'x' n_lines", "'x' spans"
    )
    corpus_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = create_local_dataframe(
        docs_df.sparkSession, labels, "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def test_each_stage_removes_only_targeted_content(spark, documents, tmp_path):
    rows = [(n, (prose if n % 5 else insulting)(n, 100)) for n in range(300)]
    rows += [(400 + n, f"Accept cookies\n{prose(400 + n, 60)}") for n in range(10)]
    rows += [
        (500, make_near_duplicate(prose(1, 100), 0, 1)),
        (501, prose(2, 100).replace("a", "A")),
    ]
    rows += [
        (600 + n, f"<{n}{prose(600, 60)}{n}>{prose(601 + n, 90)}") for n in range(2)
    ]
    rows += EDGE_CASE_ROWS
    corpus_dir = write_corpus(
        tmp_path, documents(rows), [(n, int(n % 5 == 0)) for n in range(250)]
    )

    non_toxic = [(n, text) for n, text in rows if n not in range(0, 300, 5)]
    line_deduped = [
        (n, (text or "").removeprefix("Accept cookies\n")) for n, text in non_toxic
    ]
    doc_deduped = {(n, text) for n, text in line_deduped if n not in (500, 501)}
    span_deduped = [
        (n, text.replace(prose(600, 60), "").replace("a" * 5000, ""))
        for n, text in doc_deduped
    ]

    source_df = docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), expected in zip(
        cleaning_stages,
        (non_toxic, line_deduped, doc_deduped, span_deduped),
        strict=True,
    ):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            docs_df.dtypes == source_df.dtypes
            and docs_df.filter("n_chars <> length(text)").isEmpty()
        )
        assert to_multiset(docs_df.select("doc_id", "text")) == to_multiset(expected)
    first_pieces_df = (
        packing_stage(spark, docs_df, corpus_dir).filter("start = 0").select("doc_id")
    )
    assert to_multiset(first_pieces_df) == to_multiset((n,) for n, _ in span_deduped)


def test_empty_corpus_produces_no_pieces(spark, documents, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, documents([]), [])).collect()
        == []
    )
