"""Test the toxicity model's held-out accuracy on synthetic toxic text."""

import random

from pyspark.sql import functions as F

from farelake.llm import toxicity
from farelake.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, prose

INSULTS = ["oaf", "bakemox", "dunderhead", "zéro", "lout"]


def insulting(number, n_words):
    rng = random.Random(number)
    tokens = prose(number, n_words).split()
    for _ in range(2 + n_words // 60):
        tokens.insert(
            rng.randrange(len(tokens)), rng.choice(INSULTS).capitalize() + "!"
        )
    return " ".join(tokens)


def score_documents(docs_df, labels):
    model = toxicity.train(
        docs_df,
        create_local_dataframe(docs_df.sparkSession, labels, "doc_id long, toxic int"),
    )
    return docs_df.select("doc_id", model.score(F.col("text"))).collect()


def test_flags_unseen_toxic_documents_without_false_positives(documents):
    rows = [(n, (prose if n % 6 else insulting)(n, 10 + n % 300)) for n in range(900)]
    rows += [(1000, prose(1, 5000) + " " + insulting(2, 200)), *EDGE_CASE_ROWS]
    labels = [(n, int(n % 6 == 0)) for n in range(600)]
    labels += [(0, 0), (601, None), (None, 1), (9001, 0), (9002, 0)]
    scores = score_documents(documents(rows), labels)
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert {doc_id for doc_id, score in scores if score >= 0.3} == {
        *range(0, 900, 6),
        1000,
    }


def test_toxic_near_duplicates_do_not_bias_benign_words(documents):
    rows = [(n, (prose if n % 6 else insulting)(n, 100)) for n in range(300)]
    rows += [(300 + n, f"{insulting(5000, 200)} copy{n}") for n in range(30)]
    labels = [(n, int(n % 6 == 0 or n >= 300)) for n, _ in rows]
    assert (
        dict(score_documents(documents([*rows, (999, prose(5000, 200))]), labels))[999]
        < 0.3
    )


def test_handles_empty_training_set(documents):
    assert all(
        score < 0.1 for _, score in score_documents(documents(EDGE_CASE_ROWS), [])
    )
    assert score_documents(documents([]), [(1, 1)]) == []
