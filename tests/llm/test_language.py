"""Test language identification accuracy on held-out documents."""

from statistics import mean

from shelfscore.llm import queries
from shelfscore.llm.language import EXCERPT_CHARS, identify_language, train_dictionaries
from tests.llm.corpus import (
    SYLLABLES,
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    generate_text,
    read_rows,
)

TRAINING_ROWS = [
    (100 + i, generate_text(100 + i, 150, lang), lang)
    for i, lang in enumerate(list(SYLLABLES) * 20)
]


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == len(labels) and 0.2 < len(held_out) / len(rows) < 0.3
    assert mean(row.lang_pred == labels[row.doc_id] for row in held_out) > 0.97
    assert mean(row.rejected for row in rows) < 0.01 and all(
        0 <= row.score <= 1 for row in rows
    )


def test_handles_edge_cases(spark):
    dictionaries = train_dictionaries(
        documents(spark, [*TRAINING_ROWS, *make_edge_case_documents()])
    )
    minority_prefix_doc = (
        20,
        f"{generate_text(1, 2000, 'bb')} {generate_text(2, 9000)}",
    )
    rows = identify_language(
        documents(
            spark, [*make_edge_case_documents(), minority_prefix_doc, (21, "漢字")]
        ),
        dictionaries,
    ).collect()
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in rows}
    assert len(rows) == len(make_edge_case_documents()) + 2 and set(
        dictionaries
    ) == set(SYLLABLES)
    assert [predictions[doc_id] for doc_id in (1, 2, 3, 10)] == [("und", True)] * 4
    assert [predictions[doc_id] for doc_id in (5, 7, 9, 20)] == [
        ("aa", False),
        ("bb", False),
        ("aa", False),
        ("aa", False),
    ]
    assert predictions[21] == ("aa", True)
    assert_extra_columns_unchanged(rows)


def test_rejects_tied_prediction(spark):
    identical_dictionaries = dict.fromkeys(["y", "x"], generate_text(1, 500).encode())
    row = identify_language(
        documents(spark, [(1, generate_text(2, 50))]), identical_dictionaries
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("y", 0, True)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = documents(spark, TRAINING_ROWS)
    dictionaries = train_dictionaries(docs_df, max_samples=12)
    assert dictionaries == train_dictionaries(
        docs_df.repartition(5), samples_per_language=4
    )
    assert all(
        len(content.decode()) == 4 * EXCERPT_CHARS + 3
        for content in dictionaries.values()
    )


def test_handles_empty_training_set(spark):
    assert train_dictionaries(documents(spark, [])) == {}
    assert (
        identify_language(documents(spark, [(1, "word")]), {}).first().lang_pred
        == "und"
    )
