"""End-to-end tests for the corpus pipeline, using synthetic documents with injected defects."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shelfscore.llm.queries import table
from shelfscore.staging import materialize
from tests.llm.corpus import SYLLABLES, make_edge_case_documents, generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(["row", "score", "rejected", "n_hit", "epoch"], pa.string())
)
BENCHMARK_ITEM_TEXT = generate_text(77, 30)


def write_data_folder(folder, rows):
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, len(row[1] or ""), *["extra"] * 5)))
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), folder / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM_TEXT]}),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 200, lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]
    injected_rows = [
        (200, clean_rows[0][1] + " karu", "aa", "s0"),
        (201, f"{generate_text(201, 100)} {BENCHMARK_ITEM_TEXT}", "aa", "s0"),
        (202, f"{generate_text(202, 900)} {BENCHMARK_ITEM_TEXT}", "aa", "s0"),
    ]
    edge_case_rows = [
        row for row in make_edge_case_documents() if row[0] not in (4, -8)
    ]
    folder = write_data_folder(tmp_path, [*clean_rows, *injected_rows, *edge_case_rows])
    docs_df = table(spark, folder, "documents")
    results = [docs_df.collect()]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == table(spark, folder, "documents").dtypes
        docs_df = materialize(stage(spark, docs_df, folder))
        results.append(docs_df.collect())

    ids_by_stage = [{row.doc_id for row in rows} for rows in results]
    assert [ids_by_stage[i] - ids_by_stage[i + 1] for i in range(3)] == [
        {1, 2, 3, 10},
        {6, 200},
        {201},
    ]
    assert len(results[1]) - len(results[2]) == 4
    assert not any(BENCHMARK_ITEM_TEXT in row.text for row in results[3])
    word_counts = [sum(len(row.text.split()) for row in rows) for rows in results[3:]]
    assert (
        abs(word_counts[1] - 1.5 * word_counts[0]) < 5
        and word_counts[2] == word_counts[1]
    )
    assert all(
        row.n_chars == len(row.text) and row.epoch == row.score == "extra"
        for row in results[-1]
    )
    assert len({(row.shard, row.slot) for row in results[-1]}) == len(results[-2])


def test_handles_empty_corpus(spark, tmp_path):
    result_df = corpus_pipeline.run_pipeline(spark, write_data_folder(tmp_path, []))
    assert result_df.isEmpty() and result_df.columns == [
        *DOCUMENTS_SCHEMA.names,
        "size",
        "shard",
        "slot",
    ]
