"""Test chunked token counting against tokenizing each full text in a single call."""

import os
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfscore.llm import queries, tokenizer_files
from shelfscore.llm.token_counts import count_tokens
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    documents,
    make_edge_case_documents,
    read_rows,
)


def get_tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def make_reference_token_counter(filename):
    if filename.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(filename))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(filename))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    reference_counter = make_reference_token_counter(queries.TOKENIZER_FILE)
    rows = read_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(text.encode()),
            num_tokens := reference_counter(text),
            num_tokens > 1024,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)


def generate_edge_case_texts(num_texts):
    rng = random.Random(6)
    fragments = [
        "<|endoftext|>",
        "'ll",
        "'",
        "s",
        " ",
        " ",
        "   ",
        "\n",
        "\r\n",
        "\xa0",
        "\x1f",
        "\x85",
        "\u180e",
        "▁",
    ]
    fragments += ["e\u0301", "😀", "漢字", "。", "the", "ing", "İ", "2024", "!!", "<s>"]
    return [
        "".join(rng.choices(fragments, k=rng.choice([5, 20, 400])))
        for _ in range(num_texts)
    ]


def test_cached_per_word_counts_match_full_text_tokenization(monkeypatch):
    monkeypatch.setattr(tokenizer_files, "REMEMBERED_WORDS", 100)
    encoder = tokenizer_files.PreTokenizingEncoder(
        Path(get_tokenizer_path(queries.TOKENIZER_FILE)).read_bytes()
    )
    texts = generate_edge_case_texts(1500)
    assert list(map(encoder.count, texts)) == list(
        map(make_reference_token_counter(queries.TOKENIZER_FILE), texts)
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_handles_edge_cases_with_small_chunks(spark, name):
    texts = generate_edge_case_texts(120)
    # The initial overlap is too small to align the chunks of these texts.
    texts += ["ab" * 700, f"start {'x' * 301} end " * 4, f"a{' ' * 333}b c" * 3]
    rows = [*make_edge_case_documents(), *enumerate(texts, 100)]
    reference_counter = make_reference_token_counter(name)
    result_rows = count_tokens(
        documents(spark, rows),
        get_tokenizer_path(name),
        chunk_chars=100,
        overlap_chars=50,
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.n_tokens) for row in result_rows],
        [(row[0], reference_counter(row[1])) for row in rows],
    )
    assert_extra_columns_unchanged(result_rows)


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark):
    assert count_tokens(
        documents(spark, []), get_tokenizer_path(queries.TOKENIZER_FILE)
    ).isEmpty()
    with pytest.raises(ValueError, match="json or .model"):
        count_tokens(documents(spark, []), "vocabulary.txt")
