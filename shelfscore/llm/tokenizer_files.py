"""A common interface for tokenizer files: ``.json`` for Hugging Face tokenizers, ``.model`` for SentencePiece.

A *restart point* is an offset from which tokenization is independent of the preceding text.
"""

import re
from collections.abc import Callable
from typing import Protocol

# Maximum lookahead a tokenizer may use to find a word boundary, excluding special tokens.
LOOKAHEAD = 4
WORD_MARK = "▁"
SPACE_AFTER_WORD = re.compile(r" (?<=\S )")
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED_WORD = 32


class Encoder(Protocol):
    """Interface for encoding text without added special tokens, truncation or padding."""

    # Restart points closer than this to a chunk boundary may be artifacts of chunking.
    margin: int

    def count(self, text: str) -> int:
        """Return the number of tokens in ``text``."""

    def restarts(self, text: str) -> tuple[int, dict[int, int]]:
        """Return the token count and a mapping from each restart offset to the number of preceding tokens."""


class _TokenCountCache(dict):
    """A size-bounded cache of token counts per word, each encoded with a leading space."""

    def __init__(self, count_fn: Callable[[str], int]) -> None:
        super().__init__()
        self._count = count_fn

    def __missing__(self, word: str) -> int:
        num_tokens = self._count(" " + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= LONGEST_REMEMBERED_WORD:
            self[word] = num_tokens
        return num_tokens


class PreTokenizingEncoder:
    """An encoder that pre-tokenizes text into words with a regex and encodes each word independently.

    Matching is stateless and runs left to right, so two scans that start a word at the same offset
    produce identical tokens from that point on.
    """

    def __init__(self, content: bytes) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = LOOKAHEAD + max(
            (len(token.content) for token in added_tokens), default=0
        )
        self._word_counts = (
            _TokenCountCache(self._count_whole) if self._restarts_at_spaces() else None
        )

    def count(self, text: str) -> int:
        if self._word_counts is None:
            return self._count_whole(text)
        first_word, *remaining_words = SPACE_AFTER_WORD.split(text)
        return self._count_whole(first_word) + sum(
            map(self._word_counts.__getitem__, remaining_words)
        )

    def restarts(self, text: str) -> tuple[int, dict[int, int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        word_ids = encoding.word_ids
        offsets = encoding.offsets
        return len(word_ids), {
            offsets[i][0]: i
            for i in range(1, len(word_ids))
            if word_ids[i] != word_ids[i - 1]
        }

    def _count_whole(self, text: str) -> int:
        return len(self._tokenizer.encode(text, add_special_tokens=False))

    def _restarts_at_spaces(self) -> bool:
        """Return whether every space following a word is guaranteed to be a restart point.

        The byte-level regex never continues a match from a non-whitespace character into a space.
        """
        from tokenizers.pre_tokenizers import ByteLevel

        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not any(
                token.lstrip or token.rstrip or " " in token.content
                for token in added_tokens
            )
        )


class SentencePieceEncoder:
    """A SentencePiece encoder. Word starts are restart points if no vocabulary piece spans a word boundary."""

    margin = LOOKAHEAD

    def __init__(self, content: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)
        pieces = map(
            self._processor.id_to_piece, range(self._processor.get_piece_size())
        )
        self._splits_words = not any(
            map(re.compile(f"[^{WORD_MARK}]{WORD_MARK}").search, pieces)
        )

    def count(self, text: str) -> int:
        return len(self._processor.encode(text))

    def restarts(self, text: str) -> tuple[int, dict[int, int]]:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        pieces = encoding["pieces"]
        offsets = encoding["offsets"]
        word_starts = (
            i
            for i in range(1, len(pieces))
            if pieces[i][0] == WORD_MARK != pieces[i - 1][-1]
        )
        return len(pieces), {
            offsets[i][0]: i for i in word_starts if self._splits_words
        }


ENCODERS_BY_SUFFIX = {".json": PreTokenizingEncoder, ".model": SentencePieceEncoder}
