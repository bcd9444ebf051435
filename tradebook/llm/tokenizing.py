"""Text tokenization using a tokenizer file from the ``tokenizers`` library."""

import hashlib
import os
import string
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tradebook.llm.batches import Words, rebatch_by_bytes, pack_binary, unpack_binary

_WORD_CACHE_SIZE = 1 << 19
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64
_WORD_END_MARKER = "~"
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?"
_PROBE_TEXT = f" It's 2 o'clock,  Émile said.\n\n(Twice)\tor   10 times! {_LATIN_LETTERS}{_TRAILING_PUNCTUATION} {string.ascii_lowercase}"


@dataclass(frozen=True)
class TextEncoder:
    """A tokenizer that is serialized with each task, so executors do not need a copy of its file.

    ``version`` combines the file name and a content hash. ``by_word`` is true if the tokenizer ignores
    case and whitespace and splits trailing punctuation from words, which lets a task encode each
    distinct word only once. It is enabled only if per-word encoding gives identical token IDs on a
    probe text; otherwise texts are encoded whole.
    """

    definition: str
    version: str
    n_ids: int
    by_word: bool

    @classmethod
    def from_file(cls, path: str | Path) -> "TextEncoder":
        """Load an encoder from a tokenizer JSON file."""
        definition = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(definition)
        version = (
            f"{Path(path).stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
        )
        return cls(
            definition,
            version,
            max(tokenizer.get_vocab().values()) + 1,
            _supports_per_word_encoding(tokenizer),
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-bounded batches, each with its flattened token IDs and per-text offsets.

        No special tokens are added. Truncation and padding are disabled regardless of the file's settings.
        """
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = _load_tokenizer(self.definition)
        cache = {}
        for batch in rebatch_by_bytes(batches):
            if self.by_word:
                yield batch, *_encode_by_word(tokenizer, batch["text"], cache)
            else:
                encoded = _encode_texts(tokenizer, batch["text"].to_pylist())
                yield batch, *unpack_binary(
                    pa.array(encoded, pa.large_binary()), np.uint32
                )


def _load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    may_be_split = (
        content.split() != [content]
        or not content.strip(_LATIN_LETTERS + _TRAILING_PUNCTUATION)
        for content in added_tokens
    )
    if tokenizer.pre_tokenizer is None or any(may_be_split):
        return False
    return [
        _encode_by_word(tokenizer, pa.array([_PROBE_TEXT]), {})[0].tobytes()
    ] == _encode_texts(tokenizer, [_PROBE_TEXT])


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [
        array("I", encoding.ids).tobytes()
        for start in range(0, len(texts), _TEXTS_PER_CALL)
        for encoding in tokenizer.encode_batch_fast(
            texts[start : start + _TEXTS_PER_CALL], add_special_tokens=False
        )
    ]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode like :func:`_encode_texts`, but join many words per text, since the library's overhead is mostly per text.

    Each word is followed by an end marker. If the marker's ID does not occur exactly once per word,
    the chunk's words are encoded individually instead.
    """
    chunks = [
        words[start : start + _WORDS_PER_TEXT]
        for start in range(0, len(words), _WORDS_PER_TEXT)
    ]
    marker, *encoded_chunks = _encode_texts(
        tokenizer,
        [
            _WORD_END_MARKER,
            *(f" {_WORD_END_MARKER} ".join([*chunk, ""]) for chunk in chunks),
        ],
    )
    encoded, item_size = [], array("I").itemsize
    for chunk, encoded_chunk in zip(chunks, encoded_chunks):
        end_offsets = (
            np.flatnonzero(
                np.frombuffer(encoded_chunk, np.uint32) == array("I", marker)
            )
            * item_size
            if len(marker) == item_size
            else []
        )
        if len(end_offsets) == len(chunk):
            encoded += [
                encoded_chunk[prev_end + item_size : end]
                for prev_end, end in pairwise([-item_size, *end_offsets.tolist()])
            ]
        else:
            encoded += _encode_texts(tokenizer, chunk)
    return encoded


def _encode_by_word(
    tokenizer: Tokenizer, texts: pa.Array, cache: dict[str, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.split(texts)
    pieces = _split_into_pieces(words.vocabulary)
    distinct_pieces = pieces.spellings()
    encoded = list(map(cache.get, distinct_pieces))
    cache_misses = [
        piece for piece, ids in zip(distinct_pieces, encoded) if ids is None
    ]

    # Lowercase ASCII letters need no normalisation or pre-tokenization, so pass them directly to the model.
    ascii_pieces = (
        piece for piece in cache_misses if not piece.strip(string.ascii_lowercase)
    )
    tokenize = tokenizer.model.tokenize
    new_encodings = {
        piece: array("I", [token.id for token in tokenize(piece)]).tobytes()
        for piece in ascii_pieces
    }
    remaining_pieces = [piece for piece in cache_misses if piece not in new_encodings]
    new_encodings.update(
        zip(remaining_pieces, _encode_words(tokenizer, remaining_pieces))
    )
    cache.update(islice(new_encodings.items(), _WORD_CACHE_SIZE - len(cache)))

    encoded = [
        new_encodings[piece] if ids is None else ids
        for piece, ids in zip(distinct_pieces, encoded)
    ]
    return _gather_token_ids(
        words, pack_binary(*_gather_token_ids(pieces, pa.array(encoded, pa.binary())))
    )


def _split_into_pieces(words: pa.Array) -> Words:
    """Lowercase Latin-letter words and split off their trailing punctuation, leaving other words unchanged."""
    letters = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    punctuation = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_latin_word = pc.equal(
        pc.add(pc.binary_length(letters), pc.binary_length(punctuation)),
        pc.binary_length(words),
    )
    separated = pc.binary_join_element_wise(
        pc.utf8_lower(letters), punctuation, pa.scalar(" ", words.type)
    )
    return Words.split(pc.if_else(is_latin_word, separated, words))


def _gather_token_ids(
    words: Words, encoded_vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids, word_offsets = unpack_binary(encoded_vocabulary.take(words.codes), np.uint32)
    return ids, word_offsets[words.bounds]
