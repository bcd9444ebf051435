"""Deobfuscate leetspeak, letter spacing and character repetition with a noisy-channel model.

The decoded text maximises its probability under a character language model of the corpus, times the
probability of obfuscating it into the observed text. Each observed character becomes a column of a
lattice, with one arc per candidate output, and the Viterbi algorithm finds the best path. Lattices
are built only for words with evidence of obfuscation, and decoding is vectorised across all
lattices in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradebook.llm.batches import (
    rebatch_by_bytes,
    slice_by_size,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
    sanitised_text,
)

# Candidate letters for each obfuscated character: leetspeak, then Cyrillic homoglyphs.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "+": "t",
    "|": "il",
    "€": "e",
    "!": "il",
    "*": "aeiou",
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
}
# At the end of a word these are always punctuation.
_WORD_INTERNAL_SYMBOLS = "!*"
_SEPARATORS = " .-_*"

# Channel model costs, as negative log-probabilities.
_SUBSTITUTION_COST = 1.0
_WORD_END_SYMBOL_COST = 5.0
_UNMARKED_WORD_GAP_COST = 4.0
_MID_WORD_SYMBOL_COST = 8.0
_LETTER_SPACING_COST = 0.3
_WORD_SPLIT_COST = 4.0
_DOUBLED_LETTER_COST = 4.5
_ELONGATION_COST = 2.0
_ELONGATION_EXTEND_COST = 0.1

# The model's alphabet is the word boundary 0, a to z, and five buckets for all other letters.
_N_SYMBOLS, _ORDER = 32, 4
_N_STATES = _N_SYMBOLS ** (_ORDER - 1)
_DELETION_SENTINEL = 0x110000
_MAX_CODE_POINT = 0xFFFF
_LATTICE_LENGTH = 256
_COLUMNS_PER_BATCH = 1 << 17
_LETTER, _SIGN, _INNER, _SEPARATOR = 1, 2, 4, 8


def _encode_symbol(character: str) -> int:
    if not character.isalpha():
        return 0
    return (
        ord(character) - ord("a") + 1
        if "a" <= character <= "z"
        else 27 + ord(character) % 5
    )


def _get_role_mask(character: str) -> int:
    roles = {
        _LETTER: character.isalpha(),
        _SIGN: character in CHAR_SUBSTITUTIONS
        and character not in _WORD_INTERNAL_SYMBOLS,
        _INNER: character in _WORD_INTERNAL_SYMBOLS,
        _SEPARATOR: character in _SEPARATORS,
    }
    return sum(role for role, applies in roles.items() if applies)


_SYMBOL_TABLE = np.array(
    [_encode_symbol(chr(code)) for code in range(_MAX_CODE_POINT + 1)], np.uint8
)
_ROLE_MASKS = np.array(
    [_get_role_mask(chr(code)) for code in range(_MAX_CODE_POINT + 1)], np.uint8
)


@dataclass(frozen=True)
class CharacterModel:
    """A character 4-gram model: the log-probability of each symbol given the previous three in its word."""

    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit on 4-gram counts over the full texts. The alphabet size caps the driver collect at about a million rows."""
        partial_counts = docs.select(sanitised_text()).mapInArrow(
            _count_ngrams, "gram long, n long"
        )
        totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
        return cls.from_counts(totals["gram"].to_numpy(), totals["n"].to_numpy())

    @classmethod
    def from_counts(
        cls, ngrams: np.ndarray, ngram_counts: np.ndarray
    ) -> "CharacterModel":
        """Build a model with interpolated Witten-Bell smoothing. Empty counts give a uniform distribution."""
        counts = np.bincount(ngrams, ngram_counts, _N_STATES * _N_SYMBOLS)
        probabilities = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
        for order in range(1, _ORDER + 1):
            order_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
            probabilities = (order_counts + n_distinct * probabilities) / (
                order_counts.sum(axis=-1, keepdims=True) + n_distinct
            )
        return cls(np.log(probabilities).astype(np.float32).ravel())

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and replace obfuscated words with their most likely decoding."""
        code_points, offsets = _to_code_points(texts)
        masks = _Marks.of(code_points)
        decoded = code_points.copy()
        starts, lengths = masks.suspect_stretches()
        for chunk in slice_by_size(lengths, _COLUMNS_PER_BATCH):
            positions = concat_ranges(starts[chunk], lengths[chunk])
            decoded[positions] = self.best_paths(*masks.arcs(positions), lengths[chunk])
        is_deleted = decoded == _DELETION_SENTINEL
        joined = decoded[~is_deleted].tobytes().decode("utf-32-le")
        offsets = offsets - np.searchsorted(np.flatnonzero(is_deleted), offsets)
        return pa.array(
            [joined[start : stop - 1] for start, stop in pairwise(offsets.tolist())],
            pa.string(),
        )

    def best_paths(
        self, outputs: np.ndarray, costs: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Viterbi-decode lattices of the given ``lengths`` and return the best path's output for each column.

        ``outputs`` and ``costs`` have one row per lattice column and one entry per arc; missing arcs have
        infinite cost. When several paths reach the same language model state, only the best is kept.
        """
        offsets = lengths_to_offsets(lengths)
        lattice = np.arange(len(lengths))
        state = np.zeros_like(lattice)
        score = np.zeros(len(lattice))
        active = lattice
        backpointers = []
        for step in range(lengths.max()):
            source, arc = np.nonzero(
                np.isfinite(costs[offsets[lattice[active]] + step])
            )
            parent = active[source]
            lattice, prev_state, column = (
                lattice[parent],
                state[parent],
                offsets[lattice[parent]] + step,
            )
            output = outputs[column, arc]
            finished = lengths[lattice] == step + 1
            symbol = _SYMBOL_TABLE.take(output, mode="clip")
            ngram = prev_state * _N_SYMBOLS + symbol
            is_deleted = output == _DELETION_SENTINEL
            score = (
                score[parent]
                - costs[column, arc]
                + np.where(is_deleted | (ngram == 0), 0, self.log_probabilities[ngram])
            )
            state = np.where(
                finished,
                0,
                np.where(is_deleted, prev_state, ngram % _N_STATES * (symbol > 0)),
            )

            key = lattice * _N_STATES + state
            order = np.lexsort((-score, key))
            best = order[mark_run_starts(key[order])]
            lattice = lattice[best]
            state = state[best]
            score = score[best]
            active = np.flatnonzero(~finished[best])
            backpointers.append(
                (
                    parent[best],
                    column[best],
                    output[best],
                    np.flatnonzero(finished[best]),
                )
            )

        best_outputs = np.empty(len(outputs), outputs.dtype)
        path_indices = np.empty(0, np.int64)
        for parent, column, output, finished in reversed(backpointers):
            path_indices = np.concatenate([path_indices, finished])
            best_outputs[column[path_indices]] = output[path_indices]
            path_indices = parent[path_indices]
        return best_outputs


@dataclass(frozen=True)
class _Marks:
    """Observed code points, with boolean masks for each character's possible roles in an obfuscation."""

    written: np.ndarray
    letter: np.ndarray
    sign: np.ndarray
    spacing: np.ndarray
    breaking: np.ndarray
    repeat: np.ndarray

    @classmethod
    def of(cls, code_points: np.ndarray) -> "_Marks":
        roles = _ROLE_MASKS.take(code_points, mode="clip")
        is_letter, is_sign, is_inner, is_separator = (
            roles & role > 0 for role in (_LETTER, _SIGN, _INNER, _SEPARATOR)
        )
        is_gap = is_separator & ~is_inner
        is_sign |= is_inner & (
            _lead(is_letter | is_sign)
            | _lead(is_inner & _lead(is_letter))
            | _lag(is_gap) & _lead(is_gap)
        )
        is_word_char = is_letter | is_sign
        is_isolated = is_word_char & ~_lag(is_letter) & ~_lead(is_letter)
        is_spacing = is_separator & _lag(is_isolated) & _lead(is_isolated)
        is_word_split = (
            is_separator
            & (code_points != ord(" "))
            & _lag(is_word_char)
            & _lead(is_word_char)
        )
        return cls(
            code_points,
            is_letter,
            is_sign,
            is_spacing,
            is_word_split,
            is_word_char & (code_points == _lag(code_points)),
        )

    def suspect_stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and lengths of possibly obfuscated words, each including its trailing delimiter.

        Spans longer than ``_LATTICE_LENGTH`` are split into consecutive chunks for decoding.
        """
        is_spaced = self.spacing & (_lag(self.spacing, 2) | _lead(self.spacing, 2))
        in_word = self.letter | self.sign | is_spaced | self.breaking
        word_boundaries = np.flatnonzero(in_word != _lag(in_word))
        is_latin = (self.written >= ord("a")) & (self.written <= ord("z"))
        is_elongated = (
            self.repeat & is_latin & (_lag(self.repeat) | _lag(self.repeat, 2))
        )
        is_suspect = is_elongated | (self.sign | is_spaced | self.breaking) & (
            _lag(is_latin) | _lead(is_latin)
        )
        end_indices = np.searchsorted(
            word_boundaries, np.flatnonzero(is_suspect), "right"
        )
        end_indices = end_indices[mark_run_starts(end_indices)]
        starts = word_boundaries[end_indices - 1]
        ends = word_boundaries[end_indices] + 1
        n_chunks = (ends - starts - 1) // _LATTICE_LENGTH + 1
        starts = (
            np.repeat(starts, n_chunks)
            + concat_ranges(np.zeros_like(starts), n_chunks) * _LATTICE_LENGTH
        )
        return starts, np.minimum(np.repeat(ends, n_chunks) - starts, _LATTICE_LENGTH)

    def arcs(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the outputs and costs of the keep, delete and substitution arcs at each position."""
        code_points = self.written[positions]
        is_sign = self.sign[positions]
        is_repeat = self.repeat[positions]
        outputs = np.zeros(
            (len(positions), 2 + max(map(len, CHAR_SUBSTITUTIONS.values()))),
            code_points.dtype,
        )
        costs = np.full(outputs.shape, np.inf, np.float32)
        outputs[:, 0], outputs[:, 1] = code_points, _DELETION_SENTINEL

        def get_at_offset(mask: np.ndarray, offset: int) -> np.ndarray:
            return mask.take(positions + offset, mode="clip")

        keep_rules = [
            (is_sign & get_at_offset(self.letter, 1), _MID_WORD_SYMBOL_COST),
            (is_sign, _WORD_END_SYMBOL_COST),
            (self.spacing[positions], _UNMARKED_WORD_GAP_COST),
        ]
        delete_rules = [
            (self.spacing[positions], _LETTER_SPACING_COST),
            (
                is_repeat
                & get_at_offset(self.repeat, -1)
                & get_at_offset(self.repeat, -2),
                _ELONGATION_EXTEND_COST,
            ),
            (
                is_repeat
                & (get_at_offset(self.repeat, -1) | get_at_offset(self.repeat, 1)),
                _ELONGATION_COST,
            ),
            (is_repeat, _DOUBLED_LETTER_COST),
            (self.breaking[positions], _WORD_SPLIT_COST),
        ]
        costs[:, 0], costs[:, 1] = np.select(*zip(*keep_rules), 0), np.select(
            *zip(*delete_rules), np.inf
        )
        for character, letters in CHAR_SUBSTITUTIONS.items():
            arc_indices = np.flatnonzero(
                is_sign & (code_points == ord(character))
            ), slice(2, 2 + len(letters))
            outputs[arc_indices], costs[arc_indices] = [
                ord(letter) for letter in letters
            ], _SUBSTITUTION_COST
        return outputs, costs


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    shifted = np.zeros_like(values)
    shifted[offset:] = values[:-offset]
    return shifted


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    shifted = np.zeros_like(values)
    shifted[:-offset] = values[offset:]
    return shifted


def _to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased, newline-terminated texts as a flat code point array and its offsets."""
    lowered = pc.utf8_lower(texts)
    joined = "\n".join([*lowered.to_pylist(), ""])
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(lowered).to_numpy() + 1
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_N_STATES * _N_SYMBOLS, np.int64)
    for batch in rebatch_by_bytes(batches):
        symbols = _SYMBOL_TABLE.take(_to_code_points(batch["text"])[0], mode="clip")
        ngrams = symbols.astype(np.int32)
        same_word = np.ones(len(symbols), bool)
        for offset in range(1, _ORDER):
            prev_symbols = _lag(symbols, offset)
            same_word &= prev_symbols > 0
            ngrams += prev_symbols * same_word * np.int32(_N_SYMBOLS**offset)
        counts += np.bincount(ngrams, minlength=len(counts))
    # Skip n-gram 0: it encodes consecutive word boundaries, so it belongs to no word.
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "n": counts[observed_ngrams]})
