"""Compute 64-bit word and n-gram hashes directly from the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(
    code for code in range(128) if not chr(code).isalnum() and code not in WHITE_SPACE
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of ``length`` consecutive hashes."""
    n_ngrams = max(len(hashes) - length + 1, 0)
    ngram_hashes = np.full(n_ngrams, length, np.uint64)
    for offset in range(length):
        ngram_hashes *= _GOLDEN_RATIO
        ngram_hashes += hashes[offset : offset + n_ngrams]
    return mix64(ngram_hashes)


@dataclass(frozen=True)
class TokenizedTexts:
    """Flattened word hashes for a batch of texts. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def room(self) -> np.ndarray:
        """Return, for each word, the number of words remaining in its text, including itself."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))


@dataclass(frozen=True)
class WordTokenizer:
    """Tokenizer that splits texts into hashed words.

    Attributes:
        separators: ASCII characters that delimit words and are discarded.
        symbols: ASCII characters whose consecutive runs form separate words.
        fold_case: whether to lowercase ASCII letters.
    """

    separators: bytes
    symbols: bytes = b""
    fold_case: bool = True

    def split(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize a batch of texts. Null texts produce no words."""
        data, offsets = _get_bytes_and_offsets(texts)
        char_classes = np.frombuffer(data.translate(self._kinds()), np.uint8)
        is_boundary = np.ones(len(char_classes) + 1, bool)
        is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = char_classes[boundaries[:-1]] > 0
        word_bytes = (data.lower() if self.fold_case else data).translate(
            None, self.separators
        )
        hashes = _hash_runs(
            np.frombuffer(word_bytes, np.uint8), np.diff(boundaries)[is_word]
        )
        return TokenizedTexts(
            hashes, np.searchsorted(boundaries[:-1][is_word], offsets)
        )

    def _kinds(self) -> bytes:
        return bytes(
            0 if code in self.separators else 1 if code in self.symbols else 2
            for code in range(256)
        )


def _get_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def _hash_runs(
    data: np.ndarray, lengths: np.ndarray, batch_size: int = 16_384
) -> np.ndarray:
    """Compute multilinear hashes of consecutive byte runs, multiplying each byte by a random key for its position."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    keys = mix64(
        np.arange(1, lengths.max(initial=0) + 1, dtype=np.uint64) * _GOLDEN_RATIO
    )
    sums = lengths.astype(np.uint64)
    for batch_start in range(0, len(lengths), batch_size):
        offsets = starts[batch_start : batch_start + batch_size + 1]
        positions = np.arange(offsets[0], offsets[-1]) - np.repeat(
            offsets[:-1], np.diff(offsets)
        )
        terms = keys[positions] * data[offsets[0] : offsets[-1]]
        sums[batch_start : batch_start + batch_size] += np.add.reduceat(
            terms, offsets[:-1] - offsets[0]
        )
    return mix64(sums)
