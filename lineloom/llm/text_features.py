"""Feature extraction for the quality classifier: text statistics and a hashed bag of words."""

import math
import zlib
from collections import Counter
from operator import eq

import numpy as np
import zstandard

from lineloom.llm.batches import iter_word_chunks

MEASURES = 14
WORD_BUCKETS = 512

_UPPER = slice(ord("A"), ord("Z") + 1)
_DIGITS = slice(ord("0"), ord("9") + 1)
_PUNCTUATION = list(b".,;:?'\"()-")
_SYMBOLS = list(b"!#$%&*+/<=>@[\\]^_`{|}~")


def text_features(text: bytes) -> np.ndarray:
    """Featurize the full text: `MEASURES` statistics, then square roots of `WORD_BUCKETS` relative word-hash frequencies."""
    word_count = 0
    distinct_count = 0
    top_word_count = 0
    adjacent_repeats = 0
    max_word_length = 0
    buckets = np.zeros(WORD_BUCKETS)
    for chunk in filter(None, iter_word_chunks(text.lower())):
        counts = Counter(chunk)
        frequencies = np.fromiter(counts.values(), np.int64, len(counts))
        hashes = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts))
        buckets += np.bincount(hashes % WORD_BUCKETS, frequencies, WORD_BUCKETS)
        word_count = word_count + len(chunk)
        distinct_count = distinct_count + len(counts)
        top_word_count = top_word_count + frequencies.max()
        adjacent_repeats = adjacent_repeats + sum(map(eq, chunk, chunk[1:]))
        max_word_length = max(max_word_length, max(map(len, counts)))

    byte_count = max(len(text), 1)
    word_count = max(word_count, 1)
    byte_ratios = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / byte_count
    lines = text.splitlines() or [b""]
    stats = [
        math.log(word_count),
        math.log(byte_count / word_count),
        math.log1p(max_word_length),
        math.log(word_count / len(lines)),
        distinct_count / word_count,
        max(top_word_count - 1, 0) / word_count,
        adjacent_repeats / word_count,
        1 - len(set(lines)) / len(lines),
        len(zstandard.compress(text, 1)) / (byte_count + 16),
        byte_ratios[_UPPER].sum(),
        byte_ratios[_DIGITS].sum(),
        byte_ratios[_PUNCTUATION].sum(),
        byte_ratios[_SYMBOLS].sum(),
        byte_ratios[128:].sum(),
    ]
    return np.concatenate([stats, np.sqrt(buckets / word_count)], dtype=np.float32)
