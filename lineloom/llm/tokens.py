"""Turning texts into token ids inside tasks, as little-endian unsigned 32-bit numbers."""

import struct
import unicodedata
from collections.abc import Callable
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_BYTES = 32 << 20
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = '.,;:!?)"#$%&*'
_LATIN_LETTERS = "".join(
    chr(code)
    for code in range(0x100)
    if unicodedata.category(chr(code)) in ("Lu", "Ll")
)
_PROBE_TEXT = f"  A probe,\tof Über-words:  it's 42%!?\r\n\n{_LATIN_LETTERS}\x0b\x0c(é ́e) {' '.join(_LATIN_LETTERS)} "


def ids_to_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def load_encoder(definition: str) -> "Encoder":
    """An encoder for the JSON of the `tokenizers` library.

    If the tokenizer marks word ends, and a probe shows that it treats words one by one, each word is
    encoded once and then remembered.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    by_text = Encoder(tokenizer)
    if not (
        getattr(tokenizer.model, "end_of_word_suffix", None) and tokenizer.pre_tokenizer
    ):
        return by_text
    probe = pa.array(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
    )
    by_word = WordEncoder(tokenizer)
    return by_word if by_word.encode(probe) == by_text.encode(probe) else by_text


class Encoder:
    """Encodes whole texts. It adds no special tokens, and neither pads nor truncates."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        return self._whole(texts.to_pylist())

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [
            ids_to_bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)
            for text in texts
        ]


class WordEncoder(Encoder):
    """Plain letters go straight to the tokenizer's model. Closing marks and all other words take its whole pipeline."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        split = tokenizer.pre_tokenizer.pre_tokenize_str
        vocabulary = tokenizer.get_vocab()
        self.spelling = {ord(letter): split(letter)[0][0] for letter in _LATIN_LETTERS}
        self.model_only = Tokenizer(tokenizer.model)
        self.model_only.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        suffix = tokenizer.model.end_of_word_suffix
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[
            [number for token, number in vocabulary.items() if token.endswith(suffix)]
        ] = True
        self.known_stems = _TokenCache()
        self.known_rests = _TokenCache()

    def encode(self, texts: pa.StringArray) -> list[bytes]:
        split = pc.ascii_split_whitespace(texts)
        numbered = split.flatten().dictionary_encode()
        words = numbered.dictionary
        stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
        is_plain = pc.equal(pc.utf8_ltrim(stems, _LATIN_LETTERS), "")
        of_stems = self.known_stems.ids(
            pc.if_else(is_plain, pc.utf8_lower(stems), None), self._plain
        )
        of_rests = self.known_rests.ids(
            pc.if_else(is_plain, pc.utf8_ltrim(words, _LATIN_LETTERS), words),
            self._whole,
        )
        ids = pc.binary_join_element_wise(
            of_stems, of_rests, b"", null_handling="replace"
        ).take(numbered.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()

    def _plain(self, stems: list[str]) -> list[bytes]:
        ids = ids_to_bytes(
            self.model_only.encode(
                " ".join(stems).translate(self.spelling), add_special_tokens=False
            ).ids
        )
        ends = (
            np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1
        ) * ID_BYTES
        if len(ends) != len(stems):
            return self._whole(stems)
        return [ids[start:end] for start, end in pairwise([0, *ends.tolist()])]


class _TokenCache:
    """The ids of the strings seen lately, forgotten all at once when there are too many."""

    def __init__(self):
        self.known, self.size = {"": b""}, 0

    def ids(
        self, strings: pa.StringArray, encode: Callable[[list[str]], list[bytes]]
    ) -> pa.BinaryArray:
        if len(self.known) > _MAX_CACHED_WORDS or self.size > _MAX_CACHED_BYTES:
            self.known, self.size = {"": b""}, 0
        numbered = strings.dictionary_encode()
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, distinct))
        for places in batched(
            (at for at, ids in enumerate(found) if ids is None), _WORDS_PER_CALL
        ):
            new = [distinct[at] for at in places]
            for at, string, ids in zip(places, new, encode(new)):
                found[at] = self.known[string] = ids
                self.size += len(ids)
        return pa.array(found, pa.binary()).take(numbered.indices)
