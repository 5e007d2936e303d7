"""Encode documents as token ids with a pretrained `tokenizers` vocabulary."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import batched, filterfalse, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Matches exactly one pre-token: ASCII and Latin-1 letters in UTF-8, with an optional leading space.
_PLAIN_WORD = re.compile(rb" ?(?:[A-Za-z]++|\xc3[^\x97\xb7])++")
# A control character used as a word separator, and its token in a byte-level vocabulary.
_BARRIER, _BARRIER_TOKEN = b"\x01", "\u0101"
# This byte never occurs in valid UTF-8.
_END_OF_TEXT = b"\xff"
_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_BYTES_AT_ONCE = 1 << 19
_WORD_BATCH_SIZE = 32
_MAX_REMEMBERED_WORDS = 600_000
_MAX_CACHE_BYTES = 12 << 20


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Encodes text like `Tokenizer.encode(text, add_special_tokens=False)` and appends `end_id`.

    Most words in a corpus repeat, so with a plain byte-level tokenizer each word is encoded once
    and stored in a bounded cache. Other tokenizers encode the full text. The tokenizer file is read
    when the encoder is constructed. Broadcast the encoder so that each worker reuses its cache
    across tasks.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._by_word = _splits_at_spaces(config)
        self.dtype = np.dtype(
            "<u2" if max(end_id, _get_max_token_id(config)) < 1 << 16 else "<u4"
        )
        self._end = np.array([end_id], self.dtype).tobytes()
        self._words: dict[bytes, bytes] = {}
        self._bytes = 0
        self._has_barrier = self._by_word and _has_barrier(config)
        added_bytes = "".join(
            token["content"] for token in config.get("added_tokens", [])
        ).encode()
        added_lead_bytes = [
            token["content"].encode()[0] for token in config.get("added_tokens", [])
        ]
        non_letter_bytes = {byte for byte in range(128) if not chr(byte).isalpha()}
        visible_lead_bytes = {*range(0x21, 0x7F), *range(0xC2, 0xF5)} - {
            *_WHITE_SPACE_LEAD_BYTES,
            *added_lead_bytes,
        }
        self._ends_word = np.isin(
            np.arange(256), list(non_letter_bytes - set(added_bytes))
        )
        self._starts_visible = np.isin(np.arange(256), list(visible_lead_bytes))

    def encode(self, text: str) -> np.ndarray:
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Yield the token ids of each text. Much faster than encoding the texts one at a time."""
        if not self._by_word:
            for text in texts:
                ids = np.array(_encode_text(self._tokenizer, text), self.dtype)
                yield np.frombuffer(ids.tobytes() + self._end, self.dtype)
            return
        buffer = bytearray()
        for text in texts:
            buffer += text.encode() + _END_OF_TEXT
            if len(buffer) >= _BYTES_AT_ONCE:
                yield from self._encode_joined(np.frombuffer(buffer, np.uint8))
                buffer = bytearray()
        if buffer:
            yield from self._encode_joined(np.frombuffer(buffer, np.uint8))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. Each token character encodes one byte."""
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    @cached_property
    def _word_tokenizer(self) -> Tokenizer:
        """The same model without regex pre-tokenization, which costs more than the BPE merges."""
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def _encode_joined(self, buffer: np.ndarray) -> list[np.ndarray]:
        """Encode concatenated texts, creating Python objects only for their distinct words."""
        if len(self._words) > _MAX_REMEMBERED_WORDS or self._bytes > _MAX_CACHE_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self._words = dict(islice(self._words.items(), len(self._words) // 2))
            self._bytes = sum(map(len, self._words))
        self._words[_END_OF_TEXT] = self._end
        word_offsets = self._cuts(buffer)
        arrow_buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(buffer)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, arrow_buffers
        ).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(list(filterfalse(self._words.__contains__, distinct_words)))
        packed_ids = pa.array(
            list(map(self._words.get, distinct_words)), pa.large_binary()
        )
        _, id_offsets, ids = packed_ids.take(words.indices).buffers()
        is_text_end = buffer[word_offsets[:-1]] == _END_OF_TEXT[0]
        text_ends = (
            np.frombuffer(id_offsets, np.int64, len(word_offsets))[1:][is_text_end]
            // self.dtype.itemsize
        )
        return np.split(np.frombuffer(ids, self.dtype, text_ends[-1]), text_ends[:-1])

    def _cuts(self, buffer: np.ndarray) -> np.ndarray:
        """Return the offsets of pre-token boundaries where both sides tokenize independently."""
        is_letter = (buffer | 0x20) - np.uint8(ord("a")) < 26
        is_visible = self._starts_visible.take(buffer)
        is_text_end = buffer == _END_OF_TEXT[0]
        is_boundary = np.r_[True, is_text_end] | np.r_[is_text_end, True]
        # Split after a run of letters, before a word's leading space, and after a single newline.
        is_boundary[1:-1] |= is_letter[:-1] & self._ends_word.take(buffer[1:])
        is_boundary[:-2] |= (buffer[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[2:-1] |= (
            is_visible[:-2] & (buffer[1:-1] == ord("\n")) & is_visible[2:]
        )
        return np.flatnonzero(is_boundary)

    def _learn(self, words: list[bytes]) -> None:
        """Encode each word independently and cache its token ids."""
        if self._has_barrier:
            plain_words = list(filter(_PLAIN_WORD.fullmatch, words))
            ids = []
            for batch in batched(plain_words, _WORD_BATCH_SIZE):
                ids += _encode_text(
                    self._word_tokenizer, (_BARRIER.join(batch) + _BARRIER).decode()
                )
            self._remember(plain_words, ids, gap=1)
            words = list(filterfalse(self._words.__contains__, words))
        if words:
            self._remember(
                words,
                _encode_text(self._tokenizer, [word.decode() for word in words]),
                gap=0,
            )

    def _remember(self, words: list[bytes], ids: list[int], gap: int) -> None:
        """Split `ids` by word and cache them, skipping `gap` one-byte tokens after each word."""
        tokens = np.array(ids, self.dtype)
        word_lengths = np.fromiter(map(len, words), np.int64)
        cumulative_bytes = self._token_bytes[tokens].cumsum()
        offsets = np.r_[
            0,
            np.searchsorted(
                cumulative_bytes, (word_lengths + gap).cumsum(), side="right"
            ),
        ]
        packed_ids = tokens.tobytes()
        itemsize = self.dtype.itemsize
        bounds = zip(
            (offsets[:-1] * itemsize).tolist(),
            ((offsets[1:] - gap) * itemsize).tolist(),
        )
        self._words.update(zip(words, [packed_ids[start:end] for start, end in bounds]))
        self._bytes += int(word_lengths.sum())


def _encode_text(tokenizer: Tokenizer, text: str | list[str]) -> list[int]:
    (encoding,) = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
    )
    return encoding.ids


def _get_max_token_id(config: dict) -> int:
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max([*ids, *(token["id"] for token in config.get("added_tokens", []))])


def _splits_at_spaces(config: dict) -> bool:
    """Return whether words tokenize independently, with no token spanning the start of a word."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config.get("added_tokens", [])
        )
    )


def _has_barrier(config: dict) -> bool:
    """Return whether plain words joined by `_BARRIER` get the same ids as when encoded alone."""
    model = config["model"]
    position_dependent_options = (
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, position_dependent_options))
        and [token for token in model["vocab"] if _BARRIER_TOKEN in token]
        == [_BARRIER_TOKEN]
        and not any(
            token["content"].isalpha() for token in config.get("added_tokens", [])
        )
    )


def compute_chunk_bounds(n_tokens: int, chunk_size: int) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of a document's chunks. Only the first may be partial."""
    ends = range((n_tokens - 1) % chunk_size + 1, n_tokens + 1, chunk_size)
    return [(max(end - chunk_size, 0), end) for end in ends]
