"""Token counting for a unigram vocabulary, using dynamic programming over a prefix trie.

The best segmentation of a prefix does not depend on the characters that follow it. Each task
therefore inserts the distinct pre-tokens of many texts into a trie, computes the forward (Viterbi)
score of every node once, level by level, and stores the token count at each terminal node.
A text's token count is the sum of the terminal counts of its pre-tokens.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starmart.llm.tasks import map_text_batches

SPACE = "\u2581"
# SentencePiece scores an out-of-vocabulary character as the minimum score minus this penalty.
UNKNOWN_PENALTY = 10.0
_TEXT_BYTES_PER_TRIE = 4 << 20
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class UnigramVocabulary:
    """Piece log probabilities. With `byte_fallback`, unknown characters use one token per byte."""

    scores: Mapping[str, float]
    byte_fallback: bool = True

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> "UnigramVocabulary":
        """Load the vocabulary of a SentencePiece model.

        Unigram scores are used unchanged. BPE ranks are converted to probabilities using Zipf's
        law, so the resulting counts approximate those of true BPE merges but may differ.
        """
        model = SentencePieceProcessor(model_file=model_file)
        piece_ids = range(model.vocab_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            total = sum(1 / rank for rank in range(1, len(ranked) + 1))
            scores = {
                piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))


class PrefixTrie:
    """A prefix trie of non-empty words. Nodes are numbered in level order, with the root at 0."""

    def __init__(self, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        words = words.take(order)
        code_points = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), np.int32
        )
        lengths = pc.utf8_length(words).to_numpy()
        ends = np.cumsum(lengths)
        offsets, nodes = ends - lengths, np.zeros(len(words), np.int64)
        parents = [np.zeros(1, np.int64)]
        characters = [np.zeros(1, np.int32)]
        bounds = [1]
        self.terminals = np.zeros(len(words), np.int64)
        while len(offsets):
            # The words are sorted, so those with a common prefix are adjacent.
            next_chars = code_points[offsets]
            is_new = np.r_[True, (np.diff(nodes) != 0) | (np.diff(next_chars) != 0)]
            parents.append(nodes[is_new])
            characters.append(next_chars[is_new])
            nodes = bounds[-1] + np.cumsum(is_new) - 1
            bounds.append(nodes[-1] + 1)
            self.terminals[order] = nodes
            has_next = offsets + 1 < ends
            order, nodes, offsets, ends = (
                x[has_next] for x in (order, nodes, offsets + 1, ends)
            )
        self.parents = np.concatenate(parents)
        self.characters = np.concatenate(characters)
        self.levels = list(pairwise(bounds))


class UnigramCounter:
    """Counts tokens in the highest-scoring segmentation, breaking ties by longest final piece."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = (
            min(vocabulary.scores.values(), default=0.0) - UNKNOWN_PENALTY
        )
        # Piece suffixes form a second trie, matched while walking from a prefix node to the root.
        suffixes = sorted(
            {piece[i:] for piece in vocabulary.scores for i in range(len(piece))}
        )
        states = {suffix: state for state, suffix in enumerate(["", *suffixes])}
        edges = sorted(
            (states[x[1:]] << _CODE_POINT_BITS | ord(x[0]), states[x]) for x in suffixes
        )
        self._steps, self._next_states = np.array(
            [*edges, (np.iinfo(np.int64).max, 0)]
        ).T.copy()
        self._piece_scores = np.array(
            [vocabulary.scores.get(x, -np.inf) for x in states]
        )

    def count_texts(self, texts: pa.Array) -> pa.StructArray:
        """Return the pre-token count (`words`) and token count (`tokens`) of each text."""
        batch_ids = (
            np.cumsum(pc.binary_length(texts).to_numpy()) // _TEXT_BYTES_PER_TRIE
        )
        bounds = [0, *(np.flatnonzero(np.diff(batch_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [self._count(texts[start:end]) for start, end in pairwise(bounds)]
        )

    def terminal_counts(self, trie: PrefixTrie) -> np.ndarray:
        """Return the token count of each word in the trie."""
        scores = np.zeros(len(trie.parents))
        counts = np.ones(len(trie.parents), np.int64)
        if self._byte_fallback:
            counts += np.searchsorted([0x7F, 0x7FF, 0xFFFF], trie.characters)
        counts[0] = 0
        for start, end in trie.levels:
            nodes = piece_starts = np.arange(start, end)
            scores[start:end] = scores[trie.parents[start:end]] + self._unknown_score
            counts[start:end] += counts[trie.parents[start:end]]
            states = np.zeros(len(nodes), np.int64)
            while len(nodes):
                edge_keys = states << _CODE_POINT_BITS | trie.characters[piece_starts]
                edge_ids = np.searchsorted(self._steps, edge_keys)
                matched = np.flatnonzero(
                    (self._steps[edge_ids] == edge_keys) & (piece_starts > 0)
                )
                nodes = nodes[matched]
                piece_starts = trie.parents[piece_starts[matched]]
                states = self._next_states[edge_ids[matched]]
                candidate_scores = scores[piece_starts] + self._piece_scores[states]
                to_update = np.flatnonzero(candidate_scores >= scores[nodes])
                scores[nodes[to_update]] = candidate_scores[to_update]
                counts[nodes[to_update]] = counts[piece_starts[to_update]] + 1
        return counts[trie.terminals]

    def _count(self, texts: pa.Array) -> pa.StructArray:
        words, lengths = pre_tokenize(texts)
        counts = self.terminal_counts(PrefixTrie(words.dictionary))[
            words.indices.to_numpy()
        ]
        token_offsets = np.r_[0, np.cumsum(counts)][np.r_[0, np.cumsum(lengths)]]
        return pa.StructArray.from_arrays(
            [lengths, np.diff(token_offsets)], ["words", "tokens"]
        )


def pre_tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the flattened pre-tokens of all texts and the pre-token count of each text.

    Each non-empty text gets a leading space and is split before every space, encoded as `SPACE`.
    """
    unescaped = pc.replace_substring(texts.cast(pa.string()), SPACE, " ")
    word_lists = pc.split_pattern(
        pc.if_else(pc.equal(unescaped, ""), None, unescaped), " "
    )
    words = word_lists.flatten().dictionary_encode()
    prefixed_words = pc.binary_join_element_wise(SPACE, words.dictionary, "")
    lengths = word_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return pa.DictionaryArray.from_arrays(words.indices, prefixed_words), lengths


def count_tokens(documents: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add or replace the `n_pre_tokens` and `n_tokens` columns, counted over the full `text`.

    Does not shuffle. Text is not normalised, and null or empty text has a count of 0. Duplicate
    rows are counted independently, and empty input yields no rows.
    """
    count_texts = UnigramCounter(vocabulary).count_texts
    counts = map_text_batches(
        documents.sparkSession, "text", count_texts, "words long, tokens long"
    )
    return documents.withColumns(
        {"n_pre_tokens": counts["words"], "n_tokens": counts["tokens"]}
    )
