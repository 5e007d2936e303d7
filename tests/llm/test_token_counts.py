"""Tests for trie-based token counts against per-word reference segmentation."""

import random
import re

import pyarrow as pa
import pytest
from tokenizers.models import Unigram

from starmart.llm import token_counts
from starmart.llm.encoding import resolve_tokenizer_path
from starmart.llm.token_counts import (
    SPACE,
    PrefixTrie,
    UnigramCounter,
    UnigramVocabulary,
)
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def pretokenize(text):
    return (
        re.findall(f"{SPACE}[^{SPACE}]*", f" {text}".replace(" ", SPACE))
        if text
        else []
    )


def reference_token_count(word, scores, unknown_score):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        candidates = [
            (best[start][0] + scores[word[start:end]], best[start][1] + 1)
            for start in range(max(end - 16, 0), end)
            if word[start:end] in scores
        ]
        candidates.append(
            (best[-1][0] + unknown_score, best[-1][1] + len(word[end - 1].encode()))
        )
        best.append(max(candidates, key=lambda candidate: candidate[0]))
    return best[-1][1]


def test_trie_has_one_node_per_distinct_prefix():
    words = ["then", "the", "tea", "a", "thé"]
    trie = PrefixTrie(pa.array(words))
    assert len(trie.parents) == len({word[:end] for word in words for end in range(5)})
    assert [chr(trie.characters[node]) for node in trie.terminals] == [
        word[-1] for word in words
    ]


@pytest.mark.parametrize("seed", range(5))
def test_counts_match_unigram_tokenizer(seed, monkeypatch):
    monkeypatch.setattr(token_counts, "_TEXT_BYTES_PER_TRIE", 500)
    rng = random.Random(seed)
    pieces = {*"abc", SPACE}
    for _ in range(40):
        pieces.add(
            rng.choice(["", SPACE]) + "".join(rng.choices("abc", k=rng.randint(1, 4)))
        )
    scores = {piece: -rng.uniform(1, 12) for piece in sorted(pieces)}
    model = Unigram([("<unk>", 0.0), *scores.items()], 0, False)
    texts = ["".join(rng.choices("aabbc ", k=rng.randrange(40))) for _ in range(300)]
    counts = UnigramCounter(UnigramVocabulary(scores)).count_texts(pa.array(texts))
    expected = [
        sum(len(model.tokenize(word)) for word in pretokenize(text)) for text in texts
    ]
    assert counts.field("tokens").to_pylist() == expected


def test_count_tokens_with_sentencepiece_vocabulary(spark):
    vocabulary = UnigramVocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    unknown_score = min(vocabulary.scores.values()) - token_counts.UNKNOWN_PENALTY
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 80, "east")),
        (2, "The quick brown dog"),
    ]
    counts = token_counts.count_tokens(
        create_documents_df(spark, rows), vocabulary
    ).collect()
    assert len(counts) == len(rows) and counts[-1].n_tokens == 4
    for row in counts:
        words = pretokenize(row.text)
        tokens_per_word = {
            word: reference_token_count(word, vocabulary.scores, unknown_score)
            for word in set(words)
        }
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(words),
            sum(map(tokens_per_word.get, words)),
        )
    assert (
        token_counts.count_tokens(create_documents_df(spark, []), vocabulary).collect()
        == []
    )
