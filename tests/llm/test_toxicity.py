"""Test the string kernel against its definition and toxicity scores on held-out synthetic texts."""

from collections import Counter
from itertools import combinations
from math import hypot
from random import Random

import numpy as np
import pytest

from tests.llm import plain
from zonetally.llm.string_kernel import DECAY, MAX_SKIPPED, POWER, Landmarks
from zonetally.llm.toxicity import score_toxicity, train_toxicity

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "nincompoop", "dimwit", "halfwit", "numbskull"]
OBFUSCATED_INSULTS = [
    "BLOCKHEAD",
    "block-head",
    "d.i.m.w.i.t",
    "d i m w i t",
    "d1mw1t",
    "numbskuull",
]
OBFUSCATED_INSULTS += ["ninncompoop", "nincompop", "blockheads", "blocxkhead"]


def make_text_with_word(word: str, seed: int) -> str:
    words = plain.prose(seed, 60).split()
    words.insert(Random(seed).randrange(len(words)), word)
    return " ".join(words)


def make_corpus(doc_ids: range) -> list[tuple]:
    """Return (doc_id, text) rows in which every fourth text contains an insult."""
    return [
        (n, plain.prose(n, 60) if n % 4 else make_text_with_word(INSULTS[n % 5], n))
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(frame):
    labels = [(n, int(n % 4 == 0)) for n in range(100, 400)]
    edge_case_labels = [(0, 1), (1, 0), (3, None), (None, 1), (9999, 1), labels[0]]
    documents_df = frame(
        [*make_corpus(range(100, 400)), *plain.EDGE_CASE_ROWS], extra="toxic sentence"
    )
    return train_toxicity(
        documents_df, frame(labels + edge_case_labels, LABELS_SCHEMA, "text")
    )


def test_kernel_matches_reference_implementation():
    def extract_features(word: str) -> dict:
        data, weights = f" {word} ".encode(), Counter()
        for a, b, c in combinations(range(len(data)), 3):
            if c - a - 2 <= MAX_SKIPPED:
                weights[data[a], data[b], data[c]] += DECAY ** (c - a - 2)
        return {
            key: weight / hypot(*weights.values()) for key, weight in weights.items()
        }

    words = ["a", "aaaaaa", "stupid", "stuupid", "été", "banana", "cabana"]
    vectors = list(map(extract_features, words))
    cosines = [
        [sum(w * b.get(key, 0) for key, w in a.items()) for b in vectors]
        for a in vectors
    ]
    landmarks = Landmarks(words)
    embeddings = landmarks.kernel(words) @ landmarks.whitening()
    assert landmarks.kernel(words) == pytest.approx(
        np.array(cosines) ** POWER, abs=1e-5
    )
    assert embeddings @ embeddings.T == pytest.approx(
        np.array(cosines) ** POWER, abs=1e-4
    )


def test_classifies_held_out_texts(frame, model):
    scored = score_toxicity(frame(make_corpus(range(1000, 1200))), model).collect()
    assert all((row.score >= 0.5) == (row.doc_id % 4 == 0) for row in scored)


def test_detects_obfuscated_insults_and_insult_at_end_of_long_text(frame, model):
    texts = [
        make_text_with_word(word, 2001 + n) for n, word in enumerate(OBFUSCATED_INSULTS)
    ]
    texts.append(plain.prose(1, 100_000).replace(".", "") + " dimwit")
    scored = score_toxicity(frame(enumerate(texts)), model).collect()
    assert [(row.doc_id, row.score) for row in scored if row.score < 0.5] == []


def test_word_seen_in_non_toxic_texts_requires_higher_frequency(frame):
    def make_documents(doc_ids: range) -> list[tuple]:
        insult_counts = [5, 1, 5, 0, 5, 0, 5, 0]
        words = {n: ["dimwit"] * insult_counts[n % 8] + ["fine"] * 5 for n in doc_ids}
        return [
            (
                n,
                "\n".join(
                    make_text_with_word(words[n][k], 9 * n + k) for k in range(5)
                ),
            )
            for n in words
        ]

    labels_df = frame([(n, 1 - n % 2) for n in range(200)], LABELS_SCHEMA)
    lenient_model = train_toxicity(frame(make_documents(range(200))), labels_df)
    scored = score_toxicity(
        frame(make_documents(range(200, 400))), lenient_model
    ).collect()
    assert sum((row.score >= 0.5) == row.doc_id % 2 for row in scored) <= 8


def test_edge_case_rows_are_non_toxic(frame, model):
    scored = score_toxicity(frame(plain.EDGE_CASE_ROWS, extra="score"), model).collect()
    assert [0 <= row.score < 0.5 for row in scored] == [True] * len(
        plain.EDGE_CASE_ROWS
    )
    assert score_toxicity(frame([(1, None)]), model).first().score < 0.5
    assert score_toxicity(frame([]), model).collect() == []


def test_empty_training_set_predicts_non_toxic(frame):
    untrained_model = train_toxicity(frame([]), frame([], LABELS_SCHEMA))
    assert score_toxicity(frame([(1, "dimwit")]), untrained_model).first().score < 0.5
