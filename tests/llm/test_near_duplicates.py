"""Test circulant MinHash, and check near-duplicate clusters against an all-pairs reference."""

from random import Random

import numpy as np
import pytest

from tests.llm import plain
from tests.support import assert_same_rows
from zonetally.llm import minhash, near_duplicates
from zonetally.operators import graphs, skew


def apply_random_edits(text: str, n_edits: int, rng: Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def make_adversarial_texts() -> list[str]:
    """Build a chain of edits, variants on both sides of the threshold, and partial overlaps."""
    rng = Random(0)
    chain = [plain.prose(1, 100)]
    passage = plain.prose(3, 80)
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    variants = [apply_random_edits(plain.prose(2, 130), n % 4, rng) for n in range(120)]
    overlapping = [f"{passage} {plain.prose(100 + n, n // 2 + 3)}" for n in range(80)]
    at_threshold = [plain.prose(4, 4 + n_shingles) for n_shingles in (100, 85, 72)]
    texts = [
        *chain,
        *variants,
        *overlapping,
        *at_threshold,
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
    ]
    return rng.sample(texts, len(texts))


def test_signature_values_are_minima_under_circulant_permutation():
    hashes = np.random.default_rng(0).integers(1 << 63, size=100_000).astype(np.uint64)
    permuted = minhash.permute(
        (hashes >> np.uint64(32)).astype(np.uint32), minhash.SIGMA_MULTIPLIERS
    )
    expected = [
        minhash.permute(permuted - np.uint32(k), minhash.PI_MULTIPLIERS).min()
        for k in range(1, 9)
    ]
    assert list(minhash.compute_signatures([hashes[:0], hashes], 8)[1]) == expected
    assert (
        len(
            set(
                minhash.permute(
                    np.arange(1 << 16, dtype=np.uint32), minhash.PI_MULTIPLIERS
                )
            )
        )
        == 1 << 16
    )


@pytest.mark.parametrize("union", [10, 500])
def test_minhash_and_band_collision_rates_match_theory(union):
    hashes = np.random.default_rng(1).integers(1 << 63, size=union).astype(np.uint64)
    sig_a, sig_b = minhash.compute_signatures(
        [hashes[union // 10 :], hashes[: -union // 10]], 12_000
    )
    assert np.mean(sig_a == sig_b) == pytest.approx(0.8, abs=0.015)
    assert np.mean((sig_a == sig_b).reshape(-1, 6).all(axis=1)) == pytest.approx(
        0.8**6, abs=0.04
    )


@pytest.mark.parametrize("percent, as_if_large", [(85, False), (80, True)])
def test_clusters_match_all_pairs_reference(frame, monkeypatch, percent, as_if_large):
    if as_if_large:
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(skew, "STRETCH_ROWS", 8)
        monkeypatch.setattr(graphs, "LAST_PASS_EDGES", 50)
        monkeypatch.setattr(near_duplicates, "FEW_MEETINGS", 0)
    rows = [*plain.EDGE_CASE_ROWS, *enumerate(make_adversarial_texts(), 50)]
    docs_df = frame(rows, extra="kept key size component_id")
    clusters_df = near_duplicates.near_duplicate_classes(docs_df, percent)
    assert_same_rows(clusters_df.collect(), plain.near_duplicate_classes(rows, percent))


def test_keeps_exactly_one_row_per_cluster(frame):
    text = plain.prose(1, 100)
    other_text = plain.prose(2, 100)
    expected_rows = [(1, text), (None, other_text), (7, None), (7, None), (8, " ")]
    duplicate_rows = [(1, text), (2, text + " more"), (None, text), (None, other_text)]
    deduped_df = near_duplicates.drop_near_duplicates(
        frame(expected_rows + duplicate_rows, extra="row wins")
    )
    assert_same_rows(
        deduped_df.collect(), [(*row, "row", "wins") for row in expected_rows]
    )
