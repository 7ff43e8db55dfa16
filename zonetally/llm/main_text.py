"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each leaf block is represented by its tag path and a hashed bag of words. A bidirectional LSTM
processes the blocks in document order, so each is classified in the context of the whole page.
"""

from collections.abc import Iterable
from itertools import compress, pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonetally.llm.bilstm import BiLSTM
from zonetally.llm.html_blocks import Block, Element, parse
from zonetally.llm.html_layouts import MAIN_TEXT_MARKER, LayoutGenerator
from zonetally.llm.rows import bounded_sample
from zonetally.llm.texts import (
    Texts,
    to_python_list,
    lengths_to_offsets,
    owners,
    make_text_udf,
)

MAX_TRAINING_PAGE_LENGTH = 200_000

# The tag path is a bitmask with one bit per tag group, plus the four ``*_IN_*`` context flags.
_TAG_GROUPS = (
    "p,h1,h2 h3 h4 h5 h6,li dd dt,td th,blockquote pre figure,label,article".split(",")
)
_TAG_BITS = {
    tag: 1 << bit for bit, tags in enumerate(_TAG_GROUPS, 4) for tag in tags.split()
}
_IN_CONTENT = 1
_IN_FURNITURE = 2
_TITLE_IN_CONTENT = 4
_IN_RICHEST = 8
_NUM_PATH_FEATURES = len(_TAG_GROUPS) + 4
_NUM_WORD_FEATURES = 16
_CHUNK_BYTES = 1 << 20


def extract_main_text(pages_df: DataFrame, labeller: BiLSTM | None = None) -> DataFrame:
    """Add or replace the ``text`` column with the article blocks of ``html``, one per line.

    Character references are decoded and whitespace within a block is collapsed. The text is empty
    if the HTML is null, empty or has no article. By default a labeller is trained on ``pages_df``.
    """
    labeller = labeller or train_labeller(pages_df)

    def extract_batch(htmls: Texts) -> pa.Array:
        batch = BlockBatch(html.decode(errors="replace") for html in htmls)
        is_main = (labeller.logits(batch.vectors(), batch.offsets) > 0).tolist()
        page_slices = [slice(*bounds) for bounds in pairwise(batch.offsets)]
        return pa.array(
            ["\n".join(compress(batch.texts[s], is_main[s])) for s in page_slices]
        )

    return pages_df.withColumn(
        "text", make_text_udf(extract_batch, "string", _CHUNK_BYTES)("html")
    )


def train_labeller(
    pages_df: DataFrame,
    sample_size: int = 200,
    num_layouts: int = 1500,
    steps: int = 300,
    seed: int = 0,
) -> BiLSTM:
    """Train on up to ``sample_size`` real pages and ``num_layouts`` generated from their words.

    A sampled page is used only if it has an ``<article>``, whose non-boilerplate blocks are
    labelled as main text. Pages over ``MAX_TRAINING_PAGE_LENGTH`` bytes are excluded.
    """
    sampled_pages = bounded_sample(
        pages_df.select("page_id", "html"), sample_size, "page_id", "html"
    )
    sampled_pages = sampled_pages.filter(
        F.octet_length("html") <= MAX_TRAINING_PAGE_LENGTH
    ).collect()
    real_batch = BlockBatch(row.html for row in sampled_pages if "<article" in row.html)
    generator = LayoutGenerator(
        [word for text in real_batch.texts for word in text.split()[:20]], seed
    )
    synthetic_batch = BlockBatch(
        generator.page() if i % 10 else generator.bare_page()
        for i in range(num_layouts)
    )
    synthetic_labels = [MAIN_TEXT_MARKER in text for text in synthetic_batch.texts]
    synthetic_batch.texts = [
        text.replace(MAIN_TEXT_MARKER, "") for text in synthetic_batch.texts
    ]
    features = np.concatenate([real_batch.vectors(), synthetic_batch.vectors()])
    offsets = np.concatenate(
        [real_batch.offsets, real_batch.offsets[-1] + synthetic_batch.offsets[1:]]
    )
    labels = np.concatenate([real_batch.marked_as_article(), synthetic_labels]).astype(
        np.float32
    )
    return BiLSTM(features.shape[1], seed=seed).fit(features, offsets, labels, steps)


class BlockBatch:
    """Blocks from a batch of pages. Page ``i`` spans ``texts[offsets[i] : offsets[i + 1]]``."""

    def __init__(self, htmls: Iterable[str]):
        self.texts = []
        block_counts = []
        feature_rows = []
        for html in htmls:
            elements, blocks = parse(html)
            self.texts += [block.text for block in blocks]
            feature_rows += _extract_block_features(elements, blocks)
            block_counts.append(len(blocks))
        self.offsets = lengths_to_offsets(block_counts)
        features = np.array(feature_rows, np.float32).reshape(-1, 9)
        self._paths = features[:, 0].astype(int)
        self._shapes = features[:, 1:]

    def marked_as_article(self) -> np.ndarray:
        is_eligible = (self._paths & _IN_FURNITURE == 0) | (
            self._paths & _TITLE_IN_CONTENT > 0
        )
        return is_eligible & (self._paths & _TAG_BITS["article"] > 0)

    def vectors(self) -> np.ndarray:
        """Return per-block features: bias, tag path, structure, length and hashed bag of words."""
        words = Texts.of(pa.array(self.texts, pa.large_string())).lower().split()
        vocabulary = to_python_list(words.vocabulary.cast(pa.large_binary()))
        hash_buckets = (
            np.fromiter(map(crc32, vocabulary), int, len(vocabulary))
            % _NUM_WORD_FEATURES
        )
        flat_indices = (
            owners(words.offsets) * _NUM_WORD_FEATURES + hash_buckets[words.ids]
        )
        bag_of_words = np.bincount(
            flat_indices, minlength=len(self.texts) * _NUM_WORD_FEATURES
        )
        word_counts = words.counts[:, None]
        bag_of_words = bag_of_words.reshape(-1, _NUM_WORD_FEATURES) / (word_counts + 8)
        path_bits = self._paths[:, None] >> np.arange(_NUM_PATH_FEATURES) & 1
        features = [
            np.ones_like(word_counts),
            path_bits,
            self._shapes,
            np.log1p(word_counts) / 2 - 1,
            bag_of_words,
        ]
        return np.concatenate(features, axis=1, dtype=np.float32)


def _extract_block_features(
    elements: list[Element], blocks: list[Block]
) -> list[tuple]:
    """Return each block's tag path bitmask and eight numeric text and position features."""
    subtree_lengths = [0.0] * len(elements)
    direct_lengths = [0.0] * len(elements)
    for text, element, link_density in blocks:
        non_link_length = len(text) * (1 - link_density)
        subtree_lengths[element.number] += non_link_length
        direct_lengths[_get_container(element).number] += non_link_length
    for element in reversed(elements[1:]):
        subtree_lengths[element.parent.number] += subtree_lengths[element.number]
    paths = _paths(elements, subtree_lengths, direct_lengths)
    block_elements = [
        elements[0],
        *[block.element.block for block in blocks],
        elements[0],
    ]
    distances = [
        _tree_distance(source, target) for source, target in pairwise(block_elements)
    ]
    return [
        (
            paths[element.number],
            link_density,
            text[-1] in ".!?",
            direct_lengths[_get_container(element).number] / (subtree_lengths[0] + 1),
            subtree_lengths[_get_container(element).number] / (subtree_lengths[0] + 1),
            *prev_distance,
            *next_distance,
        )
        for (text, element, link_density), (prev_distance, next_distance) in zip(
            blocks, pairwise(distances)
        )
    ]


def _paths(
    elements: list[Element], subtree_lengths: list[float], direct_lengths: list[float]
) -> list[int]:
    """Compute tag path bitmasks. ``_IN_RICHEST`` marks the container with most paragraph text."""
    wrappers = _find_content_wrappers(elements, subtree_lengths)
    paths = [0] * len(elements)
    for element in elements[1:]:
        path = paths[element.parent.number] | _TAG_BITS.get(element.tag, 0)
        if element.hint < 0 and element not in wrappers:
            path |= _IN_FURNITURE
        elif element.hint > 0 and not path & _IN_FURNITURE:
            path |= _IN_CONTENT
        if element.tag == "h1" and path & _IN_CONTENT:
            path |= _TITLE_IN_CONTENT
        paths[element.number] = path
    top_container_idx = max(
        range(len(paths)),
        key=lambda i: 0 if paths[i] & _IN_FURNITURE else direct_lengths[i],
    )
    paths[top_container_idx] |= _IN_RICHEST
    for element in elements[top_container_idx + 1 :]:
        paths[element.number] |= paths[element.parent.number] & _IN_RICHEST
    return paths


def _find_content_wrappers(
    elements: list[Element], subtree_lengths: list[float]
) -> set[Element]:
    """Find elements with a ``main`` or ``h1`` and most of the text. These are never boilerplate."""
    ancestors = set()
    for element in (node for node in elements if node.tag in ("main", "h1")):
        while element is not None and element not in ancestors:
            ancestors.add(element)
            element = element.parent
    return {
        node
        for node in ancestors
        if node.tag != "header"
        and subtree_lengths[node.number] > 0.7 * subtree_lengths[0]
    }


def _get_container(element: Element) -> Element:
    """Return the element's enclosing block, or the next block up if that one is paragraph-like."""
    block = element.block
    is_paragraph = block.tag in _TAG_BITS and block.tag not in ("article", "td")
    return block.parent.block if is_paragraph else block


def _tree_distance(source: Element, target: Element) -> tuple[float, float]:
    """Return the steps up and down the tree to ``target``, capped at 6 in total and divided by 3."""
    steps_up = steps_down = 0
    while source is not target and steps_up + steps_down < 6:
        if source.depth >= target.depth:
            source, steps_up = source.parent, steps_up + 1
        else:
            target, steps_down = target.parent, steps_down + 1
    return steps_up / 3, steps_down / 3
