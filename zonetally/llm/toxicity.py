"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of the word kernel over their distinct words. Under the
Nyström approximation a sentence's margin is therefore a sum of per-word scores, which each
worker computes once and caches. A document's score is aggregated from its toxic sentences.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise
from math import log, sqrt
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import computed_once
from zonetally.llm.rows import bounded_sample
from zonetally.llm.string_kernel import Landmarks, fit_svm
from zonetally.llm.texts import (
    WHITE_SPACE,
    Pieces,
    Texts,
    to_python_list,
    lengths_to_offsets,
    owners,
    make_struct_array,
    make_text_udf,
)
from zonetally.llm.workers import WorkerSingleton, WordCache
from zonetally.operators.skew import join_lookup, spread
from zonetally.workspace import materialize_to_parquet

# Longer sentences are split into chunks of this many words.
SENTENCE_WORDS = 16

_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")
_IGNORED_PUNCTUATION = string.punctuation.encode()
_MAX_EXAMPLE_LENGTH = 1000
_STEEPNESS = 4.0
# Insults are assumed to appear in clean rows this many times less often than other words do.
_MIN_TOXIC_TO_CLEAN_RATIO = 9
_STEM_LENGTH = 5


@dataclass(frozen=True)
class ToxicityModel:
    """SVM whose sentence margin is ``bias`` plus the landmark kernel values times ``weights``.

    The evidence threshold for a text of ``n`` sentences is raised by ``tolerance * sqrt(n)`` to
    allow for words that also have benign uses. With a tolerance of 0, a single toxic sentence
    makes any text toxic.
    """

    landmarks: list[str]
    weights: np.ndarray
    bias: float
    tolerance: float = 0.0


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    per_class: int = 4000,
    n_landmarks: int = 320,
    passes: int = 3,
    cost: float = 2.0,
) -> ToxicityModel:
    """Train on at most ``per_class`` rows of each class in ``labels`` (``doc_id``, ``toxic``).

    Rows may be sentences or whole documents. A toxic document has at least one toxic sentence and
    a clean one has none, so in each pass every row contributes its highest-scoring sentence, with
    the row's label (Andrews et al., "Support vector machines for multiple-instance learning",
    2002). A positive example is used only if it contains a word indicative of toxicity. The
    positives are also augmented with misspellings of high-confidence insults.

    Labels other than 0 and 1 are ignored, duplicates count once, and if texts share an id the
    first in sort order is used. Without indicative words, the model classifies everything as clean.
    """
    spark = documents.sparkSession
    sample = _sample_labelled_documents(documents, labels, per_class)
    toxic_words, clean_words = _select_landmark_words(sample, n_landmarks // 2)
    if not toxic_words or not clean_words:
        return ToxicityModel([], np.zeros(0), -1.0)
    scorer = WorkerSingleton(spark, _make_lookup_scorer, toxic_words)
    negatives = set()
    for _ in range(passes):
        scored = computed_once(
            sample, "read", _make_text_scorer(scorer)("text")
        ).select("toxic", "read.*")
        examples = scored.filter(
            F.length("sentence").between(1, _MAX_EXAMPLE_LENGTH)
        ).collect()
        negatives |= {row.sentence for row in examples if not row.toxic}
        candidates = {row.sentence for row in examples if row.toxic}
        positives = sorted(
            sentence for sentence in candidates if toxic_words.keys() & sentence.split()
        )
        positives += _augment_with_insults(
            [word for word in toxic_words if toxic_words[word] >= 1], negatives
        )
        model = _fit_model(
            Landmarks([*toxic_words, *clean_words]), positives, sorted(negatives), cost
        )
        scorer = WorkerSingleton(
            spark, _make_kernel_scorer, model.landmarks, model.weights
        )
    scored = sample.select(
        "toxic", _make_text_scorer(scorer, model.bias)("text").alias("read")
    )
    excess_evidence = scored.selectExpr(
        "(read.evidence - 1) / read.scale", "toxic"
    ).collect()
    return replace(model, tolerance=_fit_tolerance(excess_evidence))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a ``score`` column from 0 to 1, where 0.5 or more means toxic.

    Scoring is insensitive to case, ASCII punctuation inside words, leetspeak digits and
    spaced-out letters. A null or wordless text scores like a sentence with no suspicious words.
    """
    scorer = WorkerSingleton(
        documents.sparkSession, _make_kernel_scorer, model.landmarks, model.weights
    )
    result = _make_text_scorer(scorer, model.bias)("text")
    evidence = result["evidence"]
    threshold = 1 + model.tolerance * result["scale"]
    return documents.withColumn("score", evidence / (evidence + threshold))


def tokenize_sentences(texts: Texts) -> tuple[Pieces, np.ndarray]:
    """Return the distinct normalized words of each sentence and each text's sentence offsets."""
    data = texts.data.translate(_LEETSPEAK_TABLE)
    for terminator in (b". ", b"! ", b"? "):
        data = data.replace(terminator, b" \n")
    texts = Texts(data, texts.offsets).without(_IGNORED_PUNCTUATION)
    starts, lengths = texts.runs(WHITE_SPACE)
    is_sentence_start = np.zeros(len(starts) + 1, bool)
    breaks = np.append(np.flatnonzero(texts.marks(b"\n")), texts.offsets)
    is_sentence_start[np.searchsorted(starts, breaks)] = True
    is_word_start = ~_spaced_letter_mask(lengths, is_sentence_start[:-1])
    word_offsets = lengths_to_offsets(lengths)[np.append(is_word_start, True)]
    raw_words = Texts(texts.data.translate(None, WHITE_SPACE), word_offsets)
    starts = starts[is_word_start]
    is_sentence_start = is_sentence_start[:-1][is_word_start]
    indices = np.arange(len(starts))
    sentence_starts = np.flatnonzero(
        (indices - np.maximum.accumulate(indices * is_sentence_start)) % SENTENCE_WORDS
        == 0
    )
    words = Pieces.of(
        pc.utf8_lower(raw_words.strings()), np.append(sentence_starts, len(starts))
    )
    return words.frequencies()[0], np.searchsorted(
        starts[sentence_starts], texts.offsets
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    labels = labels.select("doc_id", F.col("toxic").cast("int"))
    classes = [labels.filter(F.col("toxic") == label) for label in (0, 1)]
    clean, toxic = [bounded_sample(df, per_class, "doc_id") for df in classes]
    texts = documents.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    deduplicated = (
        texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).drop("doc_id")
    )
    return materialize_to_parquet(spread(deduplicated.distinct(), "text"), "labelled")


def _spaced_letter_mask(
    lengths: np.ndarray, is_sentence_start: np.ndarray
) -> np.ndarray:
    """Mark letters that continue a run of three or more single letters, as in ``f o o l``."""
    continues_run = np.zeros(len(lengths) + 2, bool)
    continues_run[2:-1] = (
        (lengths[1:] == 1) & (lengths[:-1] == 1) & ~is_sentence_start[1:]
    )
    return continues_run[1:-1] & (continues_run[:-2] | continues_run[2:])


def _join_sentence_words(
    sentences: Pieces, indices: pa.Array | None = None
) -> pa.Array:
    ids = pa.LargeListArray.from_arrays(sentences.offsets, sentences.ids)
    ids = ids if indices is None else ids.take(indices)
    words = sentences.vocabulary.take(ids.values).cast(pa.string())
    return pc.binary_join(pa.LargeListArray.from_arrays(ids.offsets, words), " ")


def _make_text_scorer(scorer: WorkerSingleton, bias: float = 0.0) -> Callable:
    """Create a UDF returning a text's top-scoring ``sentence``, its ``evidence`` and ``scale``.

    Evidence is summed over the top-scoring sentence and all toxic ones. Each contributes a softplus
    of its margin, which is 1 at margin 0. ``scale`` is the square root of the sentence count.
    """

    def score_texts(texts: Texts) -> pa.Array:
        sentences, offsets = tokenize_sentences(texts)
        word_scores = np.array(
            scorer.get()(to_python_list(sentences.vocabulary)), float
        )
        # Append an empty sentence as a placeholder for texts that have no sentences.
        scores = np.bincount(
            owners(sentences.offsets), word_scores[sentences.ids], offsets[-1] + 1
        )
        evidence = np.logaddexp2(0, _STEEPNESS * (scores + bias))
        text_indices = owners(offsets)
        counts = np.diff(offsets)
        ranked = np.append(np.lexsort((-scores[:-1], text_indices)), -1)
        top_indices = np.where(counts > 0, ranked[offsets[:-1]], -1)
        toxic_evidence = np.bincount(
            text_indices, (evidence * (evidence >= 1))[:-1], len(texts)
        )
        return make_struct_array(
            sentence=_join_sentence_words(
                sentences, pa.array(top_indices, mask=counts == 0)
            ),
            evidence=np.maximum(evidence[top_indices], toxic_evidence),
            scale=np.sqrt(np.maximum(counts, 1)),
        )

    return make_text_udf(score_texts, "sentence string, evidence double, scale double")


def _fit_tolerance(excess_evidence: list[tuple[float, int]]) -> float:
    """Return the geometric midpoint of the lowest tolerance interval with the fewest errors.

    A text is classified as toxic as long as the tolerance does not exceed its excess evidence.
    """
    flagged = sorted(pair for pair in excess_evidence if pair[0] >= 0)
    cutoff = np.cumsum([0, *[1 if toxic else -1 for _, toxic in flagged[:-1]]]).argmin()
    return sqrt(flagged[cutoff - 1][0] * flagged[cutoff][0]) if cutoff else 0.0


def _make_lookup_scorer(values: dict[str, float]) -> Callable:
    return lambda words: [values.get(word, 0.0) for word in words]


def _make_kernel_scorer(words: list[str], weights: np.ndarray) -> Callable:
    landmarks, weights = Landmarks(words), weights.astype(np.float32)
    return WordCache(lambda uncached: landmarks.kernel(uncached, weights).tolist())


def _select_landmark_words(
    sample: DataFrame, per_class: int
) -> tuple[dict[str, float], list[str]]:
    """Select words indicative of toxic rows, and the clean words most easily confused with them.

    Each toxic word is mapped to its evidence, or its stem's if higher; 1 or more is statistically
    significant. Sentences are deduplicated so that near-duplicate rows do not inflate word counts.
    """

    def split_sentences(texts: Texts) -> pa.Array:
        sentences, offsets = tokenize_sentences(texts)
        return pa.ListArray.from_arrays(offsets, _join_sentence_words(sentences))

    sentences = F.explode(make_text_udf(split_sentences, "array<string>")("text"))
    counts = materialize_to_parquet(
        sample.select(
            "toxic", sentences.alias("sentence"), F.xxhash64("text").alias("row")
        )
        .groupBy("toxic", "sentence")
        .agg(F.min("row").alias("row"))
        .select("toxic", "row", F.explode(F.split("sentence", " ")).alias("word"))
        .filter(F.length("word") <= WordCache.LONGEST)
        .distinct()
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
        "words",
    )
    n_toxic, n_clean, n_words = counts.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not n_toxic or not n_clean:
        return {}, []
    toxic_lift = 1 + n_clean / n_toxic * (1 - 1 / _MIN_TOXIC_TO_CLEAN_RATIO)

    def compute_evidence(toxic: Column, clean: Column) -> Column:
        """Return the log-likelihood ratio of being an insult, corrected for vocabulary size."""
        return (toxic * log(toxic_lift) - clean * log(_MIN_TOXIC_TO_CLEAN_RATIO)) / log(
            2 * n_words
        )

    stemmed = counts.withColumn("stem", F.left("word", F.lit(_STEM_LENGTH)))
    stems = stemmed.groupBy("stem").agg(
        compute_evidence(F.sum("toxic"), F.sum("clean")).alias("pooled")
    )
    word_evidence = compute_evidence(F.col("toxic"), F.col("clean"))
    max_evidence = F.greatest(word_evidence, "pooled")
    candidates = join_lookup(
        stemmed.filter(word_evidence > 0), stems.filter("pooled > 0"), ["stem"], "left"
    )
    ranked = candidates.orderBy(
        (word_evidence + F.least(max_evidence, F.lit(1))).desc(), "word"
    )
    top_words = dict(ranked.select("word", max_evidence).take(per_class))
    threshold = min(1, 0.7 * max(top_words.values(), default=0))
    toxic_words = {
        word: weight for word, weight in top_words.items() if weight >= threshold
    }
    scorer_args = (list(toxic_words), np.ones(len(toxic_words)))
    similarity_scorer = WorkerSingleton(
        sample.sparkSession, _make_kernel_scorer, *scorer_args
    )

    @F.arrow_udf("double")
    def similarity_udf(words: pa.Array) -> pa.Array:
        return pa.array(similarity_scorer.get()(to_python_list(words)), pa.float64())

    clean_words = counts.filter(
        (F.col("clean") > 0) & ~F.col("word").isin(list(toxic_words))
    )
    hard_negatives = clean_words.select(
        "word", (F.sqrt("clean") * similarity_udf("word")).alias("weight")
    )
    return toxic_words, [
        row.word
        for row in hard_negatives.orderBy(F.desc("weight"), "word").take(per_class)
    ]


def _augment_with_insults(insults: list[str], clean_sentences: set[str]) -> list[str]:
    """Append insults to clean sentences, verbatim and with a letter doubled, added or deleted."""
    rng = Random(0)
    contexts = ["", *sorted(clean_sentences)]
    sentences = []
    for word in insults:
        variants = [word]
        for position in rng.sample(range(1, len(word)), min(len(word) - 1, 2)):
            head = word[:position]
            tail = word[position:]
            letter = rng.choice(string.ascii_lowercase)
            variants += [head + tail[0] + tail, head + letter + tail]
            variants += [head + tail[1:]] * (len(word) > _STEM_LENGTH + 1)
        sentences += [f"{rng.choice(contexts)} {variant}" for variant in variants]
    return sentences


def _fit_model(
    landmarks: Landmarks, positives: list[str], negatives: list[str], cost: float
) -> ToxicityModel:
    """Fit the SVM, adding the empty sentence as a negative example to constrain the bias."""
    words = Texts.of(pa.array([*positives, *negatives, ""])).split()
    word_kernel = landmarks.kernel(to_python_list(words.vocabulary))
    kernel = np.array(
        [word_kernel[words.ids[a:b]].sum(axis=0) for a, b in pairwise(words.offsets)]
    )
    whitening = landmarks.whitening()
    weights, bias = fit_svm(
        kernel @ whitening, np.arange(len(kernel)) < len(positives), cost
    )
    return ToxicityModel(landmarks.words, whitening @ weights, bias)
