"""Toxic span tagging and document scoring with a linear-chain conditional random field (CRF).

The tagger is trained on texts with labelled spans. When only document-level labels are available,
`spans_from_labels` derives the spans first. Spans are zero-based code point offsets, end exclusive.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    log,
    size,
    when,
    xxhash64,
)

from gesso.llm.arrays import (
    list_array,
    lengths_to_offsets,
    concat_ranges,
    text_batch_slices,
)
from gesso.llm.columns import text_or_empty
from gesso.llm.crf import ChainWeights, fit_chain, tag_marginals
from gesso.llm.words import Words
from gesso.sources.scratch import Scratch

THRESHOLD = 0.3

_SPANS_TYPE = "array<struct<start: long, end: long>>"
# Features are the word itself and its prefixes (stems) of these lengths, which generalise to unseen inflections.
_STEM_LETTERS = (4, 5, 6, 7)
_SEQUENCE_WORDS = 8
_NOISE_FLOOR = 0.05


class Tagger(NamedTuple):
    """A trained CRF. Feature f + 1 corresponds to the word or stem whose hash is `forms[f]`."""

    forms: np.ndarray
    weights: ChainWeights


def train_tagger(
    docs: DataFrame, labels: DataFrame, *, max_documents: int = 50_000
) -> Tagger:
    """Train a tagger on at most `max_documents` documents sampled from `labels` (`doc_id`, `toxic` as 0 or 1).

    Null labels and ids are ignored, and a document with conflicting labels is treated as toxic. If no
    word is predictive of the label, the resulting tagger scores every text 0.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sample = doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    with Scratch(docs.sparkSession, "toxicity") as scratch:
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        labelled = scratch.store(texts.join(broadcast(sample), "doc_id").drop("doc_id"))
        return fit_tagger(scratch.store(spans_from_labels(labelled)))


def spans_from_labels(
    labelled: DataFrame, *, min_precision: float = 0.85, max_cues: int = 50_000
) -> DataFrame:
    """Derive toxic `spans` for each `text` from its document-level `toxic` label.

    A cue is a word or stem that occurs almost exclusively in toxic texts, and more often than expected by
    chance. Toxic occurrences are deduplicated by preceding word, so duplicate texts add no evidence. The
    top `max_cues` cues by evidence are tagged wherever they occur in a toxic text; clean texts have no spans.
    """
    n_total, n_toxic = labelled.agg(count("*"), count_if("toxic")).first()
    base_rate = (n_toxic + 1) / (n_total + 2)
    counts = labelled.mapInArrow(
        _form_occurrences, "form long, context long, clean long"
    ).groupBy("form")
    counts = counts.agg(
        count_distinct("context").alias("toxic"), F.sum("clean").alias("clean")
    )
    precision = expr("toxic / (toxic + clean)")
    clean_term = coalesce(col("clean") * log((1 - precision) / (1 - base_rate)), lit(0))
    counts = counts.withColumn(
        "evidence", col("toxic") * log(precision / base_rate) + clean_term
    )
    # Raise the log-likelihood ratio threshold with corpus size, since more forms can look toxic by chance.
    significant = counts.filter(
        (precision >= min_precision) & (col("evidence") >= math.log(10 * (n_total + 1)))
    )
    cues = (
        significant.orderBy(desc("evidence"), "form")
        .limit(max_cues)
        .toArrow()["form"]
        .to_numpy()
    )

    @arrow_udf(_SPANS_TYPE)
    def find_cue_spans(texts: pa.Array) -> pa.Array:
        word_batches = (Words(texts[chunk]) for chunk in text_batch_slices(texts))
        return pa.concat_arrays(
            [
                _tags_to_spans(words, _extract_features(words, cues).any(axis=0))
                for words in word_batches
            ]
        )

    return labelled.select(
        "text",
        find_cue_spans(when(col("toxic"), col("text")).otherwise("")).alias("spans"),
    )


def fit_tagger(
    examples: DataFrame, *, max_features: int = 100_000, max_sequences: int = 20_000
) -> Tagger:
    """Fit a tagger on non-null `text` and its toxic `spans`. Any word that overlaps a span is labelled toxic.

    The features are the `max_features` most frequent forms of toxic words. Texts are split into short
    sequences, which are deduplicated and counted, so most text reduces to one featureless sequence. The CRF
    is fitted on at most `max_sequences` distinct sequences, selected by priority sampling with unbiased weights.
    """
    toxic_forms = (
        examples.filter(size("spans") > 0)
        .mapInArrow(_extract_toxic_forms, "form long")
        .groupBy("form")
        .count()
    )
    forms = (
        toxic_forms.orderBy(desc("count"), "form")
        .limit(max_features)
        .toArrow()["form"]
        .to_numpy()
    )
    if not len(forms):
        return Tagger(
            forms, ChainWeights(np.zeros(1), np.array([[0, -np.inf], [0, -np.inf]]))
        )

    sequences = examples.mapInArrow(
        partial(_count_sequences, forms=forms), "sequence binary, count long"
    )
    sequence_counts = sequences.groupBy("sequence").agg(F.sum("count").alias("count"))
    with_priority = sequence_counts.withColumn(
        "priority", col("count") / (xxhash64("sequence") / 2.0**64 + 0.5)
    )
    sample = (
        with_priority.orderBy(desc("priority"), "sequence")
        .limit(max_sequences + 1)
        .collect()
    )
    min_weight = sample.pop()["priority"] if len(sample) > max_sequences else 0
    encoded = np.stack(
        [
            np.frombuffer(row.sequence, np.int32).reshape(_SEQUENCE_WORDS, -1).T
            for row in sample
        ],
        axis=1,
    )
    sample_weights = np.array([max(row["count"], min_weight) for row in sample], float)
    return Tagger(forms, fit_chain(encoded[1:], encoded[0], sample_weights, len(forms)))


def toxicity(text: Column, tagger: Tagger, threshold: float = THRESHOLD) -> Column:
    """Return a struct of the text's `score` (0 to 1) and the `spans` of words with marginals of at least `threshold`.

    Forward-backward runs over the whole text. The score is the probability that at least one word is toxic,
    assuming independent marginals. Those below the noise floor are excluded, as they would accumulate in long
    texts. The score is never below the highest marginal. Null text, or text without words, scores 0 with no spans.
    """

    def score_batch(words: Words) -> pa.Array:
        marginals = tag_marginals(
            tagger.weights, _extract_features(words, tagger.forms), words.is_first()
        )
        max_marginal = np.zeros(len(words.offsets) - 1)
        clean_prob = np.ones(len(words.offsets) - 1)
        np.maximum.at(max_marginal, words.text, marginals)
        above_floor = marginals >= _NOISE_FLOOR
        np.multiply.at(clean_prob, words.text[above_floor], 1 - marginals[above_floor])
        columns = [
            np.maximum(max_marginal, 1 - clean_prob),
            _tags_to_spans(words, marginals >= threshold),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "spans"])

    @arrow_udf(f"score double, spans {_SPANS_TYPE}")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_batch(Words(texts[chunk])) for chunk in text_batch_slices(texts)]
        )

    return score_texts(coalesce(text, lit("")))


def drop_toxic(
    docs: DataFrame, tagger: Tagger, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows whose text scores below `threshold`, preserving all columns. Rows are scored independently."""
    return docs.filter(toxicity(col("text"), tagger, threshold)["score"] < threshold)


def _hash_word_forms(words: Words) -> np.ndarray:
    """Return one row of word hashes and one row per stem length, with zero where the word is too short."""
    return np.stack([words.hashes, *map(words.prefix_hashes, _STEM_LETTERS)]).view(
        np.int64
    )


def _extract_features(words: Words, known_forms: np.ndarray) -> np.ndarray:
    forms = _hash_word_forms(words)
    indices = pc.index_in(
        pa.array(forms.ravel()), value_set=pa.array(known_forms, pa.int64())
    )
    return indices.fill_null(-1).to_numpy().reshape(forms.shape) + 1


def _tags_to_spans(words: Words, tags: np.ndarray) -> pa.Array:
    """Merge consecutive tagged words into spans for each text."""
    is_continuation = tags & np.roll(tags, 1) & ~words.is_first()
    first_idx = np.flatnonzero(tags & ~is_continuation)
    last_idx = np.flatnonzero(tags & ~np.roll(is_continuation, -1))
    spans = pa.StructArray.from_arrays(
        [words.starts[first_idx], words.ends[last_idx]], ["start", "end"]
    )
    return list_array(np.searchsorted(first_idx, words.offsets), spans)


def _iter_tagged_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield the words of each chunk of examples, with a mask of the words that overlap a span."""
    for rows in (
        batch[chunk] for batch in batches for chunk in text_batch_slices(batch["text"])
    ):
        words = Words(rows["text"])
        spans = rows["spans"].flatten()
        # Store the text index in the high bits so that one search covers all texts.
        word_base = words.text << 32
        span_base = pc.list_parent_indices(rows["spans"]).to_numpy() << 32
        start_idx = np.searchsorted(
            word_base + words.ends, span_base + spans.field("start").to_numpy(), "right"
        )
        end_idx = np.searchsorted(
            word_base + words.starts, span_base + spans.field("end").to_numpy()
        )
        tags = np.zeros(len(words), bool)
        tags[concat_ranges(start_idx, np.maximum(end_idx - start_idx, 0))] = True
        yield words, tags


def _form_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each form's document frequency in clean texts, and the word before its first use in each toxic text."""
    for batch in batches:
        for is_toxic in (False, True):
            texts = batch["text"].filter(pc.equal(batch["toxic"], is_toxic))
            for words in (Words(texts[chunk]) for chunk in text_batch_slices(texts)):
                forms = _hash_word_forms(words).T
                word_idx, form_idx = np.nonzero(forms)
                _, first_idx = np.unique(
                    forms[word_idx, form_idx] ^ (words.text[word_idx] << 40),
                    return_index=True,
                )
                word_idx, form_hashes = (
                    word_idx[first_idx],
                    forms[word_idx[first_idx], form_idx[first_idx]],
                )
                if is_toxic:
                    prev_hashes = (np.roll(words.hashes, 1) * ~words.is_first()).view(
                        np.int64
                    )
                    context = pa.array(prev_hashes[word_idx])
                    clean_counts = np.zeros(len(form_hashes), np.int64)
                else:
                    form_hashes, clean_counts = np.unique(
                        form_hashes, return_counts=True
                    )
                    context = pa.nulls(len(form_hashes), pa.int64())
                yield pa.record_batch(
                    {"form": form_hashes, "context": context, "clean": clean_counts}
                )


def _extract_toxic_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words, tags in _iter_tagged_batches(batches):
        forms = _hash_word_forms(words)[:, tags]
        yield pa.record_batch({"form": forms[forms != 0]})


def _count_sequences(
    batches: Iterator[pa.RecordBatch], forms: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count distinct sequences, encoded as each word's tag and features. A text's last sequence is zero-padded."""
    for words, tags in _iter_tagged_batches(batches):
        lengths = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(lengths + -lengths % _SEQUENCE_WORDS)
        encoded = np.zeros((padded_offsets[-1], 2 + len(_STEM_LETTERS)), np.int32)
        encoded[concat_ranges(padded_offsets[:-1], lengths)] = np.vstack(
            [tags, _extract_features(words, forms)]
        ).T
        counts = Counter(
            encoded.ravel()
            .view(f"V{encoded.itemsize * encoded.shape[1] * _SEQUENCE_WORDS}")
            .tolist()
        )
        yield pa.record_batch(
            {
                "sequence": pa.array(list(counts), pa.binary()),
                "count": pa.array(counts.values(), pa.int64()),
            }
        )
