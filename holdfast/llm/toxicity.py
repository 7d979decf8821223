"""Tag toxic spans with a linear-chain conditional random field (CRF) and aggregate them into document scores.

The CRF is trained on token labels, taken from annotated spans or inferred from document labels. In the latter case, a
word or stem that occurs mostly in toxic documents, far more often than expected by chance, is a *cue*, and its tokens
in those documents are labelled toxic. Features are a token's word, stems and suffix, so the model generalises to
unseen word forms.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, transform

from holdfast.llm.arrays import (
    split_batches_by_bytes,
    span_coverage_mask,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    runs,
    flatten_struct_lists,
    to_struct_list_array,
)
from holdfast.llm.chain_crf import pair_marginals
from holdfast.llm.corpus import id_and_text
from holdfast.llm.learning import AdaGrad, SampleBound, Storable, labelled_sample
from holdfast.llm.words import Words

TOXICITY_THRESHOLD = 0.5
SAMPLE_LIMITS = SampleBound(text_bytes=16 * 2**20)

HASH_BITS = 22
TRAINING_STEPS = 240
SEQUENCES_PER_STEP = 256
SEQUENCE_TOKENS = 24

# A cue must appear in at least this many toxic documents, with at least this fraction of its occurrences in them.
MIN_CUE_DOCUMENTS = 2
MIN_CUE_PURITY = 0.7
# Maximum expected number of features that qualify as cues by chance.
EXPECTED_FALSE_CUES = 0.01
# Ensures one span with 99% probability makes its document toxic, however rare single spans were in training.
MIN_SINGLE_SPAN_SHARE = 0.01

_STEM_BYTES = (4, 5, 6, 7)
_SUFFIX_BYTES = 4
_SHINGLE_WORDS = 5
_NUM_MINHASHES = 3
_INFORMATIVE_FEATURE_SHARE = 0.1
_MAX_PROBABILITY = 1 - 1e-12
_TEMPLATE_FACTORS = mix64(np.arange(len(_STEM_BYTES) + 2)) | 1
_RESULT_SCHEMA = "doc_id long, score double, spans array<struct<start: long, end: long, probability: double>>"


@dataclass(frozen=True)
class ToxicityModel(Storable):
    """A fitted CRF. Its size is fixed by ``HASH_BITS``, regardless of the corpus.

    ``lone_share`` is the fraction of training spans that were the only span in their document.
    """

    weights: np.ndarray
    transitions: np.ndarray
    lone_share: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        limits: SampleBound = SAMPLE_LIMITS,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Fit on ``labels`` with columns ``doc_id`` and ``toxic`` (1 or 0), using a sample capped by ``limits``.

        Null labels and labels with no matching document are skipped. Without toxic examples, the model tags nothing.
        """
        sample = _drop_near_duplicates(
            labelled_sample(docs, labels, col("toxic") == 1, limits)
        )
        features, counts = _compute_in_batches(
            sample, lambda words: (token_features(words), words.counts)
        )
        offsets = counts_to_offsets(counts)
        is_toxic = sample["label"].to_numpy(zero_copy_only=False)
        return cls._trained(
            features,
            _tags_from_cues(features, offsets_to_row_indices(offsets), is_toxic),
            offsets,
            seed,
        )

    @classmethod
    def fit_spans(
        cls,
        docs: DataFrame,
        annotations: DataFrame,
        limits: SampleBound = SAMPLE_LIMITS,
        seed: int = 42,
    ) -> "ToxicityModel":
        """Fit on ``doc_id`` and ``spans``, an array of ``start`` and ``end`` code point offsets, empty if non-toxic."""
        spans = transform("spans", lambda span: struct(span["start"], span["end"]))
        sample = labelled_sample(docs, annotations, spans, limits)
        words = Words.folded(sample["text"])
        rows, starts, ends = (
            field.astype(np.int64) for field in flatten_struct_lists(sample["label"])
        )
        word_starts, word_ends = words.code_points(
            np.arange(len(words)), np.arange(len(words)) + 1
        )
        start_indices = np.searchsorted(
            words.rows << 32 | word_ends, rows << 32 | starts, "right"
        )
        end_indices = np.searchsorted(words.rows << 32 | word_starts, rows << 32 | ends)
        return cls._trained(
            token_features(words),
            span_coverage_mask(start_indices, end_indices, len(words)),
            words.offsets,
            seed,
        )

    def score(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Return ``doc_id``, a ``score`` from 0 to 1, ``predicted`` and the toxic ``spans`` for every row.

        A span is a run of tokens with marginal probabilities of at least ``threshold``, reported as code point offsets
        with its highest marginal. The score is the probability that at least one span is toxic, or is based on the
        most likely token if there are no spans, so length alone does not raise it. If single spans were rare in
        training, one low-confidence span is not enough to flag a document.

        Null text or text without words scores 0. Rows are scored independently, so null and duplicate ids are
        preserved. Other columns are ignored, and empty input produces an empty result.
        """
        tagged = docs.select(*id_and_text()).mapInArrow(
            lambda batches: self._tag(batches, threshold), _RESULT_SCHEMA
        )
        return tagged.select(
            "doc_id",
            "score",
            (col("score") >= threshold).cast("int").alias("predicted"),
            "spans",
        )

    @classmethod
    def _trained(
        cls, features: np.ndarray, tags: np.ndarray, offsets: np.ndarray, seed: int
    ) -> "ToxicityModel":
        """Train by maximum likelihood on random token sequences, half of them sampled around candidate toxic tokens."""
        model = cls(
            np.zeros(2**HASH_BITS, np.float32),
            np.array([[0.0, -6.0]] * 2),
            _single_span_share(tags, offsets),
        )
        candidates = _find_candidate_tokens(features, tags, offsets)
        rng = np.random.default_rng(seed)
        weight_optimiser = AdaGrad(model.weights, 0.5, decay=0.001)
        transition_optimiser = AdaGrad(model.transitions, 0.2)
        is_doc_start = np.bincount(offsets, minlength=len(tags) + 1) > 0
        for _ in range(TRAINING_STEPS if len(candidates) else 0):
            centres = rng.integers(len(tags), size=SEQUENCES_PER_STEP)
            centres[::2] = rng.choice(candidates, len(centres[::2]))
            starts = np.maximum(
                centres - rng.integers(SEQUENCE_TOKENS, size=SEQUENCES_PER_STEP), 0
            )
            lengths = np.minimum(SEQUENCE_TOKENS, len(tags) - starts)
            tokens = concat_ranges(starts, lengths)
            sequence_starts = np.union1d(
                counts_to_offsets(lengths)[:-1], np.flatnonzero(is_doc_start[tokens])
            )

            # The gradient is the model's expected counts minus the observed counts.
            gradient = model._pair_marginals(features[:, tokens], sequence_starts)
            current_tags = tags[tokens].astype(np.int64)
            previous_tags = np.roll(current_tags, 1)
            previous_tags[sequence_starts] = 0
            gradient[previous_tags, current_tags, np.arange(len(tokens))] -= 1
            transition_optimiser.step(np.arange(2), gradient.sum(axis=2))
            weight_optimiser.step(
                features[:, tokens].ravel(),
                np.tile(gradient[:, 1].sum(axis=0), len(features)),
            )
        return model

    def _pair_marginals(
        self, features: np.ndarray, sequence_starts: np.ndarray
    ) -> np.ndarray:
        return pair_marginals(
            self.weights.take(features).sum(axis=0, dtype=np.float64),
            self.transitions,
            sequence_starts,
        )

    def _tag(
        self, batches: Iterator[pa.RecordBatch], threshold: float
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, 2**19):
            words = Words.folded(batch["text"])
            sequence_starts = words.offsets[:-1][words.counts > 0]
            marginals = np.minimum(
                self._pair_marginals(token_features(words), sequence_starts)[:, 1].sum(
                    axis=0
                ),
                1.0,
            )
            offsets = runs(marginals >= threshold, words.rows)
            max_marginals = np.maximum.reduceat(marginals, offsets[:-1])
            rows = words.rows[offsets[:-1]]
            is_span = max_marginals >= threshold
            is_scored = is_span | (np.diff(offsets) == words.counts[rows])
            scores = document_scores(
                max_marginals[is_scored], rows[is_scored], len(batch), self.lone_share
            )
            starts, ends = words.code_points(
                offsets[:-1][is_span], offsets[1:][is_span]
            )
            spans = to_struct_list_array(
                rows[is_span],
                len(batch),
                start=starts,
                end=ends,
                probability=max_marginals[is_span],
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores, "spans": spans}
            )


def document_scores(
    span_probs: np.ndarray, rows: np.ndarray, row_count: int, single_span_share: float
) -> np.ndarray:
    """Return each document's probability of having a toxic span, weighting exactly one by ``single_span_share``."""
    span_probs = np.minimum(span_probs, _MAX_PROBABILITY)
    prob_none = np.exp(np.bincount(rows, np.log1p(-span_probs), row_count))
    prob_exactly_one = prob_none * np.bincount(
        rows, span_probs / (1 - span_probs), row_count
    )
    return np.maximum(
        1 - prob_none / (1 - (1 - single_span_share) * prob_exactly_one), 0.0
    )


def token_features(words: Words) -> np.ndarray:
    """Return the hashed features of every token, with one row per feature template: word, stems and suffix."""
    prefixes = words.read(words.starts, words.lengths)
    suffix_lengths = np.minimum(words.lengths, _SUFFIX_BYTES)
    features = np.empty((len(_TEMPLATE_FACTORS), len(words)), np.int32)

    def iter_template_values() -> Iterator[np.ndarray]:
        yield words.hashes
        yield from (
            (prefixes & np.uint64(256**size - 1)) << 1 | (words.lengths > size)
            for size in _STEM_BYTES
        )
        yield words.read(words.ends - suffix_lengths, suffix_lengths)

    for template, (value, factor) in enumerate(
        zip(iter_template_values(), _TEMPLATE_FACTORS)
    ):
        features[template] = value * factor >> (64 - HASH_BITS)
    return features


def _single_span_share(tags: np.ndarray, offsets: np.ndarray) -> float:
    tagged = np.flatnonzero(tags)
    rows = np.searchsorted(offsets, tagged, "right")
    span_counts = np.bincount(rows[runs(rows, tagged - np.arange(len(tagged)))[:-1]])
    return max(
        float((np.count_nonzero(span_counts == 1) + 1) / (span_counts.sum() + 1)),
        MIN_SINGLE_SPAN_SHARE,
    )


def _find_candidate_tokens(
    features: np.ndarray, tags: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return toxic tokens and tokens sharing an informative feature with them, deduplicated by document and word."""
    is_candidate = tags.copy()
    for template in features:
        is_candidate |= (
            np.bincount(template, tags)
            > _INFORMATIVE_FEATURE_SHARE * np.bincount(template)
        )[template]
    candidates = np.flatnonzero(is_candidate)
    rows = np.searchsorted(offsets, candidates, "right")
    return candidates[
        np.unique(rows << HASH_BITS | features[0, candidates], return_index=True)[1]
    ]


def _compute_in_batches(
    sample: pa.RecordBatch, compute_fn: Callable[[Words], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Apply ``compute_fn`` to the sample's words in batches and concatenate the results along the last axis."""
    results = [
        compute_fn(Words.folded(batch["text"]))
        for batch in [sample[:0], *split_batches_by_bytes([sample])]
    ]
    return [np.concatenate(arrays, axis=-1) for arrays in zip(*results)]


def _drop_near_duplicates(sample: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate texts that share a MinHash, so rare words in heavily duplicated toxic text do not become cues."""

    def compute_minhashes(words: Words) -> list[np.ndarray]:
        windows = words.windows(_SHINGLE_WORDS)
        starts = runs(words.rows[windows])[:-1]
        shingles = words.span_hashes(windows, _SHINGLE_WORDS)
        minhashes = [
            np.minimum.reduceat(mix64(shingles + seed), starts)
            for seed in range(_NUM_MINHASHES)
        ]
        return [words.counts >= _SHINGLE_WORDS, *minhashes]

    (has_shingles, *signatures), is_duplicate = _compute_in_batches(
        sample, compute_minhashes
    ), np.zeros(len(sample), bool)
    for signature in signatures:
        is_duplicate[
            np.delete(
                np.flatnonzero(has_shingles), np.unique(signature, return_index=True)[1]
            )
        ] = True
    return sample.filter(~is_duplicate)


def _tags_from_cues(
    features: np.ndarray, token_rows: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Tag tokens that match a cue in toxic documents, then search still-untagged toxic documents for rarer cues.

    Each distinct word in a document counts as one occurrence, so a stem with many forms is detectable even with few
    examples.
    """
    occurrences = np.unique(token_rows << HASH_BITS | features[0], return_index=True)[1]
    clean_occurrences = occurrences[~is_toxic[token_rows[occurrences]]]
    tags = np.zeros(len(token_rows), bool)
    is_untagged_toxic = is_toxic.copy()
    while is_untagged_toxic.any():
        occurrences = occurrences[is_untagged_toxic[token_rows[occurrences]]]
        for template in features[:-1]:
            is_cue = _find_significant_features(
                template[occurrences], template[clean_occurrences]
            )
            doc_feature_pairs = np.unique(
                token_rows[occurrences] << HASH_BITS | template[occurrences]
            )
            is_cue &= (
                np.bincount(doc_feature_pairs % 2**HASH_BITS, minlength=2**HASH_BITS)
                >= MIN_CUE_DOCUMENTS
            )
            tags |= is_cue[template] & is_toxic[token_rows]
        if not is_untagged_toxic[token_rows[tags]].any():
            break
        is_untagged_toxic[token_rows[tags]] = False
    return tags


def _find_significant_features(
    toxic_features: np.ndarray, clean_features: np.ndarray
) -> np.ndarray:
    """Return a mask of the features that are cues, given one entry per occurrence in toxic and clean documents."""
    candidates, toxic_counts = np.unique(toxic_features, return_counts=True)
    feature_counts = np.bincount(
        np.concatenate([toxic_features, clean_features]), minlength=1
    )
    totals = feature_counts[candidates]
    base_rate = (len(toxic_features) + 1) / (
        len(toxic_features) + len(clean_features) + 2
    )
    clean_counts = totals - toxic_counts
    # Chernoff bound on the binomial tail, Bonferroni-corrected by the number of features at least as frequent.
    log_likelihood_ratio = toxic_counts * np.log(toxic_counts / totals / base_rate)
    log_likelihood_ratio += clean_counts * np.log(
        np.maximum(clean_counts, 1) / totals / (1 - base_rate)
    )
    num_tests = np.cumsum(np.bincount(feature_counts)[::-1])[::-1][totals]
    is_significant = (toxic_counts >= max(MIN_CUE_PURITY, base_rate) * totals) & (
        num_tests * np.exp(-log_likelihood_ratio) <= EXPECTED_FALSE_CUES
    )
    is_cue = np.zeros(2**HASH_BITS, bool)
    is_cue[candidates[is_significant]] = True
    return is_cue
