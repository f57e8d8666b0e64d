"""Detect PII with pattern matching, followed by a skip-chain tagger for what the patterns miss.

The tagger uses pattern matches and cue words as features, and its skip edges propagate that
evidence to other mentions anywhere in the document, such as a surname from an email address or a
phone number repeated without its country code. Texts are tagged map-side, without a shuffle.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    split,
)

from hourmill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    argsort_hashes,
    mix64,
    concat_ranges,
    find_runs,
)
from hourmill.llm.frames import (
    bounded_sample,
    apply_text_udf,
    text_bytes,
    with_struct_fields,
    replace_spans,
)
from hourmill.llm.pii_examples import (
    SECRET_CUES,
    TITLES,
    Example,
    generate_synthetic_examples,
)
from hourmill.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from hourmill.llm.skip_chain import N_FEATURES, Graph, GroupFeatures, SkipChainField
from hourmill.llm.words import NOT_ALPHANUMERIC, Words, hash_slices

KINDS = (*PATTERN_KINDS, "name", "secret")

_LABELS = ("other", *KINDS)
_SPANS_SCHEMA = (
    "spans: array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)

_DIGIT = 1
_UPPER = 2
_LOWER = 4
_CAPITALISED = 8
_ECHO = 16
_BYTE_CLASSES = bytes(
    _DIGIT * byte.isdigit() + _UPPER * byte.isupper() + _LOWER * byte.islower()
    for byte in map(int.to_bytes, range(256))
)
_CUE_HASHES = Words(
    [" ".join(TITLES + SECRET_CUES).lower().encode()], NOT_ALPHANUMERIC
).hashes()
_LENGTH_BIN_EDGES = (2, 3, 4, 5, 9, 12, 16, 17, 20, 21)
_MIN_CONFIDENCE = 0.6
_MIN_SKIP_BYTES = 3
_MAX_GAP_BYTES = 2
_MAX_LINE_BYTES = 400


def detect_pii(docs: DataFrame, tagger: SkipChainField | None = None) -> DataFrame:
    """Add ``spans`` of ``kind``, ``start``, ``end`` and ``by_pattern``, sorted by start and kind.

    Offsets are in code points, and ends are exclusive. Every ``find_pattern_spans`` match is
    included, and the tagger adds only spans that don't overlap them. ``tagger`` defaults to
    ``bootstrap_tagger(docs)``. Null and empty texts have no spans. Each row is tagged in full and
    independently, regardless of its id.
    """
    tagger_broadcast = docs.sparkSession.sparkContext.broadcast(
        tuple(tagger or bootstrap_tagger(docs))
    )
    return with_struct_fields(
        docs, apply_text_udf(partial(_tag_batch, tagger_broadcast), _SPANS_SCHEMA)
    )


def redact_pii(docs: DataFrame, tagger: SkipChainField | None = None) -> DataFrame:
    """Run ``detect_pii`` and replace each span in ``text`` with a ``[kind]`` placeholder."""
    tagged_docs = detect_pii(docs, tagger)
    return tagged_docs.withColumn(
        "text", replace_spans(col("spans"), placeholder="[{kind}]")
    )


def fit_tagger(examples: Sequence[Example]) -> SkipChainField:
    """Train a tagger on UTF-8 texts annotated with byte-offset spans of ``KINDS``.

    Pattern matches are labeled automatically and need no annotation.
    """
    tokens = _Tokens([text for text, _ in examples])
    labels = tokens.label_words([spans for _, spans in examples])
    labels = np.where(labels > 0, labels, tokens.matched)
    return SkipChainField.fit(tokens.graph(), labels, len(_LABELS))


def bootstrap_tagger(docs: DataFrame, n_examples: int = 2000) -> SkipChainField:
    """Train on synthetic mentions mixed with one line from each of ``n_examples`` documents."""
    short_lines = F.filter(
        split(text_bytes().cast("string"), "\n"),
        lambda line: octet_length(line).between(1, _MAX_LINE_BYTES),
    )
    line_idx = pmod(F.hash("doc_id"), greatest(size("lines"), lit(1)))
    lines = docs.select("doc_id", short_lines.alias("lines")).select(
        "doc_id", get("lines", line_idx)
    )
    sample = [
        line
        for _, line in bounded_sample(lines, n_examples, "doc_id").collect()
        if line
    ]
    return fit_tagger(generate_synthetic_examples(sample, n_examples))


class _Tokens:
    """The alphanumeric tokens of a batch of texts. Any token can receive any label."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.words = words = Words(texts, NOT_ALPHANUMERIC)
        self.owners = words.owners()
        self.patterns = [find_pattern_spans(text) for text in texts]
        self.matched = self.label_words(self.patterns)
        email_local_parts = [
            [
                s._replace(end=text.index(b"@", s.start))
                for s in spans
                if s.kind == "email"
            ]
            for text, spans in zip(texts, self.patterns)
        ]
        self._in_mailbox = self.label_words(email_local_parts) > 0
        # Case folding can change a token's length, but neither splits nor joins tokens.
        casefolded = [text.decode().casefold().encode() for text in texts]
        self._spellings = Words(casefolded, NOT_ALPHANUMERIC).hashes()

    def label_words(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Return the label of a span overlapping each token, or 0 if there is none."""
        flat_spans = [
            (text_offset + span.start, text_offset + span.end, _LABELS.index(span.kind))
            for text_offset, text_spans in zip(self.words.text_starts, spans)
            for span in text_spans
        ]
        starts, ends, span_labels = np.array(flat_spans, np.int64).reshape(-1, 3).T
        first_tokens = np.searchsorted(self.words.ends, starts, "right")
        counts = np.searchsorted(self.words.starts, ends) - first_tokens
        labels = np.zeros(len(self.words.starts), np.uint8)
        labels[concat_ranges(first_tokens, counts)] = np.repeat(span_labels, counts)
        return labels

    def graph(self) -> Graph:
        """Build the skip-chain graph and its token features.

        Chain edges link adjacent tokens; skip edges link successive mentions, ignoring case.
        """
        words = self.words
        lengths = self.words.ends - self.words.starts
        adjacent = np.flatnonzero(np.diff(self.owners) == 0)
        mentions = np.flatnonzero(lengths >= _MIN_SKIP_BYTES)
        keys = self._spellings + mix64(self.owners.astype(np.uint64))
        mentions = mentions[argsort_hashes(keys[mentions])]
        keys = keys[mentions]
        repeats = np.flatnonzero((np.diff(keys) == 0) & (np.diff(mentions) > 1))

        gap_starts = words.starts.copy()
        gap_starts[adjacent + 1] = words.ends[adjacent]
        gap = self._neighbours(
            hash_slices(words.data, gap_starts, words.starts), -1, 1, 2
        )
        word = self._neighbours(self._spellings, -2, -1, 1)
        shapes = _compute_word_shapes(words)
        cue = self._neighbours(np.isin(self._spellings, _CUE_HASHES), -2, -1)
        # An all-lowercase or all-uppercase shape is so common that it would outweigh a skip edge.
        # Give such a word a distinct shape if its text also has it after a cue or before an @.
        has_cue = cue[-1] | cue[-2] & (shapes & _UPPER > 0) | self._in_mailbox
        run_starts, counts = find_runs(keys)
        n_cued = np.repeat(np.add.reduceat(has_cue[mentions], run_starts), counts)
        is_single_case = np.isin(shapes[mentions], (_LOWER, _UPPER))
        shapes[mentions[is_single_case & (n_cued > has_cue[mentions])]] |= _ECHO
        shape = self._neighbours(shapes, -1, 1)
        length_bin = np.zeros_like(shapes)
        has_digit = shapes & _DIGIT > 0
        length_bin[has_digit] = np.searchsorted(
            _LENGTH_BIN_EDGES, lengths[has_digit], "right"
        )
        layouts = _build_layout_features(self.matched, length_bin, shape, gap)
        templates = (
            (word[-1], gap[0]),
            (word[-1], gap[0], shape[0]),
            (word[-2], gap[-1], shape[-1], gap[0]),
            (gap[1], word[1]),
            (cue[-1], gap[0], shape[0]),
        )
        edges = ((adjacent, adjacent + 1), (mentions[repeats], mentions[repeats + 1]))
        return Graph(_features(templates, first=len(layouts.features)), edges, layouts)

    def _neighbours(self, values: np.ndarray, *offsets: int) -> dict[int, np.ndarray]:
        """Map each relative token offset to the values at that offset, or zero outside the text."""
        bounds, shifted = self.words.bounds, {0: values}
        for offset in offsets:
            counts = np.minimum(self.words.counts, abs(offset))
            shifted[offset] = np.roll(values, -offset)
            shifted[offset][
                concat_ranges(
                    bounds[:-1] if offset < 0 else bounds[1:] - counts, counts
                )
            ] = 0
        return shifted


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Return each token's character-class bitmask. Caseless letters count as lowercase."""
    classes = np.frombuffer(bytearray(words.data).translate(_BYTE_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(words.data > 127)
    encoded = words.data[non_ascii]
    code_points = np.frombuffer(encoded.tobytes().decode().encode("utf-32-le"), "<u4")
    class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    class_lookup[code_points] = _LOWER
    class_lookup[
        [cp for cp in np.flatnonzero(class_lookup).tolist() if chr(cp).istitle()]
    ] = _UPPER
    classes[non_ascii[encoded & 0xC0 != 0x80]] = class_lookup[code_points]
    shapes = np.bitwise_or.reduceat(classes, words.starts)
    shapes[(classes[words.starts] == _UPPER) & (shapes & _LOWER > 0)] |= _CAPITALISED
    return shapes


def _build_layout_features(
    pattern_labels: np.ndarray,
    length_bin: np.ndarray,
    shape: dict[int, np.ndarray],
    gap: dict[int, np.ndarray],
) -> GroupFeatures:
    """Build shape and punctuation features once per group of tokens with identical inputs."""
    groups = pa.array(
        _combine_hashes(0, pattern_labels, length_bin, *shape.values(), *gap.values())
    ).dictionary_encode()
    group_ids = groups.indices.to_numpy()
    representatives = np.empty(len(groups.dictionary), np.intp)
    representatives[group_ids] = np.arange(len(group_ids))
    pattern_labels = pattern_labels[representatives]
    length_bin = length_bin[representatives]
    shape, gap = (
        {offset: values[representatives] for offset, values in context.items()}
        for context in (shape, gap)
    )
    templates = (
        (shape[0], length_bin),
        (pattern_labels,),
        (shape[0], gap[0]),
        (shape[0], gap[1]),
        (shape[-1], gap[0], shape[0], length_bin),
        (shape[0], length_bin, gap[1], shape[1]),
        (gap[-1], shape[-1], gap[0], shape[0]),
        (shape[0], gap[1], shape[1], gap[2]),
    )
    return GroupFeatures(_features(templates), group_ids)


def _features(templates: Sequence[Sequence[np.ndarray]], first: int = 0) -> np.ndarray:
    """Return one row of hashed features per template, seeded by its index plus ``first``."""
    features = np.empty((len(templates), len(templates[0][0])), np.int32)
    for row_idx, template in enumerate(templates):
        features[row_idx] = mix64(
            _combine_hashes(first + row_idx + 1, *template)
        ) & np.uint64(N_FEATURES - 1)
    return features


def _combine_hashes(seed: int, first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine unsigned integer or boolean arrays element-wise into 64-bit hashes."""
    hashes = np.uint64([seed]) * GOLDEN_RATIO_64 + first
    for values in others:
        hashes *= GOLDEN_RATIO_64
        hashes += values
    return hashes


def _tag_batch(shared: Broadcast, batch: pa.RecordBatch) -> dict[str, pa.Array]:
    tokens = _Tokens(batch["text"].to_pylist())
    words = tokens.words
    marginals = SkipChainField(*shared.value).marginals(tokens.graph())
    labels = np.zeros_like(tokens.matched)
    candidates = np.flatnonzero(marginals[0] <= 0.5)
    marginals = marginals[:, candidates]
    labels[candidates] = marginals.argmax(axis=0) * (
        marginals.max(axis=0) >= _MIN_CONFIDENCE
    )
    detections = [
        (
            text_idx,
            text_offset + span.start,
            _LABELS.index(span.kind),
            text_offset + span.end,
            True,
        )
        for text_idx, (text_offset, spans) in enumerate(
            zip(words.text_starts, tokens.patterns)
        )
        for span in spans
    ]
    detections += _merge_tagged_tokens(tokens, labels * (tokens.matched == 0))
    text_indices, starts, kinds, ends, by_pattern = (
        np.array(sorted(detections), np.int64).reshape(-1, 5).T
    )
    starts, ends = words.code_points(text_indices, starts, ends)
    fields = [pa.array(_LABELS).take(kinds), starts, ends, by_pattern > 0]
    spans = pa.StructArray.from_arrays(fields, ["kind", "start", "end", "by_pattern"])
    return {
        "spans": to_list_array(
            spans, np.bincount(text_indices, minlength=batch.num_rows)
        )
    }


def _merge_tagged_tokens(tokens: _Tokens, labels: np.ndarray) -> list[tuple]:
    """Merge consecutive same-label tokens at most ``_MAX_GAP_BYTES`` apart into spans."""
    token_indices = np.flatnonzero(labels)
    text_indices = tokens.owners[token_indices]
    kinds = labels[token_indices]
    starts = tokens.words.starts[token_indices]
    ends = tokens.words.ends[token_indices]
    is_start = np.ones(len(token_indices), bool)
    is_start[1:] = (np.diff(token_indices) > 1) | (
        starts[1:] - ends[:-1] > _MAX_GAP_BYTES
    )
    is_start[1:] |= (np.diff(text_indices) > 0) | (np.diff(kinds) != 0)
    spans = zip(
        text_indices[is_start],
        starts[is_start],
        kinds[is_start],
        ends[np.roll(is_start, -1)],
    )
    return [(*span, False) for span in spans]
