"""PII detection and masking using regex patterns followed by a semi-Markov CRF.

The CRF detects what the patterns miss: local phone numbers, mistyped card numbers, obfuscated email
addresses, account and national ID numbers, street addresses, and names and birth dates after a
context cue. It is trained on a bounded number of annotated texts, and inference needs no shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    make_valid_utf8,
    min_by,
    pmod,
    substring,
    when,
    xxhash64,
)

from riskloom.llm.corpus import text_or_empty
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from riskloom.llm.pii_segments import ANCHOR_REGEX, N_FEATURES, extract_passages
from riskloom.llm.semi_crf import Example, Segments, SemiCrf, fit_semi_crf
from riskloom.llm.workers import map_texts

PII_KINDS = (*PATTERN_KINDS, "national_id", "account", "name", "address", "birth_date")

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, learned boolean>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": "string", "start": "int32", "end": "int32", "learned": "bool"}
)
_SNIPPET_LENGTH = 300


def fit_span_model(annotated_texts: Iterable[tuple[str, list[Span]]]) -> SemiCrf:
    """Fit the CRF on annotated texts, ignoring spans that match no candidate segment."""
    examples = []
    for text, spans in annotated_texts:
        label_ids = {
            (span.start, span.end): PII_KINDS.index(span.kind) for span in spans
        }
        for passage in extract_passages(text):
            segments = Segments(*map(np.concatenate, zip(*passage.candidates())))
            starts = passage.starts[segments.starts]
            ends = passage.ends[segments.ends - 1]
            indexed_bounds = enumerate(zip(starts.tolist(), ends.tolist()))
            labels = [
                (index, label_ids[bounds])
                for index, bounds in indexed_bounds
                if bounds in label_ids
            ]
            examples.append(Example(segments, labels))
    return fit_semi_crf(examples, N_FEATURES, len(PII_KINDS))


def fit_without_annotations(documents: DataFrame, n_examples: int = 4000) -> SemiCrf:
    """Fit the CRF on ``n_examples`` synthetic examples built from corpus snippets.

    Hash-based sampling selects at most one 300-character snippet for every four examples.
    """
    text_hash = xxhash64(text_or_empty())
    start = (
        pmod(text_hash, greatest(length(text_or_empty()) - _SNIPPET_LENGTH, lit(1))) + 1
    )
    snippet = substring(
        make_valid_utf8(text_or_empty()), start.cast("int"), _SNIPPET_LENGTH
    )
    snippets = documents.select(text_hash.alias("draw"), snippet.alias("snippet"))
    buckets = snippets.groupBy(pmod("draw", n_examples // 4 + 1))
    sampled_rows = buckets.agg(min_by("snippet", "draw")).collect()
    return fit_span_model(
        generate_synthetic_examples(
            sorted({text for _, text in sampled_rows}), n_examples
        )
    )


def detect_pii(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Add a ``spans`` column with ``kind``, ``start``, ``end`` and ``learned`` (true for CRF spans).

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by
    ``PII_KINDS`` order. Pattern spans are always kept, even when different kinds overlap; a CRF span
    is added only if it overlaps no pattern span.

    Null or empty texts have no spans, and long texts are never truncated. Detection depends only on
    the text, so null ids are allowed and duplicate rows get identical spans. An existing ``spans``
    column is replaced, other columns are unchanged, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def detect_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            _detect_spans_batch(texts, broadcast_model.value),
            pa.list_(_SPAN_ARROW_TYPE),
        )

    spans_col = map_texts(
        documents.sparkSession, text_or_empty(), detect_batch, _SPANS_SCHEMA
    )
    return documents.withColumn("spans", spans_col)


def mask_pii(documents: DataFrame, model: SemiCrf) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[email]``.

    Overlapping spans are merged under the first span's placeholder. Null texts remain null.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def mask_batch(texts: list[str]) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts, _detect_spans_batch(texts, broadcast_model.value)),
            pa.string(),
        )

    masked_text = map_texts(
        documents.sparkSession, text_or_empty(), mask_batch, "string"
    )
    return documents.withColumn("text", when(col("text").isNotNull(), masked_text))


def predict_spans(text: str, model: SemiCrf) -> Iterator[Span]:
    """Yield the spans in the CRF's highest-scoring labelling of ``text``."""
    for passage in extract_passages(text):
        viable_segments = []
        for segments in passage.candidates():
            scores = model.scores(segments.features)
            is_viable = model.can_win(scores).any(axis=1)
            viable_segments.append(
                (
                    segments.starts[is_viable],
                    segments.ends[is_viable],
                    scores[is_viable],
                )
            )
        starts, ends, scores = map(np.concatenate, zip(*viable_segments))
        for index, label_id in model.best_labelling(starts, ends, scores):
            start = passage.starts[starts[index]]
            end = passage.ends[ends[index] - 1]
            yield Span(PII_KINDS[label_id], int(start), int(end))


def _detect_spans_batch(texts: list[str], model: SemiCrf) -> list[list[tuple]]:
    # Every pattern also requires a digit or "@", so texts without an anchor can be skipped.
    anchor_mask = pc.match_substring_regex(
        pa.array(texts, pa.string()), ANCHOR_REGEX
    ).to_pylist()
    return [
        _detect_spans(text, model) if has_anchor else []
        for text, has_anchor in zip(texts, anchor_mask)
    ]


def _detect_spans(text: str, model: SemiCrf) -> list[tuple]:
    pattern_spans = sorted(find_pattern_spans(text), key=lambda span: span.start)
    starts = [span.start for span in pattern_spans]
    running_max_end = [0, *accumulate((span.end for span in pattern_spans), max)]
    spans = [(*span, False) for span in pattern_spans] + [
        (*span, True)
        for span in predict_spans(text, model)
        if running_max_end[bisect_left(starts, span.end)] <= span.start
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in spans:
        if start >= offset:
            parts += [text[offset:start], f"[{kind}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
