"""PII detection and redaction using regex patterns, plus a trained tagger for values the patterns miss.

The tagger (see `tagger.py`) is trained on a bounded sample of snippets around labelled spans, then runs
over the full text of every document inside Spark tasks. If no labelled data is available, `generate_weak_labels`
derives labels from the patterns and augments them so that the tagger also learns non-standard formats.
"""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, min_by, pmod, xxhash64

from tillworks.llm.tagger import Span, Tagger, fit
from tillworks.llm.tasks import Columns, add_columns, map_slices, materialize

PII_TYPES = ("email", "ip", "card", "phone")
SNIPPET_LENGTH = 72
MAX_PII_TYPES = 32

# Group 1 captures the value. If it fails, the second alternative consumes the run of characters in which
# every later start position would also fail, which keeps the search linear.
_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}
_PREFILTER_CHARS = {
    "email": "@",
    "ip": string.digits,
    "card": string.digits,
    "phone": "+",
}
_LOOSE_PATTERNS = {"email": r"\w\.\w"} | dict.fromkeys(
    ("ip", "card", "phone"), r"(\d\D*){4}"
)
_HARD_NEGATIVE_PATTERN = re.compile(r"[0-9@+][^\s]*")
_ADJACENT_NUMBERS_PATTERN = re.compile(r"[0-9] [0-9]")
_WHOLE_TEXT_PATTERN = re.compile(r".+", re.DOTALL)
_TRIMMED_VALUE_PATTERN = re.compile(r"[+(]?\w(?:.*\w)?", re.DOTALL)
_SPAN_FIELDS = "kind: string, start: long, end: long"


def pattern_spans(text: str, need_luhn: bool = True) -> list[Span]:
    """Return each pattern's leftmost matches that pass validation, ordered by kind and start. Kinds may overlap."""
    return [
        Span(kind, *match.span())
        for kind in PII_TYPES
        if any(char in text for char in _PREFILTER_CHARS[kind])
        for match in _PATTERNS[kind].finditer(text)
        if match[1] and _is_valid_match(kind, match[1], need_luhn)
    ]


def generate_weak_labels(documents: DataFrame, sample_size: int = 20_000) -> DataFrame:
    """Generate training rows of `text` and `spans` from about `sample_size` documents, sampled by `doc_id` hash.

    Card numbers are labelled even if they fail the Luhn check, since a mistyped number is still PII. Each text
    with spans also gets an augmented copy with its values reformatted, e.g. a phone number without its country code.
    """

    def label_batch(batch: pa.RecordBatch) -> Columns:
        examples = [
            (text, _find_candidate_spans(text)) for text in batch["text"].to_pylist()
        ]
        return list(
            zip(
                *examples,
                *[_augment_text(text, spans) for text, spans in examples if spans],
            )
        )

    sampled_df = documents.filter(
        pmod(xxhash64("doc_id"), max(documents.count(), 1)) < sample_size
    )
    # Materialize, since two Python steps in one task would leave each executor with twice as many Python workers.
    return materialize(
        map_slices(
            sampled_df.select("text").dropna(),
            label_batch,
            f"text string, spans array<struct<{_SPAN_FIELDS}>>",
        )
    )


def train_pii_tagger(
    labelled_df: DataFrame, snippets_per_kind: int = 600, steps: int = 400
) -> Tagger:
    """Train a tagger on rows of `text` and `spans` (`kind`, `start`, `end` in code points).

    Uses at most `snippets_per_kind` snippets of `SNIPPET_LENGTH` characters for each kind, for plain text and
    for unlabelled numbers. Sampling is hash-based, so it is deterministic and deduplicates snippets.
    Null texts and incomplete spans are ignored. A tagger trained without any spans detects nothing.
    """

    def extract_batch_snippets(batch: pa.RecordBatch) -> Columns:
        return list(
            zip(
                *[
                    snippet
                    for row in batch.to_pylist()
                    for snippet in _extract_snippets(row["text"], row["spans"] or [])
                ]
            )
        )

    schema = f"topic string, text string, spans array<struct<{_SPAN_FIELDS}>>"
    snippets_df = map_slices(
        labelled_df.select("text", "spans").filter(length("text") > 0),
        extract_batch_snippets,
        schema,
    )
    snippet_hash = xxhash64("text", "spans")
    buckets = snippets_df.groupBy(
        "topic", pmod(snippet_hash, snippets_per_kind).alias("slot")
    )
    sampled_df = buckets.agg(
        min_by("text", snippet_hash).alias("text"),
        min_by("spans", snippet_hash).alias("spans"),
    )
    rows = (
        sampled_df.orderBy("topic", "slot")
        .limit((MAX_PII_TYPES + 3) * snippets_per_kind)
        .collect()
    )
    if len({row.topic for row in rows}) > MAX_PII_TYPES + 2:
        raise ValueError(f"a tagger tells at most {MAX_PII_TYPES} kinds apart")
    return fit(
        [row.text for row in rows],
        [[Span(*span) for span in row.spans] for row in rows],
        steps,
    )


def detect_pii(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan each `text` in full, adding the detected PII as `spans` and the masked text as `redacted`.

    A span has `kind`, `start` and `end` in code points, and `by_pattern`. All pattern matches are kept.
    Tagger predictions outside them are added, except emails without a dot and numbers with fewer than four
    digits. Spans are ordered by kind and start. Overlapping spans are masked with one placeholder, using the
    kind of the span that starts first, with ties going to the longest.

    Null and empty texts have no spans and are unchanged. Duplicate rows are preserved, and empty input gives
    empty output. Existing `spans` and `redacted` columns are replaced, and all others are kept.
    """

    def detect_batch(column: pa.Array) -> Columns:
        texts = column.to_pylist()
        spans_per_text = _detect_spans(texts, tagger)
        return [spans_per_text, [*map(_mask_spans, texts, spans_per_text)]]

    return add_columns(
        documents,
        ["text"],
        detect_batch,
        f"spans array<struct<{_SPAN_FIELDS}, by_pattern: boolean>>, redacted string",
    )


def redact(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Mask `text` in every row as `detect_pii` does and make it the last column. Other columns are unchanged."""

    def redact_batch(column: pa.Array) -> Columns:
        texts = column.to_pylist()
        return [[*map(_mask_spans, texts, _detect_spans(texts, tagger))]]

    return add_columns(documents, ["text"], redact_batch, "text string")


def _is_valid_match(kind: str, match: str, need_luhn: bool) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))
    digits = [int(char) for char in match if char.isdigit()]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and (luhn_sum % 10 == 0 or not need_luhn)
    return kind == "email" or 8 <= len(digits) <= 15


def _detect_spans(
    texts: Sequence[str | None], tagger: Tagger
) -> list[list[tuple[str, int, int, bool]]]:
    texts = [text or "" for text in texts]
    kind_order = (*PII_TYPES, *tagger.kinds)
    spans_per_text = []
    for text, predicted_spans in zip(texts, tagger.find(texts)):
        spans = [(*span, True) for span in pattern_spans(text)]
        if predicted_spans:
            covered = bytearray(len(text))
            for _, start, end, _ in spans:
                covered[start:end] = b"\1" * (end - start)
            spans += [
                (kind, start, end, False)
                for span in predicted_spans
                for kind, start, end in _subtract_spans(covered, span, text)
                if re.search(_LOOSE_PATTERNS.get(kind, ""), text[start:end])
            ]
        spans_per_text.append(
            sorted(spans, key=lambda span: (kind_order.index(span[0]), span[1]))
        )
    return spans_per_text


def _subtract_spans(covered: bytearray, span: Span, text: str) -> list[Span]:
    """Return the uncovered parts of a span. Patterns often miss one of two adjacent values that are tagged as one span."""
    if not any(covered[span.start : span.end]):
        return [span]
    gaps = re.compile(b"\0+").finditer(covered, span.start, span.end)
    return [
        Span(span.kind, *trimmed.span())
        for gap in gaps
        if (trimmed := _TRIMMED_VALUE_PATTERN.search(text, *gap.span()))
    ]


def _mask_spans(
    text: str | None, spans: Sequence[tuple[str, int, int, bool]]
) -> str | None:
    if not spans:
        return text
    segments, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]


def _find_candidate_spans(text: str) -> list[Span]:
    """Find pattern matches, including values hidden by an adjacent number, which must not be labelled as negatives.

    Matches are blanked out between passes. The remaining text is searched word by word, then again as a whole.
    """
    spans = pattern_spans(text, need_luhn=False)
    for segment_pattern in (
        (_HARD_NEGATIVE_PATTERN, _WHOLE_TEXT_PATTERN)
        if _ADJACENT_NUMBERS_PATTERN.search(text)
        else ()
    ):
        remaining_chars = list(text)
        for _, start, end in spans:
            remaining_chars[start:end] = "\n" * (end - start)
        spans += [
            Span(kind, segment.start() + start, segment.start() + end)
            for segment in segment_pattern.finditer("".join(remaining_chars))
            for kind, start, end in pattern_spans(segment[0], need_luhn=False)
        ]
    return spans


def _augment_text(text: str, spans: Sequence[Span]) -> tuple[str, list[Span]]:
    """Reformat PII values and randomly substitute letters, so the tagger learns formats rather than the sample's vocabulary."""
    rng = random.Random(zlib.crc32(text.encode()))
    letters = rng.choice(
        [string.ascii_lowercase, string.ascii_lowercase, string.ascii_uppercase]
    )
    text = text.translate(
        str.maketrans(
            string.ascii_lowercase, "".join(rng.sample(letters, len(letters)))
        )
    )
    augmented_text = ""
    augmented_spans = []
    cursor = 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            variant = rng.choice(_generate_format_variants(kind, text[start:end]))
            augmented_text += text[cursor:start] + variant
            augmented_spans.append(
                Span(kind, len(augmented_text) - len(variant), len(augmented_text))
            )
            cursor = end
    return augmented_text + text[cursor:], augmented_spans


def _generate_format_variants(kind: str, value: str) -> list[str]:
    """Return common alternative formats of a value, most of which its pattern does not match."""
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "email":
        return [
            value.replace("@", "[at]"),
            value.replace("@", "(at)"),
            value.replace("@", " @ "),
        ]
    if kind == "ip":
        return [value.replace(".", "[.]"), value]
    if kind == "card":
        return [separator.join(re.findall(".{1,4}", digits)) for separator in " -"]
    area = digits[-10:-7]
    exchange = digits[-7:-4]
    line = digits[-4:]
    return [f"({area}) {exchange}-{line}", f"{area}-{exchange}-{line}"]


def _extract_snippets(
    text: str, labels: Sequence[dict | None]
) -> Iterator[tuple[str, str, list[Span]]]:
    """Yield a snippet around each span and each unlabelled number (hard negative), plus one at a random position."""
    spans = [
        Span(label["kind"], label["start"], label["end"]) for label in labels if label
    ]
    spans = [
        span
        for span in spans
        if None not in span and 0 <= span.start < span.end <= len(text)
    ]
    span_by_pos = {pos: span for span in spans for pos in range(span.start, span.end)}
    rng = random.Random(zlib.crc32(text.encode()))
    random_pos = rng.randrange(len(text))
    hard_negatives = [
        Span(" number", *match.span())
        for match in _HARD_NEGATIVE_PATTERN.finditer(text)
        if match.start() not in span_by_pos
    ]
    for category, start, end in [
        *spans,
        *hard_negatives,
        Span(" plain", random_pos, random_pos),
    ]:
        offset = max(rng.randint(*sorted((start, end - SNIPPET_LENGTH))), 0)
        snippet_spans = sorted(
            {
                span_by_pos[pos]
                for pos in range(offset, offset + SNIPPET_LENGTH)
                if pos in span_by_pos
            }
        )
        yield category, text[offset : offset + SNIPPET_LENGTH], [
            Span(kind, a - offset, b - offset) for kind, a, b in snippet_spans
        ]
