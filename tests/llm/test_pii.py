"""Patterns, the tagger and masking. Every address and number here is made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_words,
    read_sample_rows,
    create_text_df,
)
from tests.support import assert_rows_equal, create_df
from tillworks.llm import queries
from tillworks.llm.pii import (
    PII_TYPES,
    detect_pii,
    train_pii_tagger,
    pattern_spans,
    redact,
    generate_weak_labels,
)
from tillworks.llm.tagger import (
    Span,
    Tagger,
    viterbi_decode,
    init_weights,
    compute_loss_and_gradients,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[Span]:
    spans = []
    for pii_type, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_sum = sum(
                map(
                    int,
                    "".join(
                        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(digits)
                    ),
                )
            )
            if (
                pii_type == "email"
                or (pii_type == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    pii_type == "card"
                    and 16 <= len(digits) <= 19
                    and luhn_sum % 10 == 0
                )
                or (pii_type == "phone" and 8 <= len(digits) <= 15)
            ):
                spans.append(Span(pii_type, *match.span()))
    return spans


def fill_template(rng: random.Random, template: str) -> str:
    return re.sub(
        "[#~]",
        lambda match: (
            str(rng.randrange(10)) if match[0] == "#" else generate_words(rng, 1)[0]
        ),
        template,
    )


def embed_in_random_text(rng: random.Random, value: str) -> str:
    return " ".join(
        [
            *generate_words(rng, rng.randint(0, 150)),
            value,
            *generate_words(rng, rng.randint(0, 30)),
        ]
    )


@pytest.fixture(scope="module")
def tagger(spark) -> Tagger:
    rng = random.Random(1)
    templates = [
        "~.##@~.example.org",
        "1##.##.#.1##",
        "#" * 16,
        "+1 (###) 555-####",
        "version #.#",
        "in 19##",
    ]
    texts = [
        embed_in_random_text(rng, fill_template(rng, template))
        for template in templates * 150
    ]
    return train_pii_tagger(
        generate_weak_labels(create_text_df(spark, [*texts, None, ""]))
    )


def test_linear_time_patterns_match_reference_patterns():
    rng = random.Random(2)
    fragments = [
        *"@.+- (a1é",
        "25",
        "256",
        "007.",
        ".0",
        "x.y",
        "4111 1111-",
        "4111111111111111",
        "+49",
        "1.2.3",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(30_000)
    ]

    assert [*map(pattern_spans, texts)] == [*map(plain_spans, texts)]
    assert {span.kind for text in texts for span in pattern_spans(text)} == set(
        PII_TYPES
    )
    assert pattern_spans(f"@ {'a' * 10**6} {'1' * 10**6} 1.2.3.{'9' * 10**4}") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    weights = {
        name: rng.normal(values, 0.2)
        for name, values in init_weights(2, 3, rng).items()
    }
    symbols = rng.integers(60, 70, (6, 2))
    tags = np.array([[0, 1, 2, 2, 0, 3], [4, 0, 0, 3, 4, 1]]).T

    loss, gradients = compute_loss_and_gradients(weights, symbols, tags)

    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _ = compute_loss_and_gradients(
            weights | {name: values + delta}, symbols, tags
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(4)
    emissions = rng.normal([[1.5], [0], [0]], 1, (5, 3, 40))
    transitions = rng.normal(0, 0.5, (3, 3))

    def score_path(window: int, path: tuple) -> float:
        return emissions[range(5), path, window].sum() + sum(
            transitions[tag_pair] for tag_pair in pairwise(path)
        )

    tagged_windows, paths = viterbi_decode(emissions.copy(), transitions)

    best_paths = {
        window: max(
            product(range(3), repeat=5), key=lambda path: score_path(window, path)
        )
        for window in range(40)
    }
    assert dict(zip(tagged_windows, map(tuple, paths.T))) == {
        window: path for window, path in best_paths.items() if any(path)
    }
    assert 0 < len(tagged_windows) < 40


def test_tagger_detects_held_out_formats_missed_by_patterns(spark, tagger):
    rng = random.Random(5)
    templates = {
        "email": "~.##[at]~.example.org",
        "phone": "(###) 555-####",
        "card": "#### #### #### ####",
    }
    values = [
        (pii_type, fill_template(rng, template))
        for pii_type, template in [*templates.items()] * 60
    ]
    texts = [embed_in_random_text(rng, value) for _, value in values]
    clean_texts = [
        embed_in_random_text(rng, fill_template(rng, "version #.# in 19##"))
        for _ in range(200)
    ]

    actual = collect_by_doc_id(
        detect_pii(create_text_df(spark, texts + clean_texts), tagger)
    )

    expected = [
        text.replace(value, f"[{pii_type.upper()}]")
        for text, (pii_type, value) in zip(texts, values)
    ]
    assert sum(
        actual[doc_id]["redacted"] == text for doc_id, text in enumerate(expected)
    ) >= 0.95 * len(texts)
    assert [
        actual[doc_id]["redacted"] for doc_id in range(len(texts), len(actual))
    ] == clean_texts


def test_adjacent_values_are_both_redacted(spark, tagger):
    rng = random.Random(9)
    templates = ["~.##@~.example.org", "1##.##.#.1##", "#" * 16, "+1 (###) 555-####"]
    texts = [
        embed_in_random_text(rng, fill_template(rng, " ".join(pair)))
        for pair in [*product(templates, repeat=2)] * 10
    ]

    redacted = [
        row.text for row in redact(create_text_df(spark, texts), tagger).collect()
    ]

    assert [
        match[0]
        for text in redacted
        for match in re.finditer(".{0,20}[0-9@].{0,20}", text)
    ] == []


def test_adjacent_values_are_both_labelled(spark):
    phone = "+1 (123) 555-0199"
    ip = "192.0.2.144"
    card = "4111111111111111"
    pairs = [(phone, ip), (phone, card), (card, card)]

    labelled_rows = generate_weak_labels(
        create_text_df(spark, [f"kalo {left} {right} mira" for left, right in pairs])
    ).collect()

    values_by_text = {
        row.text: sorted(row.text[span.start : span.end] for span in row.spans)
        for row in labelled_rows
    }
    assert [values_by_text[f"kalo {left} {right} mira"] for left, right in pairs] == [
        *map(sorted, pairs)
    ]


def test_spans_are_not_split_at_window_boundaries(tagger):
    prefix = " ".join(generate_words(random.Random(6), 200))
    value = "(123) 555-0199"
    starts = range(230, 640)

    actual = tagger.find([f"{prefix[: start - 1]} {value} kalo" for start in starts])

    assert actual == [[Span("phone", start, start + len(value))] for start in starts]


def test_handles_edge_case_rows(spark, tagger):
    long_text = " ".join(generate_words(random.Random(7), 200_000))
    cases = [
        *[(text, text) for text in EDGE_CASE_TEXTS[:5]],
        *[("😀 ann@example.org", "😀 [EMAIL]")] * 2,
        ("kalo 10.0.0.1@example.org", "kalo [EMAIL]"),
        (f"{long_text} (123) 555-0199", f"{long_text} [PHONE]"),
    ]
    documents_df = create_df(
        spark,
        "doc_id long, text string, spans int",
        [(None, text, 7) for text, _ in cases],
    )

    result_df = detect_pii(documents_df, tagger)

    assert_rows_equal(result_df.select("text", "redacted"), cases)
    assert_rows_equal(
        redact(documents_df, tagger), [(None, 7, redacted) for _, redacted in cases]
    )
    spans = {row.text: [*map(tuple, row.spans)] for row in result_df.collect()}
    assert spans[None] == [] and spans["😀 ann@example.org"] == [("email", 2, 17, True)]
    assert spans["kalo 10.0.0.1@example.org"] == [
        ("email", 5, 25, True),
        ("ip", 5, 13, True),
    ]


def test_tagger_learns_custom_pii_type_from_labelled_spans(spark):
    rng = random.Random(8)
    values = [fill_template(rng, "Mx Q~") for _ in range(300)]
    texts = [embed_in_random_text(rng, value) for value in values]
    spans = [
        [Span("name", text.index(value), text.index(value) + len(value))]
        for text, value in zip(texts, values)
    ]
    rows = [
        *zip(texts[:250], spans),
        (None, None),
        ("x", [None, ("name", None, 1), ("name", 0, 9)]),
    ]
    labelled_df = create_df(
        spark,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
        rows,
    )

    custom_tagger = train_pii_tagger(labelled_df, steps=150)

    assert custom_tagger.find(texts[250:]) == spans[250:]


def test_falls_back_to_patterns_without_training_data(spark):
    untrained_tagger = train_pii_tagger(generate_weak_labels(create_text_df(spark, [])))

    assert_rows_equal(
        redact(create_text_df(spark, ["10.0.0.1 (123) 555-0199"]), untrained_tagger),
        [(0, "[IP] (123) 555-0199")],
    )
    assert detect_pii(create_text_df(spark, []), untrained_tagger).count() == 0


def test_redacts_all_phone_numbers_in_large_sample(spark, large_shop):
    documents_df = queries.read_table(spark, large_shop, "documents")
    with_phones_df = documents_df.filter("text LIKE '%) 555-%'")

    redacted = [
        row.text
        for row in redact(
            with_phones_df, train_pii_tagger(generate_weak_labels(documents_df))
        ).collect()
    ]

    assert redacted and not any("555-" in text for text in redacted)


def test_detects_pii_spans_in_sample_data(spark, sample_shop):
    actual = collect_by_doc_id(queries.personal_data_spans(spark, sample_shop))

    extra_values = []
    for document in read_sample_rows(sample_shop, "documents"):
        row, spans = actual[document["doc_id"]], plain_spans(document["text"])
        base_spans = [":".join(map(str, span)) for span in spans]
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            sum(span.kind == pii_type for span in spans) for pii_type in PII_TYPES
        ]
        assert row["base_sha256"] == sha256(",".join(base_spans).encode()).hexdigest()
        assert [
            span for span in row["spans"].split(",") if span in base_spans
        ] == base_spans
        extra_spans = [
            span.split(":")
            for span in row["spans"].split(",")
            if span and span not in base_spans
        ]
        extra_values += [
            document["text"][int(start) : int(end)] for _, start, end in extra_spans
        ]
    assert extra_values and all(
        len(re.findall("[0-9]", value)) >= 4 for value in extra_values
    ), extra_values
