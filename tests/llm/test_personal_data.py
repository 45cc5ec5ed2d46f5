"""Test PII detection against reference rules, and pattern bootstrapping. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from tallyhouse.llm import jobs
from tallyhouse.llm.personal_data import DISCOVERED_KIND, find_personal_data, redact
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    read_rows,
    create_documents_df,
)


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 14 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_rules(spark):
    rng = random.Random(0)
    fragments = [
        "a@b.c",
        "_x",
        "@",
        ".",
        "1",
        "25",
        "256",
        "0000000000000000000007",
        "1.2.3",
        " ",
        "-",
    ]
    fragments += [
        "+1 (555) 010-9999",
        "4111 1111 1111 1111",
        "😀",
        "é",
        "\n",
        "+",
        "example.org",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(1500)
    ] + ["a@b.c_d@e.f", *EDGE_CASE_TEXTS]
    spans_df = find_personal_data(
        create_documents_df(spark, texts), iterations=0
    ).select("doc_id", "kind", "start", "end")
    assert sorted(spans_df.collect()) == sorted(
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    )


def test_long_inputs_avoid_quadratic_time_and_stack_overflow(spark):
    texts = [
        "1 " * 200_000 + "x 1.2.3.4",
        "a" * 400_000 + " @ b@c.d",
        "a@b" + ".c" * 100_000,
        "7" * 400_000,
    ]
    spans_df = find_personal_data(
        create_documents_df(spark, texts), iterations=1
    ).select("doc_id", "kind", "start", "end")
    expected = [
        (0, "ip", 400_002, 400_009),
        (1, "email", 400_003, 400_008),
        (2, "email", 0, 200_003),
    ]
    assert sorted(spans_df.collect()) == expected


def test_bootstrapping_iteratively_discovers_new_identifiers(spark):
    local_numbers = [f"0{i}1 555 0100" for i in range(4)]
    texts = [
        *(f"Please ring +1 202 555 01{i:02} today" for i in range(30)),
        *(f"Please ring {number} today" for number in local_numbers),
        *(f"Fax {number}" for number in local_numbers),
        "Fax AB-7654321",
        *(f"Invoice {1_000_000 + i} is due" for i in range(20)),
        *(f"Invoice 10.0.0.{100 + i} is due" for i in range(4)),
        *["Model 192.168.100.200"] * 40,
        "Model 99887766, or please ring 12 today",
    ]

    def discover_identifiers(iterations):
        spans = (
            find_personal_data(create_documents_df(spark, texts), iterations)
            .where(f"kind = '{DISCOVERED_KIND}'")
            .collect()
        )
        assert all(0.5 < span.confidence < 1 for span in spans)
        return sorted(texts[span.doc_id][span.start : span.end] for span in spans)

    assert discover_identifiers(iterations=1) == sorted(2 * local_numbers)
    assert discover_identifiers(iterations=3) == sorted(
        [*2 * local_numbers, "AB-7654321"]
    )


def test_redaction_merges_overlapping_spans(spark):
    documents = create_documents_df(
        spark, ["😀 to a@b.org or 10.0.0.1.", "me@10.1.2.3x!", "nothing", None]
    )
    redacted_df = redact(
        documents, find_personal_data(documents, iterations=0)
    ).orderBy("doc_id")
    assert [row.text for row in redacted_df.collect()] == [
        "😀 to [email] or [ip].",
        "[email]!",
        "nothing",
        None,
    ]


def test_job_matches_reference_spans_for_every_document(spark, small_dir):
    result = index_by_doc_id(jobs.personal_data_spans(spark, small_dir))
    for document in read_rows(small_dir):
        row, spans = result.pop(document["doc_id"]), reference_spans(document["text"])
        labels = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        )
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert [
            label
            for label in row.spans.split(",")
            if label and not label.startswith(DISCOVERED_KIND)
        ] == labels
    assert not result
