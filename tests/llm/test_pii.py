"""Test PII detection and masking. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from riskloom.llm import queries
from riskloom.llm.pii import BASE_KINDS, detect_pii, mask_pii
from tests.llm.support import table

CARD_NUMBER = "4111111111111111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def passes_luhn(match):
    checksum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    return [
        row.spans
        for row in detect_pii(table(spark, enumerate(texts))).select("spans").collect()
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a",
        "x@y.z",
        "@",
        ".",
        "-",
        " ",
        "+",
        "+1",
        "(",
        ")",
        "1.2.3.4",
        "255",
        "256",
        "007",
        "0" * 12,
        CARD_NUMBER,
    ]
    fragments += ["555 0100", "é", "🙂", "\n", "_", "9" * 25]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in BASE_KINDS]
        for spans in collect_pii_spans(spark, texts)
    ]
    assert actual == list(map(base_spans, texts))
    assert {kind for spans in actual for kind, _, _ in spans} == set(BASE_KINDS)


def test_validates_checksums_and_scores_matches_by_context(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [("iban", 0.8)],
        "IBAN DE89370400440532013000": [("iban", 1.0)],
        "IBAN DE89370400440532013001": [],
        "SSN: 219-09-9999": [("ssn", 0.7)],
        "SSN: 666-09-9999": [],
        "see 219-09-9999": [],
        "202-555-0143 (Téléphone)": [("local_phone", 0.6)],
        "order 202-555-0143": [],
        f"Visa {CARD_NUMBER}": [("card", 1.0)],
        "version 1.2.3.4": [("ip", 0.3)],
        "+1 (202) 555-0143": [("phone", 0.6)],
        f"+1 (202) 555-0143 {CARD_NUMBER} 10.0.0.1": [
            ("listed_phone", 0.6),
            ("listed_card", 0.6),
            ("ip", 0.6),
        ],
    }
    assert [
        [(span.kind, span.score) for span in spans]
        for spans in collect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "a" * 500_000 + " @",
        "1 " * 300_000,
        "7" * 500_000,
        "a@b" + ".c" * 200_000,
        "é x@y.zz " * 30_000,
    ]
    actual = collect_pii_spans(spark, texts)
    assert list(map(len, actual)) == [0, 0, 0, 1, 30_000]
    assert actual[4][-1][:3] == ("email", len(texts[4]) - 7, len(texts[4]) - 1)
    assert mask_pii(table(spark, [(1, texts[4])])).first().text == "é [EMAIL] " * 30_000


def test_mask_pii_handles_edge_case_rows(spark):
    cases = [
        (1, None, None),
        (2, "", ""),
        (None, "🙂 a@b.co, 10.0.0.1!", "🙂 [EMAIL], [IP]!"),
        (3, "nothing in 2024", "nothing in 2024"),
        (3, "nothing in 2024", "nothing in 2024"),
        (4, f"{CARD_NUMBER}@10.0.0.1 end", "[EMAIL] end"),
    ]
    docs = table(spark, [case[:2] for case in cases]).withColumn("spans", lit("extra"))
    assert list(map(tuple, mask_pii(docs).collect())) == [
        (doc_id, text, "extra") for doc_id, _, text in cases
    ]
    assert [len(row.spans) for row in detect_pii(docs).collect()] == [0, 0, 2, 0, 0, 3]
    assert mask_pii(table(spark, [])).collect() == []


def test_scans_full_corpus_in_jvm_without_shuffle(spark, small_folder, capsys):
    result = queries.summarise_pii(spark, small_folder)
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc in pq.read_table(f"{small_folder}/documents.parquet").to_pylist():
        spans, row = base_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert set(span_strings) <= set(row.spans.split(","))
