"""Tests that secret findings match reference regexes and scans are incremental.

All credentials in this file are fake test data.
"""

import hashlib
import random
import re

import pytest

from friperie.llm import secret_ledger
from friperie.llm.frames import sifted
from friperie.llm.queries import secret_findings
from friperie.llm.secret_ledger import (
    BASE_RULES,
    RULES,
    Rule,
    SecretLedger,
    format_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    records,
    with_conflicting_columns,
)
from tests.support import values

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
TEXT_FRAGMENTS = [
    *"token TOKEN toKen Api_Key ſecret passwd = = : ' \" AKIA 👗 é x".split(),
    *(" ", "\n", "abc12", "0123456789ab", "0123456789ab", "ABCDEFGH"),
]
REVISION_SCHEMA = "path string, revision int, text string"


def reference_secret_spans(text: str) -> list[tuple[str, int, int]]:
    matches = [
        *(
            ("assign", m)
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20),
        *(("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24),
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_findings_match_reference_for_edge_case_and_random_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS * 2 + [
        "".join(rng.choices(TEXT_FRAGMENTS, k=80)) for _ in range(800)
    ]
    texts += [EDGE_CASE_TEXTS[-1] + " password: hunter22", "token:token: abcdefgh"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = records(secret_findings(spark, str(tmp_path)))
    for row, text in zip(rows, texts, strict=True):
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in reference_secret_spans(text or "")
        )
        assert row["spans"] == expected_spans
        assert row["base_sha256"] == hashlib.sha256(expected_spans.encode()).hexdigest()
        assert all(
            row[f"n_{rule.kind}"] == expected_spans.count(rule.kind)
            for rule in BASE_RULES
        )
    assert all(sum(row[f"n_{rule.kind}"] for row in rows) > 1 for rule in BASE_RULES)


@pytest.mark.parametrize(
    "kind, text",
    [
        ("private_key", "-----BEGIN MADE UP PRIVATE KEY-----"),
        ("github", "ghp_" + "x" * 36),
        ("slack", "xoxb-" + "x" * 12),
        ("stripe", "sk_live_" + "x" * 16),
        ("google", "AIza" + "x" * 35),
        ("jwt", "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx"),
        ("bearer", "Bearer " + "x" * 20),
        ("url_password", "://nobody:made-up@"),
        pytest.param("jwt", f"eyJ{'x' * 5_000}.eyJxxxxxxxx.xxxxxxxx", id="long header"),
        pytest.param("url_password", f"://nobody:{'x' * 5_000}@", id="long password"),
        pytest.param("url_password", f"://{'x' * 5_000}:made-up@", id="long user"),
    ],
)
def test_extended_rules_detect_secrets(kind, text):
    findings = [
        (rule.kind, span) for rule in RULES for span in rule.spans(f"é {text} ")
    ]
    assert findings == [(kind, (2, 2 + len(text)))]


def test_jwt_rule_ignores_repeated_header_prefixes_and_finds_following_token():
    rule = next(rule for rule in RULES if rule.kind == "jwt")
    prefix = "eyJ-" * 250_000 + " "
    token = "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx"
    assert rule.spans(prefix + token) == [(len(prefix), len(prefix + token))]


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_scans_only_new_blob_rule_pairs(spark, output, monkeypatch, broadcast_limit):
    monkeypatch.setattr(secret_ledger, "MAX_BROADCAST_BLOBS", broadcast_limit)
    history = [
        ("a", 1, "token=abcdef PIN 1234"),
        ("b", 1, "token=abcdef PIN 1234"),
        ("a", 2, ""),
    ]
    assign_rule = BASE_RULES[0]
    pin_rule = Rule("pin", r"\d{4}")
    updated_pin_rule = Rule("pin", r"PIN \d{4}")

    def scan(rows: list[tuple], *rules: Rule) -> tuple[list[str], int]:
        ledger = SecretLedger(spark, output, rules)
        findings_df = ledger.scan(spark.createDataFrame(rows, REVISION_SCHEMA))
        spans = values(findings_df.select("revision", "path", format_spans("findings")))
        return [row[2] for row in spans], sum(
            map(len, values(ledger.entries.read(), "scanned"))
        )

    assert scan(history, assign_rule, pin_rule) == (
        ["assign:0:12,pin:17:21"] * 2 + [""],
        4,
    )
    history += [("c", 3, history[0][2]), ("d", 3, "9876")]
    assert scan(history[2:], assign_rule, pin_rule) == (
        ["", "assign:0:12,pin:17:21", "pin:0:4"],
        6,
    )
    assert scan(history[3:], assign_rule, updated_pin_rule) == (
        ["assign:0:12,pin:13:21", ""],
        8,
    )
    assert scan(history[3:], assign_rule) == (["assign:0:12", ""], 8)


def test_scanned_texts_are_filtered_before_shuffle_above_broadcast_limit(
    spark, output, monkeypatch
):
    filtered_dfs = []

    def spy_on_filter(*args):
        filtered_dfs.append(sifted(*args))
        return filtered_dfs[-1]

    monkeypatch.setattr(secret_ledger, "MAX_BROADCAST_BLOBS", 10)
    monkeypatch.setattr(secret_ledger, "sifted", spy_on_filter)
    texts = [f"token=made-up-{i:03}" for i in range(300)]
    ledger = SecretLedger(spark, output)
    ledger.scan(documents(spark, texts[:250]))
    findings_df = ledger.scan(documents(spark, texts))
    assert [values(df, "text") for df in filtered_dfs] == [texts[250:]]
    assert [len(row["findings"]) for row in records(findings_df)] == [1] * 300


def test_handles_conflicting_columns_duplicate_rows_and_empty_input(spark, output):
    docs = documents(spark, ["secret: abcdef"] * 2 + [None], [1, 1, None])
    docs = with_conflicting_columns(docs, "blob", "findings", "due")
    ledger = SecretLedger(spark, output)
    assert ledger.scan(docs.limit(0)).collect() == []
    rows = records(ledger.scan(docs))
    assert [len(row["findings"]) for row in rows] == [0, 1, 1] and rows[0][
        "due"
    ] == "mine"
    assert rows[0]["blob"] == hashlib.sha256(b"").hexdigest()
