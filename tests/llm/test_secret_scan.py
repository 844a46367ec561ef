"""Tests for secret detection rules against Python regexes, and Markov models on unseen tokens.

All credentials in this module are fake test data.
"""

import random
import re
from hashlib import sha256
from string import ascii_letters, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from gripelens.llm import queries
from gripelens.llm.documents import read_table
from gripelens.llm.randomness import labelled_samples, train_randomness_model
from gripelens.llm.secret_scan import RULE_KINDS, find_secrets, redact
from tests.llm import corpus

HEX_SECRET = "0123456789abcdef" * 2
AWS_ACCESS_KEY = "AKIA" + "MADEUP000000"
ASSIGNMENT_PATTERN = r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [(ASSIGNMENT_PATTERN, 8), ("(AKIA[A-Z0-9]+)", 16), ("([0-9a-f]+)", 32)]


def brute_force_scan(text: str | None) -> list[tuple]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [
        (RULE_KINDS[rule_index], start, end)
        for start, rule_index, end in sorted(matches)
    ]


@pytest.fixture(scope="module")
def model(spark, tiny_dir):
    return train_randomness_model(
        labelled_samples(read_table(spark, tiny_dir, "documents"))
    )


def test_rules_match_python_regexes_on_edge_case_rows(spark, model):
    rng = random.Random(4)
    parts = [*"::== \"'\n👩é", "token", "API_KEY", "Secret", "ſecret", "abcdefg"]
    parts += [HEX_SECRET, HEX_SECRET[1:], AWS_ACCESS_KEY]
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(300)]
    texts += [
        "token: secret : abcdefghij",
        AWS_ACCESS_KEY[:-1],
        f"👩 {HEX_SECRET} " * 20_000,
        "f" * 300_000,
    ]
    rows = corpus.with_edge_case_rows(list(enumerate(texts)))
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    actual = docs_df.select("text", find_secrets("text", model)).collect()
    assert len(actual) == len(rows)
    for text, secrets in actual:
        assert [
            secret[:3] for secret in secrets if secret.kind != "random"
        ] == brute_force_scan(text)


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(5)
    alphabets = [ascii_letters + digits + "+/", ascii_uppercase + digits]
    keys = ["".join(rng.choices(alphabet, k=32)) for alphabet in alphabets * 100]
    non_secrets = [
        "getUserAccountSettings",
        "DEFAULT_CONNECTION_TIMEOUT",
        "internationalization",
        "/usr/share/documents/readme",
        "Donaudampfschifffahrtsgesellschaft",
        "release-notes-2024-01-06",
        "1234567812345678",
    ]
    docs_df = corpus.create_documents_df(spark, enumerate(keys + non_secrets))
    flagged = {
        row.text
        for row in docs_df.where(F.size(find_secrets("text", model)) > 0).collect()
    }
    assert len(flagged & set(keys)) >= 0.97 * len(keys)
    assert not flagged & set(non_secrets)


def test_redaction_masks_each_span_once_and_preserves_key_names(spark, model):
    expected = {
        f'👩 token = "{HEX_SECRET}"﻿ é': '👩 token = "[SECRET]"﻿ é',
        f"{HEX_SECRET}﻿{AWS_ACCESS_KEY}": "[SECRET]﻿[SECRET]",
        f"﻿passwd:x.{HEX_SECRET}.y, {HEX_SECRET}!": "﻿passwd:[SECRET], [SECRET]!",
        f"é {HEX_SECRET} " * 20_000: "é [SECRET] " * 20_000,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs_df = corpus.create_documents_df(spark, enumerate(expected))
    redacted_df = docs_df.select("text", redact("text", find_secrets("text", model)))
    assert dict(redacted_df.collect()) == expected


def test_empty_input_yields_zero_log_ratios_and_no_findings(spark):
    empty_df = corpus.create_documents_df(spark, [])
    model = train_randomness_model(labelled_samples(empty_df))
    assert not any(model.log_ratios)
    assert empty_df.select(find_secrets("text", model)).collect() == []


def test_query_matches_reference_on_sample_data_without_python_udfs(
    spark, sample_dir, capsys
):
    result_df = queries.secret_findings(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    texts = dict(corpus.read_sample_rows(sample_dir))
    actual = result_df.collect()
    assert len(actual) == len(texts)
    for row in actual:
        rule_spans = brute_force_scan(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in rule_spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in rule_spans) for kind in RULE_KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(rule_spans)
