"""Tests for secret detection and redaction. All credentials, hosts and accounts here are fake."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from softbins.llm.credentials import find_secrets, redact_secrets
from softbins.sources.tables import write_table
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.conftest import tight_limits
from tests.llm import brute_force
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    create_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)

ACCESS_KEY_ID = "AKIA" + "MADEUP00" * 2
BARE_KEY = "Made/Up+0" * 4 + "Key1"
HEX_DIGITS = "0123456789abcdef"

LINKED_CREDENTIAL_CASES = {
    "password: hunter2": [],
    "see https://docs.example.com, user: anna, at 10.0.0.7": [],
    BARE_KEY: [],
    "user: anna\npassword: hunter2": [("account", "anna"), ("password", "hunter2")],
    "Server=db.example.com;Pwd=s3cr3t!;": [
        ("host", "db.example.com"),
        ("password", "s3cr3t!"),
    ],
    f"{ACCESS_KEY_ID} 😀 {BARE_KEY}": [
        ("access", ACCESS_KEY_ID),
        ("bare_key", BARE_KEY),
    ],
    "postgres://anna:hunter2@db.example.com:5432/x": [
        ("url_password", "hunter2"),
        ("url", "db.example.com:5432"),
    ],
    f"10.0.0.7:22 takes {HEX_DIGITS}": [
        ("ip_address", "10.0.0.7:22"),
        ("hex", HEX_DIGITS),
    ],
    "user: anna\n\npassword: hunter2": [],
    "[one]\nuser = anna\n[two]\npassword = hunter2": [],
    "user: anna"
    + "password: ".rjust(200)
    + "hunter2": [("account", "anna"), ("password", "hunter2")],
    "user: anna"
    + "password: ".rjust(201)
    + "hunter2": [("account", "anna"), ("password", "hunter2")],
    "user: anna, password: ${PASSWORD}": [],
    f"token={ACCESS_KEY_ID}": [("assign", ACCESS_KEY_ID), ("access", ACCESS_KEY_ID)],
    "login=anna token=madeupmadeup": [("account", "anna"), ("assign", "madeupmadeup")],
}


def scan_texts(spark, texts, **options):
    findings_df = find_secrets(
        create_df(spark, enumerate(texts), "doc_id bigint, text string"), **options
    ).orderBy("doc_id")
    return [row.secrets for row in findings_df.collect()]


def test_strong_findings_match_reference_regexes(spark):
    fragments = "token Secret API_KEY apikey paſſword = : ' \" AKIA ABCDEFG 1234567 abcdef0 xyz/_.- é 😀".split()
    fragments += [" ", "\n"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 90))
        for seed in range(1500)
    ]
    texts += [
        None,
        "token=secret: madeupmadeup",
        f"é😀 token = '{HEX_DIGITS}' {ACCESS_KEY_ID}",
        f"ü{HEX_DIGITS} " * 20_000,
        "f" * 300_000,
    ]
    for text, spans in zip(texts, scan_texts(spark, texts), strict=True):
        strong_spans = [
            (span.kind, span.start, span.end)
            for span in spans
            if span.linked_to is None
        ]
        assert strong_spans == brute_force.find_strong_spans(text)


def test_weak_candidates_require_complementary_part_in_scope(spark):
    for (text, expected), spans in zip(
        LINKED_CREDENTIAL_CASES.items(),
        scan_texts(spark, LINKED_CREDENTIAL_CASES),
        strict=True,
    ):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans
        ] == expected, text
        assert {span.linked_to for span in spans} <= {
            None,
            *(span.start for span in spans),
        }


def test_findings_link_to_nearest_complementary_part_anywhere_in_scope(spark):
    # These accounts and passwords are fake test data.
    filler = "\nretries = 3" * 500 + "\n"
    text = f"[db]\nuser: anna{filler}password: hunter2{filler * 3}pwd: hunter3{filler}login: bert\n[web]\npwd: hunter4"
    links = [
        ("anna", "hunter2"),
        ("hunter2", "anna"),
        ("hunter3", "bert"),
        ("bert", "hunter3"),
    ]
    (spans,) = scan_texts(spark, [text])
    assert [(span.start, span.linked_to) for span in spans] == [
        (text.index(a), text.index(b)) for a, b in links
    ]
    redacted_df = redact_secrets(create_df(spark, [(text,)], "text string"))
    assert collect_sorted_rows(redacted_df) == [
        (re.sub("anna|bert|hunter[23]", "[REDACTED]", text),)
    ]


def test_linked_findings_match_brute_force(spark):
    fragments = [
        ACCESS_KEY_ID,
        BARE_KEY,
        HEX_DIGITS,
        "10.0.0.7",
        "user: ",
        "anna",
        "pwd=",
        "hunter2",
        "token=",
        "host = ",
        "db.example",
    ]
    fragments += [
        "ftp://",
        ":",
        "@",
        '"',
        "'",
        "😀",
        ";",
        "\n",
        "\n[web]",
        " ",
        " ",
        " ",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=seed % 60))
        for seed in range(1500)
    ]
    actual = [
        [(span.kind, span.start, span.end, span.linked_to) for span in spans]
        for spans in scan_texts(spark, texts)
    ]
    assert actual == list(map(brute_force.find_linked_spans, texts))
    assert sum(span[3] is not None for spans in actual for span in spans) > 1000


def test_assigned_secret_is_fully_redacted(spark):
    cases = {
        "password=Abcdefgh1234!Tail99 next": "password=[REDACTED] next",
        'user: anna password: "correct horse battery" next': 'user: [REDACTED] password: "[REDACTED]" next',
        "login=anna pwd='my c\\'at' next": "login=[REDACTED] pwd='[REDACTED]' next",
        'secret="Abcdefgh1234 ü, \\"x", b="c"': 'secret="[REDACTED]", b="c"',
        'secret="Abcdefgh1234#unclosed\nnext"': 'secret="[REDACTED]\nnext"',
        'token=Abcdefgh1234!&secret: "Abcdefgh1234 two"': 'token=[REDACTED]secret: "[REDACTED]"',
        f"pwd=é{HEX_DIGITS}é and pwd=x": "pwd=[REDACTED] and pwd=x",
        "token=Abcdefgh1234" + "!" * 300_000: "token=[REDACTED]",
        "token=Abcdefgh1234!" * 10_000: "token=[REDACTED]" * 10_000,
    }
    redacted_df = redact_secrets(
        create_df(spark, enumerate(cases), "id int, text string")
    )
    assert [text for _, text in collect_sorted_rows(redacted_df)] == list(
        cases.values()
    )


def test_reach_option_limits_link_distance(spark):
    # This account and password are fake test data.
    texts = [
        "user: anna" + "password: ".rjust(distance) + "hunter2"
        for distance in (200, 201)
    ]
    assert [len(spans) for spans in scan_texts(spark, texts, reach=200)] == [2, 0]


def test_detects_single_secret_at_any_offset(spark):
    texts = [f"{'😀' * n}{HEX_DIGITS}" for n in range(41)] + [
        f"{'😀' * n}{BARE_KEY} 10.0.0.7" for n in range(41)
    ]
    assert [
        len(spans) for spans in scan_texts(spark, [*texts, "x " * 500_000 + HEX_DIGITS])
    ] == [1] * 41 + [2] * 41 + [1]


def test_redaction_replaces_only_credential_values(spark, either_plan):
    cases = {
        f'é😀 token = "{HEX_DIGITS}" ü': 'é😀 token = "[REDACTED]" ü',
        f"{HEX_DIGITS} and {ACCESS_KEY_ID}": "[REDACTED] and [REDACTED]",
        "ftp://anna:hunter2@example.com user=anna": "ftp://anna:[REDACTED]@example.com user=[REDACTED]",
        f"ü{HEX_DIGITS} " * 20_000: "ü[REDACTED] " * 20_000,
    }
    clean_texts = ["password: hunter2", prose(1), "", None]
    docs_df = create_df(
        spark,
        [(n, text, -1) for n, text in enumerate([*cases, *clean_texts])],
        "id int, text string, size int",
    )
    redacted_df = redact_secrets(docs_df, length="size")
    expected = [(text, len(text)) for text in cases.values()] + [
        (text, -1) for text in clean_texts
    ]
    assert [row[1:] for row in collect_sorted_rows(redacted_df)] == expected
    assert not any(scan_texts(spark, [text for text, _ in expected]))


def test_preserves_edge_case_rows(spark, either_plan):
    rows = (
        make_edge_case_documents()
        + [(None, HEX_DIGITS, None)] * 100
        + [(6, ACCESS_KEY_ID, "site0")]
    )
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    findings_df = find_secrets(docs_df.withColumn("secrets", lit("old")))
    assert Counter(map(str, findings_df.drop("secrets").collect())) == Counter(
        map(str, docs_df.collect())
    )
    assert Counter(
        collect_sorted_rows(findings_df.filter("size(secrets) != 0"), "doc_id", "text")
    ) == {(None, HEX_DIGITS): 100, (6, ACCESS_KEY_ID): 1}
    redacted_df = redact_secrets(docs_df)
    assert (
        redacted_df.dtypes == docs_df.dtypes
        and redacted_df.filter("text = '[REDACTED]'").count() == 101
    )


def test_clean_texts_are_not_shuffled_when_findings_exceed_broadcast_threshold(
    spark, tmp_path
):
    rows = [(n, prose(n) + f" {HEX_DIGITS}" * (n < 3), None) for n in range(60)]
    docs_df = write_table(
        create_df(spark, rows, DOCUMENTS_SCHEMA), str(tmp_path / "docs")
    )
    with tight_limits(spark):
        redacted_df = redact_secrets(docs_df)
    *_, join_plan, passthrough_plan = get_physical_plan(redacted_df).split("\n   +- ")
    assert (
        "SortMergeJoin" in join_plan
        and "Exchange" not in passthrough_plan
        and "FileScan" in passthrough_plan
    )
    staged_df = spark.read.schema("row struct<doc_id: bigint>").parquet(
        *set(redacted_df.inputFiles()) - set(docs_df.inputFiles())
    )
    assert collect_sorted_rows(staged_df.dropna(), "row.doc_id") == [(0,), (1,), (2,)]


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(create_df(spark, [], DOCUMENTS_SCHEMA)).collect() == []
