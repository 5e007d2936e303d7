"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import random
import re
import string

import pytest

from starmart.llm import secret_scan
from starmart.llm.secret_formats import generate_synthetic_findings
from tests.compare import get_query_plan
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text


def generate_random_string(length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(length).choices(alphabet, k=length))


HEX = generate_random_string(40, "0123456789abcdef")
# Each case is (prefix, candidate, suffix, path, is_secret).
CASES = [
    ('token = "', HEX, '" and more', "notes", True),
    ('\U0001f600 TOKEN = "', HEX.upper(), '"!!', None, True),
    ("pushed with ", f"ghp_{generate_random_string(36)}", " today", "notes", True),
    ("key id ", f"AKIA{generate_random_string(16).upper()}", "", ".env", True),
    ("DB_PASSWORD=", "q7!Zp2#vLm", "\n", ".env", True),
    ("mysql://app:", "r4Xk9wQz1", "@db.invalid", "settings.py", True),
    (
        "",
        f"-----BEGIN PRIVATE KEY-----\n{generate_random_string(200)}\n-----END PRIVATE KEY-----",
        "",
        "a",
        True,
    ),
    (
        f'{generate_text("long", 20_000)} api_key: "',
        generate_random_string(32),
        '"',
        "notes",
        True,
    ),
    ("fixed in commit ", HEX, ".", "notes", False),
    ('token = "', HEX, '"', "tests/test_login.py", False),
    ('api_key = "', "your_api_key_here", '"', ".env", False),
    ("password: ", "********", "", "notes", False),
    ("call ", "getUserAccountSettings", "()", "main.js", False),
    ("paid with ", "4111111111111111", " today", "notes", False),
    ("see ", "123e4567-e89b-42d3-a456-426614174000", "", "notes", False),
]
ROWS = [(n, "".join(case[:3]), case[3]) for n, case in enumerate(CASES)]


@pytest.fixture(scope="module")
def forest(spark):
    return secret_scan.train(generate_synthetic_findings(spark))


def test_scan_locates_and_classifies_candidates(spark, forest):
    multi_candidate_row = (None, f'commit {HEX} token = "{HEX}"', None)
    df = create_documents_df(
        spark,
        [*ROWS, multi_candidate_row, multi_candidate_row, *EDGE_CASE_ROWS],
        "source",
    )
    actual = secret_scan.scan(df, forest, "source").drop("score").collect()

    def make_finding(doc_id, start, value, is_secret):
        return (
            doc_id,
            start,
            len(value),
            hashlib.sha256(value.encode()).hexdigest(),
            is_secret,
        )

    expected = [
        make_finding(n, len(case[0]), case[1], case[4]) for n, case in enumerate(CASES)
    ]
    expected += [
        make_finding(None, 7, HEX, False),
        make_finding(None, 57, HEX, True),
    ] * 2
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_redact_masks_only_secrets(spark, forest):
    df = create_documents_df(spark, [*ROWS, *EDGE_CASE_ROWS], "source")
    redacted_df = secret_scan.redact(df, forest, "source")
    expected = [
        prefix + (secret_scan.MASK if is_secret else value) + suffix
        for prefix, value, suffix, _, is_secret in CASES
    ]
    assert redacted_df.columns == df.columns
    assert [row[:2] for row in redacted_df.collect()] == [
        *enumerate(expected),
        *EDGE_CASE_ROWS,
    ]


def test_redacts_value_when_key_name_is_also_a_candidate(spark, forest):
    templates = [
        'awsSecretAccessKey = "{}"',
        "S3_SECRET_ACCESS_KEY={}",
        'S3_SECRET_ACCESS_KEY="{}"',
    ]
    df = create_documents_df(
        spark,
        [(n, template.format(HEX), "notes") for n, template in enumerate(templates)],
        "at",
    )
    redacted_texts = [
        row.text for row in secret_scan.redact(df, forest, "at").collect()
    ]
    assert redacted_texts == [
        template.format(secret_scan.MASK) for template in templates
    ]


def test_context_window_spans_only_nearby_candidates(spark):
    near_example_model = secret_scan.SecretForest("element_at(x, -1)")
    tokens = " ".join([generate_random_string(16)] * 30)
    df = create_documents_df(spark, [(1, f"\U0001f600 dummy {tokens} dummy")])
    findings = sorted(secret_scan.scan(df, near_example_model).collect())
    assert [row.score for row in findings] == [1] * 3 + [0] * 24 + [1] * 3


def test_accuracy_on_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, per_kind=560).exceptAll(
        generate_synthetic_findings(spark)
    )
    documents_df = held_out_df.selectExpr(
        "is_secret AS doc_id", "before || value || after AS text", "path"
    )
    findings = secret_scan.scan(documents_df, forest, "path").collect()
    assert len(findings) > 400
    assert sum(row.doc_id == row.is_secret for row in findings) > 0.95 * len(findings)


def test_query_plan_uses_only_built_in_functions(spark, small_data, forest):
    documents_df = spark.read.parquet(f"{small_data}/documents.parquet")
    assert not re.search(
        "Python|Arrow|UDF|RDD", get_query_plan(secret_scan.scan(documents_df, forest))
    )
    redaction_plan = get_query_plan(secret_scan.redact(documents_df, forest))
    assert not re.search("Python|Arrow|UDF|RDD|Exchange", redaction_plan)
    assert (
        redaction_plan.count(secret_scan.CANDIDATE_PATTERN) == 2
    ), "one search and one split for each text"


def test_empty_training_set_flags_all_candidates_as_secrets(spark):
    untrained_model = secret_scan.train(generate_synthetic_findings(spark).limit(0))
    assert (
        secret_scan.scan(create_documents_df(spark, [(1, HEX)]), untrained_model)
        .first()
        .is_secret
    )
    assert (
        secret_scan.scan(create_documents_df(spark, []), untrained_model).collect()
        == []
    )
