"""Test secret detection against a Python regex reference. All keys are synthetic test data."""

import hashlib
import random
import re
import string
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from reeltally.llm.credentials import find_secrets
from reeltally.llm.markov import (
    RandomnessModel,
    samples_from_corpus,
    train_randomness_model,
)
from reeltally.llm.queries import secret_spans
from tests.compare import explain_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_dataframe,
    generate_text,
    query_sample,
    with_conflicting_columns,
)

SAMPLES_SCHEMA = "token string, is_random boolean"
CREDENTIAL_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def known_spans(text, whole_match=False):
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, regex, group, min_length in CREDENTIAL_PATTERNS
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def random_keys(min_length, max_length):
    """Generate synthetic alphanumeric keys with a fixed seed."""
    rng = random.Random(3)
    alphabet = string.ascii_letters + string.digits
    return [
        "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))
        for _ in range(300)
    ]


def scan_credentials(spark, texts, model=RandomnessModel({})):
    spans_df = find_secrets(create_dataframe(spark, enumerate(texts)), model).select(
        "doc_id", "spans"
    )
    return [list(map(tuple, spans)) for _, spans in collect_sorted_rows(spans_df)]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    docs = create_dataframe(
        spark,
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(rng, 5) for _ in range(8000))]),
    )
    return train_randomness_model(samples_from_corpus(docs))


def test_enforces_min_lengths_and_reports_code_point_offsets(spark):
    texts = [
        f"😀 Token = '{'a' * 16}'",
        f"é apikey:{'x' * 11} {'0' * 15} AKIA{'X' * 13}",
        f"AKIA{'X' * 14}",
    ]
    assert scan_credentials(spark, texts) == [
        [("assign", 11, 27), ("hex", 11, 27)],
        [],
        [("access", 0, 18)],
    ]


def test_matches_regex_reference_on_random_fragments(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "to\u212aen",
        "secret=",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "0123456789", "abcdef", "QWERTY", "x.y-z/+"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=150)) for _ in range(300)),
    ]
    expected = list(map(known_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_credentials(spark, texts) == expected


def test_handles_long_texts_with_many_secrets_or_one_long_token(spark, model):
    many_secrets_text = " ".join(f"{number:016x}" for number in range(20_000))
    assert scan_credentials(spark, [many_secrets_text, "bade" * 100_000], model) == [
        known_spans(many_secrets_text),
        [("hex", 0, 400_000)],
    ]


def test_detects_unseen_random_keys_and_ignores_real_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 40)))
        for _ in range(300)
    ]
    identifiers = [
        name
        for source in (F, spark.range(1), spark.catalog, random)
        for name in dir(source)
        if len(name) > 15
    ]
    detected_spans = scan_credentials(
        spark, [f"use {token} here" for token in keys + identifiers], model
    )
    assert (
        sum(
            spans == [("random", 4, 4 + len(key))]
            for key, spans in zip(keys, detected_spans)
        )
        >= 285
    )
    assert (
        sum(map(bool, detected_spans[300:])) <= 0.03 * len(identifiers)
        and len(identifiers) > 80
    )


def test_detects_keys_inside_paths(spark, model):
    # The keys and the path are synthetic test data.
    path = "bade/kilomu/" * 4 + "{}/naperi/sotuan"
    tokens = [path.format(key) for key in ["badekilomunape", *random_keys(24, 24)]]
    detected_spans = scan_credentials(
        spark, [f"use {token} here" for token in tokens], model
    )
    full_matches = [
        spans == [("random", 4, 4 + len(token))]
        for token, spans in zip(tokens, detected_spans)
    ]
    assert detected_spans[0] == [] and sum(full_matches) >= 285


def test_detects_short_key_iff_a_substring_reaches_randomness_threshold(spark, model):
    def expected_spans(key):
        ratios = [
            round(model.log_ratios[left + right], 2) for left, right in pairwise(key)
        ]
        max_score = max(
            sum(ratios[start:stop]) for start, stop in combinations(range(len(key)), 2)
        )
        return [("random", 0, len(key))] if max_score >= 12 else []

    keys = random_keys(12, 15)
    expected = list(map(expected_spans, keys))
    assert {len(key) for key, spans in zip(keys, expected) if spans} == {12, 13, 14, 15}
    assert scan_credentials(spark, keys, model) == expected


def test_log_ratio_sums_over_character_bigrams(spark):
    samples = [
        ("abab", False),
        ("a1b2", True),
        (None, True),
        ("zz", None),
        ("", False),
        ("é é", True),
    ]
    model = train_randomness_model(
        create_dataframe(spark, samples * 50, SAMPLES_SCHEMA)
    )
    ratio = spark.range(1).select(model.log_ratio(F.lit("aba1z+"))).first()[0]
    assert ratio == pytest.approx(
        sum(model.log_ratios[bigram] for bigram in "ab ba a1 1z z+".split()), abs=0.03
    )
    assert model.log_ratios["ab"] < 0 < model.log_ratios["a1"]


def test_preserves_rows_and_columns_with_null_or_duplicate_ids(spark, model):
    docs = with_conflicting_columns(
        create_dataframe(spark, [(1, "0" * 16), (1, "0" * 16), (None, None)])
    )
    result = find_secrets(docs, model)
    assert not re.search("Python|Exchange", explain_plan(result))
    assert sorted(result.columns) == sorted(docs.columns)
    actual = collect_sorted_rows(result.select("doc_id", F.size("spans"), "start"))
    assert actual == [(1, 1, "extra"), (1, 1, "extra"), (None, 0, "extra")]


def test_handles_empty_input(spark):
    docs = create_dataframe(spark, [])
    assert (
        find_secrets(docs, train_randomness_model(samples_from_corpus(docs))).collect()
        == []
    )


def test_reported_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The keys are synthetic test data.
    texts = [
        f"😀 Token = '{'a' * 16}' api_key:AKIA{'X' * 14}",
        f"password={'x' * 11}",
        None,
    ]
    create_dataframe(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = b"assign:2:27,hex:11:27,assign:29:55,access:37:55"
    spans_digest, empty_digest = (
        hashlib.sha256(spans).hexdigest() for spans in (serialized_spans, b"")
    )
    assert collect_sorted_rows(secret_spans(spark, str(tmp_path)).drop("spans")) == [
        (0, 2, 1, 1, spans_digest),
        (1, 0, 0, 0, empty_digest),
        (2, 0, 0, 0, empty_digest),
    ]


def test_detects_known_secrets_in_sample_without_flagging_words(spark, sample):
    texts = dict(query_sample(sample, "SELECT doc_id, text FROM documents"))
    rows = secret_spans(spark, sample).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, serialized_spans in rows:
        expected = [
            ":".join(map(str, span))
            for span in known_spans(texts[doc_id], whole_match=True)
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in CREDENTIAL_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", serialized_spans) == expected
        )
        for start, end in re.findall(r"random:(\d+):(\d+)", serialized_spans):
            assert not texts[doc_id][int(start) : int(end)].isalpha()
