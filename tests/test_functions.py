"""Tests comparing column expressions with Python equivalents. All text and URLs are synthetic."""

import random
import json
import sys
import unicodedata
from datetime import UTC, datetime
from decimal import ROUND_HALF_UP, Decimal
from itertools import groupby, product
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, when

from storylake.functions import dates, json_objects, numbers, quoting, text, urls
from storylake.schemas import BIGINT, STRING, build_schema
from storylake.sources.literals import create_literal_df
from tests.awkward_tables import INVALID_JSON_OBJECTS, TITLES
from tests.helpers import collect_tuples


def evaluate(spark, column_fn, values, data_type=STRING):
    df = create_literal_df(
        spark, [(value,) for value in values], build_schema(value=data_type)
    )
    return [row[0] for row in collect_tuples(df.select(column_fn(col("value"))))]


def parse(spark, json_strings):
    df = create_literal_df(
        spark, [(value,) for value in json_strings], build_schema(value=STRING)
    )
    return json_objects.with_json_object(df, "value", "parsed", ["n"])


def test_domain_extracts_last_two_labels_without_normalizing(spark):
    expected = {
        "https://www.code.test/user/repo": "code.test",
        "https://blog.news.test/post": "news.test",
        "https://a.B.test:81/": "B.test:81",
        "https://u@b.test": "u@b.test",
        "https://a.co.test": "co.test",
        "https://b.test./": "test.",
        "http://10.1.2.3/": "2.3",
        "http://[www.b.test/": "",
        "http://localhost:8080": "",
        "www.b.test/page": "",
        "": "",
        None: "",
    }
    assert evaluate(spark, urls.domain, expected) == list(expected.values())


def test_domain_or_host_preserves_single_label_authority(spark):
    hosts = evaluate(
        spark, urls.domain_or_host, ["http://localhost:8080/x", "//a.b.test"]
    )
    assert hosts == ["localhost:8080", "b.test"]


def test_authority_matches_urlsplit(spark):
    rng = random.Random(1)
    url_parts = [
        "http:",
        "H+1:",
        "//",
        "//",
        "/",
        "a",
        "é",
        ".",
        ":",
        "@",
        "?",
        "#",
        " ",
        "\t",
        "\n",
    ]
    candidates = [
        "".join(rng.choices(url_parts, k=rng.randint(0, 8))) for _ in range(5000)
    ]
    assert evaluate(spark, urls.authority, candidates) == [
        urlsplit(u).netloc for u in candidates
    ]


def test_stripping_matches_python_for_whitespace_and_control_characters(spark):
    all_chars = map(chr, range(sys.maxunicode + 1))
    pad_chars = [
        c
        for c in all_chars
        if unicodedata.category(c) in ("Zs", "Zl", "Zp", "Cc", "Cf")
    ]
    padded = [f"{c} {c}in{c}side{c}" for c in pad_chars]
    assert evaluate(spark, text.stripped, [*padded, None]) == [
        *map(str.strip, padded),
        "",
    ]


def test_terms_are_lowercase_tokens_of_letters_marks_and_digits(spark):
    def is_token_char(character):
        category = unicodedata.category(character)
        return category[0] in "LM" or category == "Nd"

    expected = [
        {
            "".join(chars).lower()
            for is_token, chars in groupby(title, is_token_char)
            if is_token
        }
        for title in TITLES
    ]
    actual = evaluate(spark, text.terms, TITLES)
    assert [sorted(terms) for terms in actual] == [sorted(terms) for terms in expected]


def test_parser_accepts_only_a_single_complete_json_object(spark):
    valid_objects = ["{}", ' \n{"a":\n [1, {"b": "}"}]}\r\n', '{"a": "\\u00e9"}']
    parsed_df = parse(spark, [*valid_objects, *INVALID_JSON_OBJECTS, None]).filter(
        col("parsed").isNotNull()
    )
    assert [row.value for row in parsed_df.select("value").collect()] == valid_objects


def test_missing_key_is_distinct_from_null_value(spark):
    bodies = [
        '{"n": 9007199254740993}',
        '{"n": null}',
        '{"N": 1}',
        '{"inner": {"n": 1}}',
    ]
    result_df = parse(spark, bodies).select(
        json_objects.has_key("parsed", "n"), json_objects.field("parsed", "n", BIGINT)
    )
    assert collect_tuples(result_df) == [
        (True, 2**53 + 1),
        (True, None),
        (False, None),
        (False, None),
    ]


def test_validation_and_member_extraction_match_python_on_mutated_json(spark):
    def reject_constant(constant):
        raise ValueError(constant)

    def parse_members(body):
        try:
            parsed = json.loads(
                body, parse_constant=reject_constant, object_pairs_hook=tuple
            )
        except ValueError:
            return None
        return parsed if isinstance(parsed, tuple) else None

    # Mutate a synthetic edge-case object by deleting or replacing each character in turn.
    original = r'{"n" : null, "a,\"":[1,{"b":"]}"},[2, 3]],"\u006d":"\": null\\", "":-1.0e3 ,"z":{ }}'
    mutations = product(range(len(original)), ["", '"', "\n"])
    bodies = [
        original[:i] + replacement + original[i + 1 :] for i, replacement in mutations
    ]
    members = when(
        col("parsed").isNotNull(), json_objects.extract_raw_members(col("value"))
    )
    for body, actual in (
        parse(spark, [original, *bodies]).select("value", members).collect()
    ):
        decoded = actual and [
            (k, json.loads(v, object_pairs_hook=tuple)) for k, v in actual
        ]
        assert (decoded and tuple(decoded)) == parse_members(body), body


def test_rounded_quotient_matches_decimal_half_up_rounding(spark):
    pairs = list(
        product([-201, -1, 0, 201, 1005, 2675, 10**15 + 5], [1, 3, 8, 200, 1000])
    )
    df = create_literal_df(spark, [*pairs, (1, 0)], build_schema(a=BIGINT, b=BIGINT))
    rounded_df = df.select(numbers.rounded_quotient(col("a"), col("b"), 2))
    expected = [
        (Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, b in pairs
    ]
    assert [row[0] for row in collect_tuples(rounded_df)] == [
        *map(float, expected),
        None,
    ]


def test_date_parts_from_epoch_seconds_use_utc(spark):
    seconds = [
        -604_801,
        -1,
        0,
        86_399,
        86_400,
        1_704_067_199,
        1_704_067_200,
        1_709_251_199,
    ]
    timestamps = [datetime.fromtimestamp(second, UTC) for second in seconds]
    assert evaluate(spark, dates.utc_weekday, seconds, BIGINT) == [
        ts.isoweekday() for ts in timestamps
    ]
    assert evaluate(spark, dates.utc_hour, seconds, BIGINT) == [
        ts.hour for ts in timestamps
    ]
    assert evaluate(spark, dates.utc_date, seconds, BIGINT) == [
        str(ts.date()) for ts in timestamps
    ]


@pytest.mark.parametrize("day", ["2024-2-1", "20240201", "2024-02-30", "../x", ""])
def test_malformed_dates_are_rejected(day):
    with pytest.raises(ValueError):
        dates.get_date_parts(day)


def test_quoted_identifiers_and_literals_round_trip_through_sql(spark):
    value = "a `b` 'c' \\n \"d\".e"
    result_df = spark.sql(
        f"SELECT {quoting.string_literal(value)} AS {quoting.quoted(value)}"
    )
    assert (result_df.columns, collect_tuples(result_df)) == ([value], [(value,)])
