"""Tests for parsing, encoding and validating messages. The malformed messages are synthetic."""

import json
import random

from feedlens.operators.posts import check_messages, encode_posts, parse_posts
from feedlens.schemas import POST, POST_FIELDS
from tests.comparing import assert_same_rows
from tests.feeds import TITLES

VALID_POST = dict(
    text="a title",
    subreddit="calm",
    score=3,
    num_comments=0,
    created_utc=1709856000.5,
    timestamp="2024-03-08T00:00:07.250000",
)


def make_payload(**overrides) -> bytes:
    return json.dumps(VALID_POST | overrides).encode()


def make_messages_df(spark, values):
    return spark.createDataFrame(
        [(value, value) for value in values], "sent binary, value binary"
    )


def test_invalid_fields_and_malformed_messages_parse_as_null(spark):
    expected = {
        b'{"subreddit":"a","score":1,"extra":{"score":2}}': ("a", 1),
        b' {"score": -1, "subreddit": "\\u00e9}"}\r\n': ("é}", -1),
        b'{"subreddit":"a"}': ("a", None),
        b'{"score":"7","subreddit":"a"}': ("a", None),
        b'{"score":1.0,"subreddit":"a"}': ("a", None),
        b'{"score":1e2,"subreddit":"a"}': ("a", None),
        b'{"score":2147483648,"subreddit":"a"}': ("a", None),
        b'{"score":{"subreddit":"b"},"subreddit":"a"}': ("a", None),
        b'{"subreddit":5,"score":-2147483648}': ("5", -(2**31)),
        b'{"Subreddit":"a","score":1}': (None, 1),
        b'{"subreddit":"a","score":1': (None, None),
        b'{"subreddit":"a","score":1,"text":"cut after }': (None, None),
        b'{"subreddit":"a","score":1,"extra":{}': (None, None),
        b'{"subreddit":"a","score":1} trailer': (None, None),
        b'{"subreddit":"a","score":1},{}': (None, None),
        b'[{"subreddit":"a","score":1}]': (None, None),
        b'{"subreddit":"\xff","score":1}': (None, None),
        b"": (None, None),
        None: (None, None),
    }
    parsed_df = parse_posts(make_messages_df(spark, expected), "subreddit", "score")
    assert {
        row.sent: (row.subreddit, row.score) for row in parsed_df.collect()
    } == expected


def make_mutated_messages(count: int) -> set[bytes]:
    """Fuzz valid messages by truncating them, or by deleting or inserting a few characters."""
    rng, values = random.Random(0), set()
    while len(values) < count:
        post = VALID_POST | dict(text=rng.choice(("ab", 'a"b', "é}", "{[", "a,\\")))
        fields = rng.sample(list(post.items()), rng.randint(2, len(post)))
        text = json.dumps(dict(fields), separators=(",", ":"))
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(text) + 1)
            end = start + rng.choice(
                (0, 0, 1, 1, 2, 5, len(text) - start - 1, len(text))
            )
            text = text[:start] + rng.choice(["", "", *"{}[]\",:\\' \nx"]) + text[end:]
        values.add(text.encode())
    return values


def parse_subreddit_and_score(value: bytes) -> tuple | None:
    """Parse the subreddit and score with Python's `json` module as a reference.

    Return None if the subreddit is a non-string JSON value, which only Spark coerces to a string.
    """
    try:
        post = json.loads(value)
    except ValueError:
        post = None
    if not isinstance(post, dict):
        return None, None
    subreddit = post.get("subreddit")
    score = post.get("score")
    is_int32 = type(score) is int and abs(score) < 2**31
    return (
        (subreddit, score if is_int32 else None)
        if isinstance(subreddit, str | None)
        else None
    )


def test_full_and_projected_parsing_match_python_on_fuzzed_messages(spark):
    values = make_mutated_messages(60_000) | {
        b'{"subreddit":"x","score":5,"text":{"ab"}'
    }
    expected = {
        value: fields
        for value in values
        if (fields := parse_subreddit_and_score(value))
    }
    for fields in (POST_FIELDS, ("subreddit", "score")):
        rows = parse_posts(make_messages_df(spark, expected), *fields).collect()
        mismatches = [
            row.sent for row in rows if (row.subreddit, row.score) != expected[row.sent]
        ]
        assert mismatches == []


def test_posts_round_trip_as_single_line_json_with_explicit_nulls(spark):
    rows = [
        (title, " a ", -(2**31), None, 1709856000.123456, "any") for title in TITLES
    ]
    rows.append((None,) * 6)
    messages_df = encode_posts(
        spark.createDataFrame(rows, POST).selectExpr("*", "'t' AS topic")
    )

    values = [row.value for row in messages_df.collect()]
    assert not any(b"\n" in value for value in values)
    assert [json.loads(value) for value in values] == [
        dict(zip(VALID_POST, row)) for row in rows
    ]
    assert_same_rows(parse_posts(messages_df).select(*POST_FIELDS).collect(), rows)


def test_status_reports_first_validation_failure(spark):
    expected = {
        None: "empty",
        b"": "empty",
        make_payload().replace(b"calm", b"\xc3("): "not_utf8",
        b" ": "not_object",
        b"null": "not_object",
        b"[" + make_payload() + b"]": "not_object",
        make_payload()[:-1]: "not_object",
        make_payload() + b"{}": "not_object",
        b"{}": "missing_field",
        make_payload(text=None, score="7"): "missing_field",
        make_payload(score="7", created_utc=0): "wrong_type",
        make_payload(score=1.0): "wrong_type",
        make_payload(num_comments=2**31): "wrong_type",
        make_payload(created_utc="1709856000"): "wrong_type",
        make_payload(subreddit=5): "wrong_type",
        make_payload(subreddit=-1.5e300): "wrong_type",
        make_payload(text=True): "wrong_type",
        make_payload(text=["a"]): "wrong_type",
        make_payload(text={"a": 1}): "wrong_type",
        make_payload(timestamp=20240308): "wrong_type",
        make_payload(created_utc=0): "bad_time",
        make_payload(created_utc=4e9): "bad_time",
        make_payload(timestamp="2023-02-29T00:00:00"): "bad_time",
        make_payload(timestamp="20240308"): "bad_time",
        make_payload(): "ok",
        make_payload(text="[OC] a title", subreddit="5"): "ok",
        make_payload(text="true", unreadable="an unknown field"): "ok",
        make_payload(text="", score=-4, num_comments=-1, created_utc=1709856000): "ok",
    }
    validated_df = check_messages(make_messages_df(spark, expected))
    assert {row.sent: row.status for row in validated_df.collect()} == expected
