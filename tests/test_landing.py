"""Tests for parsing landed JSON lines. All payloads are synthetic, and most are deliberately corrupt."""

from __future__ import annotations

import json

import pytest

from scorebook.schemas import LANDED_LINES, PROFILE, SCHEDULE
from scorebook.sources.landing import with_fetch_time, with_record
from tests.builders import BASE_TIMESTAMP, make_df, values

pytestmark = pytest.mark.usefixtures("spark")


def payload(*members: str, key: str = "game_id") -> str:
    return (
        "{"
        + ",".join([f'"{key}":1', '"fetched_at":"2025-07-18T12:00:00Z"', *members])
        + "}"
    )


def lines(*payloads: str, feed: str = "schedule"):
    return make_df(LANDED_LINES, [{"feed": feed, "payload": text} for text in payloads])


def test_unknown_keys_and_their_nested_values_are_ignored():
    extra_fields = [
        '"meta":{"game_id":"x","a":1,"a":2}',
        f'"note":"{"é" * 100_000}"',
        '"seal":0',
        '"malformed":"yes"',
    ]
    parsed_df = with_record(
        lines(*map(payload, extra_fields), f" \t{payload()} "), SCHEDULE
    )
    assert (
        values(parsed_df, "record.game_id", "record.fetched_at")
        == [(1, BASE_TIMESTAMP)] * 5
    )


def test_strings_are_unescaped_but_not_cleaned_and_integers_are_cast_to_strings():
    encoded_names = (
        json.dumps(" Muñoz", ensure_ascii=escaped) for escaped in (True, False)
    )
    payloads = [
        payload(f'"last_name":{name}', key="player_id") for name in encoded_names
    ]
    assert (
        values(with_record(lines(*payloads), PROFILE), "record.last_name")
        == [" Muñoz"] * 2
    )
    assert values(
        with_record(lines(payload('"home_score":-12')), SCHEDULE), "record.home_score"
    ) == ["-12"]


def test_line_must_be_exactly_one_json_object():
    valid = payload()
    malformed = [
        valid[:-1],
        valid + valid,
        f"{valid},{valid}",
        f"[{valid}]",
        valid + "]}",
        valid + '],"seal":1}',
        valid + " x",
    ]
    assert values(with_record(lines(*malformed), SCHEDULE), "record.game_id") == [
        None
    ] * len(malformed)


def test_line_exceeding_max_nesting_depth_is_corrupt_and_does_not_affect_other_lines():
    nested_payload = payload('"meta":' + "[" * 5000 + "]" * 5000)
    assert values(
        with_record(lines(nested_payload, payload()), SCHEDULE), "record.game_id"
    ) == [None, 1]


def test_routing_validates_only_the_id_and_fetch_time():
    wrong_type_df = lines(payload('"home_id":"TBD"'))
    assert values(with_record(wrong_type_df, SCHEDULE), "record.game_id") == [None]
    assert values(with_fetch_time(wrong_type_df), "fetched_at") == [BASE_TIMESTAMP]
    assert values(with_fetch_time(lines(payload(), feed="profile")), "fetched_at") == [
        None
    ]
