"""Tests for message encoding and strict decoding. All malformed messages are synthetic."""

import json
import math
import random

from pricelake.operators.messages import (
    decode_bars,
    decode_messages,
    decode_ticks,
    encode_messages,
)
from pricelake.operators.quotes import (
    filter_valid_quotes,
    flatten_quotes,
    parse_quotes,
    filter_priced_quotes,
)
from pricelake.operators.tallies import count_bar_outcomes
from pricelake.plans.steps import queries as steps
from pricelake.schemas import MESSAGE, STAMPED_BAR, TICK
from tests.support import (
    assert_rows,
    assert_same_table,
    parse_utc,
    frame,
    make_quote_payload,
    collect_rows,
)


def messages(spark, values):
    encoded = (value.encode() if isinstance(value, str) else value for value in values)
    return frame(
        spark,
        MESSAGE,
        ({"seq": seq, "value": value} for seq, value in enumerate(encoded)),
    )


def test_decode_accepts_only_single_complete_json_object(spark):
    expected_reasons = {
        None: "empty",
        b"": "empty",
        b'{"symbol": "\xff"}': "not_utf8",
        **dict.fromkeys(
            [
                " ",
                "null",
                "7",
                '"text"',
                "[{}]",
                "{} x",
                "{}{}",
                "{},{}",
                "{}]",
                '{}],"more":[{}',
                '{"price": 1,}',
            ]
            + [
                "{'price': 1}",
                '{"price": 01}',
                '{"symbol": "A',
                '{"symbol": "A\n}',
                '{"price": "x", "a": }',
            ],
            "not_json_object",
        ),
        **dict.fromkeys(
            [
                "{}",
                " {} \n",
                '{"price": NaN}',
                '{"price": -Infinity}',
                '{"price": [1, {}], "volume": {}}',
            ]
        ),
    }
    assert_rows(
        decode_ticks(messages(spark, expected_reasons)).select("seq", "reason"),
        enumerate(expected_reasons.values()),
    )


def test_decode_rejects_sentinel_injection_and_nonstandard_infinity_literals(spark):
    rejected = ['{"symbol":"A"},{"_end_of_text":true}]} junk']
    rejected += ['{"price":+INF}', '{"a":"\\\\","b":[-INF]}', '{"a":+Infinity}']
    accepted = [
        '{"symbol":"A","_end_of_text":"x"}',
        '{"symbol":"\\"+INF -INF","price":-Infinity,"change":-1e+2}',
    ]
    decoded_df = decode_ticks(messages(spark, rejected + accepted)).select(
        "seq", "reason"
    )
    assert_rows(
        decoded_df,
        enumerate(["not_json_object"] * len(rejected) + [None] * len(accepted)),
    )


def test_validation_matches_stdlib_json_on_fuzzed_messages(spark):
    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    valid_json = '{"symbol": "A\\"B", "price": "n/a", "change": -1.5e2, "volume": [1, {"a": null}], "timestamp": "x"}'
    rng = random.Random(1)
    payloads = [valid_json[:pos] for pos in range(1, len(valid_json) + 1)]
    for _ in range(3000):
        pos = rng.randrange(len(valid_json) + 1)
        payloads.append(
            valid_json[:pos]
            + rng.choice(["", *'{}[]",:\\ 0.e\n'])
            + valid_json[pos + rng.randrange(3) :]
        )
    decoded_df = decode_ticks(messages(spark, payloads)).selectExpr(
        "seq", "reason IS NULL"
    )
    assert_rows(decoded_df, enumerate(map(is_json_object, payloads)))


def test_invalid_field_decodes_to_null_without_affecting_other_fields(spark):
    cases = {
        '{"symbol": 12, "price": "1.5", "change": 2}': (
            None,
            None,
            2.0,
            None,
            None,
            None,
        ),
        '{"symbol": "", "price": NaN, "change": 1e999, "percent_change": true}': (None,)
        * 6,
        '{"symbol": " a\\u00a0", "volume": 1200.0}': (
            " a\u00a0",
            None,
            None,
            None,
            1200,
            None,
        ),
        '{"volume": 1200.5, "volumes": 7}': (None, None, None, None, 7, None),
        '{"volume": "12", "timestamp": "2025-02-30T10:00:00"}': (None,) * 6,
        '{"volume": 1e3, "timestamp": "2025-12-30T10:00:00Z"}': (
            None,
            None,
            None,
            None,
            1000,
            None,
        ),
        '{"volume": 99999999999999999999999, "timestamp": "2025-12-30"}': (None,) * 6,
        '{"volume": 9007199254740993, "timestamp": 20251230}': (
            None,
            None,
            None,
            None,
            9007199254740993,
            None,
        ),
        '{"volume": NaN, "timestamp": "2025-12-30T10:00:00.5"}': (None,) * 5
        + (parse_utc("2025-12-30 10:00:00.5"),),
    }
    decoded_df = decode_ticks(messages(spark, cases)).select(
        "seq", "reason", *TICK.names
    )
    assert_rows(
        decoded_df, [(seq, None, *fields) for seq, fields in enumerate(cases.values())]
    )


def test_decode_bars_requires_symbol_and_valid_batch_date(spark):
    expected_reasons = {
        '{"batch_date": "2025-12-22"}': "no_symbol",
        '{"symbol": 5}': "no_symbol",
        '{"symbol": "A", "batch_date": "2025-1-2"}': "bad_batch_date",
        '{"symbol": "A", "batch_date": "2025-12-22\\n"}': "bad_batch_date",
        '{"symbol": " ", "batch_date": "2025-12-22", "date": "soon"}': None,
    }
    assert_rows(
        decode_bars(messages(spark, expected_reasons)).select("seq", "reason"),
        enumerate(expected_reasons.values()),
    )


def test_missing_and_invalid_keys_are_counted_in_one_group(spark):
    valid_payload = b'{"symbol": "B", "batch_date": "2025-12-22"}'
    rows = [
        (1, b"A", valid_payload),
        (2, b"A", None),
        (3, None, valid_payload),
        (4, b"", b"{"),
        (5, b"\xff", valid_payload),
    ]
    assert_rows(
        count_bar_outcomes(frame(spark, MESSAGE, rows)), [("A", 1, 1), ("", 2, 1)]
    )


def test_round_trip_preserves_nulls_microseconds_and_special_characters(spark):
    ticks = [
        (
            '"É,\\\n',
            1e-7,
            -0.0,
            None,
            2**63 - 1,
            parse_utc("2025-12-30 09:59:59.999999"),
        ),
        ("B", *[None] * 5),
    ]
    encoded_df = encode_messages(frame(spark, TICK, ticks), TICK)
    assert all(
        list(json.loads(value)) == TICK.names for _, value in collect_rows(encoded_df)
    )
    decoded_rows = collect_rows(
        decode_messages(encoded_df, TICK)
        .orderBy("symbol")
        .select("message_key", *TICK.names)
    )
    assert decoded_rows == [(tick[0], *tick) for tick in ticks]
    assert math.copysign(1, decoded_rows[0][3]) == -1


def test_round_trip_preserves_full_bar_history(spark, tiny_data):
    encoded_df = steps.encode_messages(spark, tiny_data).toDF("key", "value")
    decoded_df = decode_messages(encoded_df, STAMPED_BAR).select(*STAMPED_BAR.names)
    assert_same_table(decoded_df, steps.stamp_batch(spark, tiny_data))


def make_quote_responses(spark, payloads):
    return frame(
        spark,
        "quote_payloads",
        (
            (n, "asked", payload, parse_utc("2025-12-30"))
            for n, payload in enumerate(payloads)
        ),
    )


def test_parse_quotes_reports_first_matching_rejection_reason(spark):
    expected_reasons = {
        None: "no_response",
        "": "no_response",
        "{oops": "bad_json",
        "[]": "bad_json",
        make_quote_payload() + "}": "bad_json",
        '{"Note": "rate limit"}': "no_envelope",
        **{
            json.dumps({"Global Quote": envelope}): "no_envelope"
            for envelope in (None, "", "{}", 5, [], [{}])
        },
        '{"Global Quote": {}}': "missing_field",
        make_quote_payload(price=98.75, volume="n/a"): "missing_field",
        make_quote_payload(symbol=None): "missing_field",
        **{
            make_quote_payload(price=price): "not_a_number"
            for price in ("n/a", "", "NaN", "inf", "1e999", "1d", "0x1p2")
        },
        **{
            make_quote_payload(volume=volume): "not_a_number"
            for volume in ("12.0", "1,200", "1e3", str(2**63))
        },
        make_quote_payload(
            symbol="", price=" .5 ", volume=" +7 ", percent="%1.%%"
        ): None,
    }
    assert_rows(
        parse_quotes(make_quote_responses(spark, expected_reasons)).select(
            "response_id", "reason"
        ),
        enumerate(expected_reasons.values()),
    )


def test_flatten_quotes_preserves_vendor_values(spark):
    ticks_df = flatten_quotes(
        filter_valid_quotes(
            make_quote_responses(spark, [make_quote_payload(), "{oops"])
        )
    )
    assert_rows(
        ticks_df,
        [("asked", "AAA", 98.75, -1.25, -1.2345, 1200, parse_utc("2025-12-30"))],
    )


def test_filter_priced_quotes_requires_only_price_and_volume(spark):
    payloads = [
        make_quote_payload(change="--", symbol=None),
        make_quote_payload(price="0"),
        make_quote_payload(volume=""),
    ]
    assert_rows(
        filter_priced_quotes(make_quote_responses(spark, payloads)),
        [(0, "asked", parse_utc("2025-12-30"), 98.75, 1200)],
    )
