"""Check column expressions against Python's string, number, CSV, JSON and date handling."""

import csv
import io
import json
import math
import random
import re
import sys
from datetime import timedelta

from pyspark.sql.functions import col, struct, transform

from tests.rows import (
    create_df,
    make_message,
    collect_dicts,
    collect_sorted_tuples,
    utc,
)
from wardtally.functions import csv_text, entries, numbers, text, times
from wardtally.operators.messages import (
    decode_fields,
    decode_messages,
    get_rejected_messages,
)
from wardtally.schemas import FIELD_LIST_TYPE


def evaluate(spark, column_fn, values, data_type="string"):
    input_df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    )
    result_df = input_df.select(
        "place", column_fn(col("value")).alias("result")
    ).orderBy("place")
    return [row["result"] for row in collect_dicts(result_df)]


def test_strip_matches_python_on_unicode_whitespace(spark):
    values = [f"{char}a {char}b{char}" for char in map(chr, range(0x3100))] + [
        "",
        " ",
        "~",
        "~ ",
    ]
    assert evaluate(spark, text.strip, values) == [value.strip() for value in values]
    arrays = [["x", value] for value in values]
    stripped = evaluate(spark, text.strip_each, arrays, "array<string>")
    assert stripped == [["x", value.strip()] for value in values]


def test_finite_number_parses_only_decimal_strings(spark):
    cases = {"045": 45, "+20": 20, "1e2": 100, "\t-.5\n": -0.5}
    cases |= dict.fromkeys(
        [None, "", "  ", "12,5", "15 min", "40+", "NaN", "-inf", "1e999"]
    )
    assert evaluate(spark, numbers.finite_number, list(cases)) == list(cases.values())


def test_counts_are_truncated_toward_zero_within_64_bits(spark):
    cases = {"3.9": 3, "-3.9": -3, "1e18": 10**18, "1e19": None, "nan": None, "x": None}
    assert evaluate(spark, numbers.whole_number, list(cases)) == list(cases.values())


def test_two_decimals_rounds_exact_binary_value(spark):
    rng = random.Random(0)
    values = [step / 200 for step in range(-2000, 2000)]
    values += [rng.uniform(-1, 1) * 2.0**power for power in [*range(-12, 70)] * 8]
    values += [-0.001, 2.0**45, 2.0**63, 1e30, -1e200, sys.float_info.max]
    values += [math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.two_decimals, values, "double") == [
        f"{v:.2f}" for v in values
    ]


def test_date_parts_use_utc_before_and_after_epoch(spark):
    timestamps = [
        utc("1969-12-25") + timedelta(hours=977 * n, microseconds=-n)
        for n in range(500)
    ]

    def extract_date_parts(timestamp_col):
        extractors = times.utc_date, times.hour_of_day, times.weekday, times.clock_text
        return struct(*(extract(timestamp_col) for extract in extractors))

    actual = [
        tuple(parts.values())
        for parts in evaluate(spark, extract_date_parts, timestamps, "timestamp")
    ]
    assert actual == [
        (ts.date(), ts.hour, ts.isoweekday(), f"{ts:%Y-%m-%d %H:%M:%S}")
        for ts in timestamps
    ]


def test_parses_only_valid_timestamps_in_expected_format(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01",
    ]
    invalid += [
        "2024-1-1 10:00:00",
        "2024-01-01T10:00:00",
        "2024-01-01 10:00:00\n",
        "",
        None,
    ]
    parsed = evaluate(spark, times.parse_clock_text, ["2024-02-29 23:59:59", *invalid])
    assert parsed == [utc("2024-02-29 23:59:59")] + [None] * len(invalid)


def test_keeps_last_entry_per_field_name(spark):
    field_lists = [None, [], [("a", "1"), None, (None, "2"), ("b", "3"), ("a", None)]]
    actual = evaluate(spark, entries.in_effect, field_lists, FIELD_LIST_TYPE)
    assert [[tuple(entry.values()) for entry in row] for row in actual] == [
        [],
        [],
        [("b", "3"), ("a", None)],
    ]


def test_csv_parsing_matches_csv_module(spark):
    # Random text, much of it with deliberately malformed quoting.
    rng = random.Random(0)
    tokens = ["a", "é", " ", ",", ",", '"', '""', "\n", "\r\n"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)]
    actual = evaluate(
        spark,
        lambda file_text: transform(csv_text.split_records(file_text), csv_text.cells),
        texts,
    )
    expected = [
        [row for row in csv.reader(io.StringIO(t, newline="")) if row] for t in texts
    ]
    assert actual == expected


def test_very_long_quoted_cell_is_parsed_intact(spark):
    note = 'a "b",\n' * 100_000
    record = 'p1,"' + note.replace('"', '""') + '"'
    assert evaluate(
        spark,
        lambda file_text: csv_text.cells(csv_text.split_records(file_text)[0]),
        [record],
    ) == [["p1", note]]


def expected_rejection_reason(payload):
    """Return the rejection reason under strict JSON parsing, or ``None`` for a valid arrival."""

    def reject_constant(constant):
        raise ValueError(constant)

    if not payload.strip(" \t\r\n"):
        return "empty"
    try:
        is_object = isinstance(
            json.loads(payload, parse_constant=reject_constant), dict
        )
    except ValueError:
        return "malformed"
    return None if is_object else "not_object"


def test_payload_validation_matches_json_module(spark):
    # Fuzz valid payloads by corrupting them at random positions.
    rng = random.Random(0)
    valid = [
        '{"Patient Id": "p\\n1", "n": [-1.5e3, true, {"k": null}]}',
        "{}",
        "[{}]",
        '"a"',
        "10",
    ]
    tokens = [*"{}[],:\"'\\ \t\n\x0c/01.e-+x", "", "", "null", "NaN", "{}", "/**/"]
    payloads = []
    for _ in range(5000):
        payload = rng.choice(valid)
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(payload) + 1)
            payload = (
                payload[:pos] + rng.choice(tokens) + payload[pos + rng.randrange(3) :]
            )
        payloads.append(payload)
    messages = [
        make_message(message_id, utc("2024-01-01"), body)
        for message_id, body in enumerate(payloads)
    ]
    expected = sorted(
        (payload, expected_rejection_reason(payload))
        for payload in payloads
        if expected_rejection_reason(payload)
    )
    for decode in (decode_fields, decode_messages):
        rejected_df = get_rejected_messages(
            decode(create_df(spark, "arrival_messages", messages))
        )
        assert (
            collect_sorted_tuples(rejected_df.select("payload", "reason")) == expected
        )


def test_decoding_preserves_numeric_literals(spark):
    literals = ["40.50", "1e2", "-0", "1e999", "12345678.0", "1.10", "-0.0E+00", "7"]
    template = '{"Patient Age": N ,"Note":"at 1:2.50, \\"x\\":1.0,","Bed":N,"Deep":[N,{"a":N}]}'
    messages = [
        make_message(0, utc("2024-01-01"), re.sub(r"\bN\b", x, template))
        for x in literals
    ]
    messages_df = create_df(spark, "arrival_messages", messages)
    assert [
        row["patient_age"] for row in collect_dicts(decode_fields(messages_df))
    ] == literals
    for row, literal in zip(collect_dicts(decode_messages(messages_df)), literals):
        assert row["patient_age"] == literal
        extra_values = [field["field_text"] for field in row["extra"]]
        assert extra_values == [
            'at 1:2.50, "x":1.0,',
            literal,
            f'[{literal},{{"a":{literal}}}]',
        ]


def test_preserving_numeric_literals_still_rejects_malformed_payloads(spark):
    # Pair each malformed value with a numeric literal that must be preserved verbatim.
    malformed = [
        "01.5",
        "1.",
        ".5",
        "+1.5",
        "1.5.2",
        "1e",
        "--1.5",
        "1.5 2.5",
        "1.5,2.5:3",
        "x1.5",
    ]
    messages = [
        make_message(0, utc("2024-01-01"), f'{{"a":1.50,"b":{value}}}')
        for value in malformed
    ]
    assert (
        decode_messages(create_df(spark, "arrival_messages", messages))
        .filter("is_arrival")
        .isEmpty()
    )
