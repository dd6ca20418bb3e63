"""Tests for JSON, time and tariff expressions. The malformed inputs are synthetic."""

import json
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from tests.support import at, create_df, rows, settings
from tiffin import PayTier, Period, Tariff
from tiffin.functions.documents import (
    amount,
    explode_document_fields,
    integer,
    parse_documents,
    precise_amount,
)
from tiffin.functions.times import (
    calendar_parts,
    floor_time,
    format_time,
    month_start,
    parse_time,
    seconds_between,
)


def parse_texts(spark, texts, fields, value_expr):
    """Parse each JSON string and return a mapping from the string to the result of ``value_expr``."""
    parsed_df = parse_documents(
        create_df(spark, "text string", [(text,) for text in texts]), "text", fields
    )
    return dict(parsed_df.select("text", value_expr).collect())


def parse_json_values(spark, values, reader):
    parsed = parse_texts(
        spark,
        [f'{{"v": {value}}}' for value in values],
        "v: variant",
        reader(F.col("document.v")),
    )
    return {value: parsed[f'{{"v": {value}}}'] for value in values}


def test_only_single_well_formed_json_object_is_parsed(spark):
    valid = ["{}", ' {"a": "x"}\n', '{"a": 1, "b": [{"c": null}]}', '{"mismatch": "x"}']
    invalid = [
        "",
        " ",
        "null",
        "1",
        '"a"',
        "[]",
        '[{"a": "x"}]',
        '{"a": "x"',
        '{"a": "x",}',
        "{'a': 'x'}",
        "{a: 1}",
    ]
    trailing_data = [
        '{"a": "x"} x',
        '{"a": "x"}{}',
        '{"a": "x"},{}',
        '{"a": "x"}]}',
        '{"a": "x"}}',
    ]
    bad_values = [
        '{"b": NaN}',
        '{"b": 01}',
        '{"b": +1}',
        '{"b": "\\x"}',
        '{"b": "line\nbreak"}',
        None,
    ]
    sentinel = '{"end_5f0c9a7e41d2":true}'
    trailing_data += [
        f'{{"a": "x"}},{sentinel}',
        f'{{"a": "x"}},{sentinel}]}}',
        '{"a": "x"},{"end_5f0c9a7e41d2":1}]}',
    ]
    actual = parse_texts(
        spark,
        valid + invalid + trailing_data + bad_values,
        "a: string",
        F.isnotnull("document"),
    )
    assert {text for text, is_parsed in actual.items() if is_parsed} == set(valid)


def test_type_mismatch_nulls_field_without_affecting_siblings(spark):
    expected = {
        '{"owner": "bare", "items": [{"id": "p"}], "status": "ok"}': (
            None,
            ["p"],
            "ok",
        ),
        '{"owner": [{"id": "u"}], "items": {"id": "p"}, "status": "ok"}': (
            None,
            None,
            "ok",
        ),
        '{"owner": {"id": "u"}, "items": [1, {"id": "p"}, null, ""]}': (
            "u",
            [None, "p", None, None],
            None,
        ),
        '{"owner": {"id": 17}, "items": "", "status": true}': ("17", None, "true"),
        '{"owner": {"id": {"n":1}}, "items": [], "Status": "ok"}': (
            '{"n":1}',
            [],
            None,
        ),
        '{"status": "first", "status": "\\u006cast"}': (None, None, "last"),
        '{"status": "first", "owner": 1, "status": null}': (None, None, None),
    }
    fields = (
        "owner: struct<id: string>, items: array<struct<id: string>>, status: string"
    )
    actual = parse_texts(
        spark,
        expected,
        fields,
        F.struct("document.owner.id", "document.items.id", "document.status"),
    )
    assert {text: tuple(value) for text, value in actual.items()} == expected


@pytest.mark.parametrize(
    ("reader", "places", "rounding"),
    [(amount, "0.01", ROUND_HALF_UP), (precise_amount, "0.00001", ROUND_HALF_EVEN)],
)
def test_amounts_round_exactly_from_source_digits(spark, reader, places, rounding):
    rng = random.Random(1)
    suffixes = ["", "5", "50", "4" + "9" * 20, "5" + "0" * 20 + "1", "5" + "0" * 20]
    numbers = [
        f"{rng.choice(['', '-'])}{rng.randrange(10 ** rng.randrange(11))}.{rng.randrange(10**scale):0{scale}}{suffix}"
        for scale in (2, 5)
        for suffix in suffixes * 20
    ]
    literals = [
        *numbers,
        *(f'"{number}"' for number in numbers),
        "7",
        '"007"',
        "1.5e3",
        "2.5E-5",
        "999999999999.99",
    ]
    literals += [f"{Decimal(number):e}" for number in numbers]
    literals += [
        number + "0" * 30 + last_digit for number in numbers for last_digit in "01"
    ]
    with localcontext(prec=60):
        expected = {
            value: Decimal(value.strip('"')).quantize(Decimal(places), rounding)
            for value in literals
        }
    assert parse_json_values(spark, literals, reader) == expected


def test_numbers_not_representable_as_doubles_keep_precision(spark):
    expected = {
        "1234567890123.123456e0": "1234567890123.12346",
        "1.0000050000000000001e0": "1.00001",
        "25e-6": "0.00002",
    }
    assert parse_json_values(spark, expected, precise_amount) == {
        text: Decimal(value) for text, value in expected.items()
    }


def test_number_in_string_field_keeps_source_text(spark):
    expected = {
        f'{{"a": {number}{rest}}}': number
        for number in ("1.50", "-2E+3", "7")
        for rest in ("", ', "b": 1')
    }
    expected['{"a": "\\"a\\": 1.50,"}'] = '"a": 1.50,'
    assert (
        parse_texts(
            spark, expected, "a: string, b: struct<c: string>", F.col("document.a")
        )
        == expected
    )


def test_object_in_string_field_keeps_source_text_regardless_of_keys_and_siblings(
    spark,
):
    expected = {
        '{"status":{"price":1e2}}': ('{"price":1e2}', None, None),
        '{"owner":{"id":{"id":1.5}}}': (None, '{"id":1.5}', None),
        '{"price":{"end_5f0c9a7e41d2":"5"}}': (None, None, None),
        '{"status":{"b":1,"a":2},"owner":"bare","price":1e2}': (
            '{"b":1,"a":2}',
            None,
            Decimal(100),
        ),
        '{"st\\u0061tus": [1.10, "a \\u0062", {"a": 1, "a": 2}]}': (
            '[1.10,"a \\u0062",{"a":1,"a":2}]',
            None,
            None,
        ),
        '{"status":-0,"owner":{"id":1e999},"price":1.005e0000}': (
            "-0",
            "1e999",
            Decimal("1.01"),
        ),
        '{"status":"1.50","price":1e-999999999}': ("1.50", None, Decimal(0)),
        '{"status":"{","price":1e2147483647,"end_5f0c9a7e41d2":"x"}': ("{", None, None),
    }
    value_expr = F.struct(
        "document.status", "document.owner.id", amount(F.col("document.price"))
    )
    actual = parse_texts(
        spark,
        expected,
        "status: string, owner: struct<id: string>, price: variant",
        value_expr,
    )
    assert {text: tuple(value) for text, value in actual.items()} == expected


def test_random_and_corrupted_documents_match_python_json_parser(spark):
    rng = random.Random(3)
    scalars = [
        "1.50",
        "2e1",
        "7",
        "0",
        "true",
        "null",
        '"x"',
        '"\\"}:,"',
        '"\\\\"',
        '""',
    ]

    def generate_json(depth, kind=None):
        """Return a random JSON value as ``(text, children)``, where each member or element is also such a pair."""
        kind = kind or rng.choice("s{[" if depth else "s")
        children = [
            (rng.choice("ab"), generate_json(depth - 1))
            for _ in range(rng.randrange(4) if kind != "s" else 0)
        ]
        if kind == "{":
            return "{" + ",".join(
                f'"{name}":{text}' for name, (text, _) in children
            ) + "}", dict(children)
        elements = [value for _, value in children]
        return (
            (f"[{','.join(text for text, _ in elements)}]", elements)
            if kind == "["
            else (rng.choice(scalars), None)
        )

    def get_field_a(members):
        text, _ = (
            members.get("a", ("null", None))
            if isinstance(members, dict)
            else ("null", None)
        )
        return json.loads(text) if text[0] in '"n' else text

    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    expected = {}
    fields = "a: string, b: array<struct<a: string>>"
    for text, members in (generate_json(3, "{") for _ in range(1500)):
        _, items = members.get("b", (None, None))
        expected[text] = get_field_a(members), (
            [get_field_a(item) for _, item in items]
            if isinstance(items, list)
            else None
        )
    actual = parse_texts(
        spark, expected, fields, F.struct("document.a", "document.b.a")
    )
    assert {text: tuple(value) for text, value in actual.items()} == expected

    mutation_points = (
        (text, rng.randrange(len(text) + 1)) for text in expected for _ in range(4)
    )
    mutated = {
        text[:i] + rng.choice(["", *'{}[],:"\\ 1']) + text[i + rng.randrange(2) :]
        for text, i in mutation_points
    }
    assert parse_texts(spark, mutated, fields, F.isnotnull("document")) == {
        text: is_json_object(text) for text in mutated
    }


@pytest.mark.parametrize("reader", [amount, precise_amount])
def test_invalid_amounts_parse_to_null(spark, reader):
    strings = ["n/a", "349,90", "", " 1", "1 ", "+1", "1.", ".5", "1e3", "1\\n", "١٢"]
    values = [
        *(f'"{text}"' for text in strings),
        "true",
        "null",
        "[1]",
        "{}",
        "100000000000000",
        "1e400",
    ]
    assert set(parse_json_values(spark, values, reader).values()) == {None}


def test_integer_accepts_only_in_range_integer_literals(spark):
    expected = {"2": 2, "-7": -7, "2147483647": 2**31 - 1}
    expected |= dict.fromkeys(["2147483648", "2.0", "2e0", '"2"', "true", "null"])
    assert parse_json_values(spark, expected, integer) == expected


def test_fields_are_listed_with_their_json_type(spark):
    texts = [
        '{"a": 1, "a": "x", "A": 1.5, "b": null, "c": [], "d": {}, "e": false}',
        '{"f": 1} x',
        "[1]",
        None,
    ]
    fields_df = explode_document_fields(
        create_df(spark, "text string", [(text,) for text in texts]), "text"
    )
    expected = {
        "A": "number",
        "a": "string",
        "b": "null",
        "c": "array",
        "d": "object",
        "e": "boolean",
    }
    assert rows(fields_df, "field", "json_type") == list(expected.items())


def test_parse_time_requires_valid_timestamp_in_exact_format(spark):
    whole = "2024-02-29 23:59:59"
    fractional = ["2025-01-01 00:00:00.5", "2025-01-01 00:00:00.000001"]
    out_of_range = [
        "2025-02-29 10:00:00",
        "2025-01-01 24:00:00",
        "2025-01-01 10:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2025-01-01T10:00:00",
        "2025-1-1 10:00:00",
        "2025-01-01",
        f"{whole}\n",
        f"{whole}.",
        f"{whole}.1234567",
    ]
    df = create_df(
        spark,
        "text string",
        [(text,) for text in [whole, *fractional, *out_of_range, *malformed, None]],
    )
    for fraction, valid in ((False, [whole]), (True, [whole, *fractional])):
        parsed_df = df.select(
            "text", parse_time(F.col("text"), fraction).alias("time")
        ).dropna()
        assert dict(parsed_df.collect()) == {text: at(text) for text in valid}


def test_time_functions_are_independent_of_session_time_zone(spark):
    # This local time does not exist in New York because of the DST transition.
    timestamp = parse_time(F.lit("2025-03-09 02:44:59.25"), fraction=True)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parts = spark.range(1).select(*calendar_parts(timestamp).values()).first()
        derived_df = spark.range(1).select(
            format_time(timestamp, fraction=True),
            month_start(timestamp),
            floor_time(timestamp, timedelta(minutes=15)),
            seconds_between(parse_time(F.lit("2025-03-09 00:00:00")), timestamp),
        )
        assert rows(derived_df) == [
            (
                "2025-03-09 02:44:59.250000",
                date(2025, 3, 1),
                at("2025-03-09 02:30"),
                9899,
            )
        ]
    assert tuple(parts) == (2025, 3, 9, date(2025, 3, 9), "02:44:59")


def test_period_construction_and_validation():
    assert Period.month(2024, 12) == Period(date(2024, 12, 1), date(2024, 12, 31))
    assert Period.month(2024, 12).is_whole_months
    assert not Period.day(date(2024, 12, 1)).is_whole_months
    with pytest.raises(ValueError, match="end after"):
        Period(date(2025, 1, 1), date(2024, 12, 31))


def test_periods_support_min_and_max_dates(spark):
    times = [
        "0001-01-01 00:00:00",
        "0001-02-01 00:00:00",
        "9999-11-30 23:59:59",
        "9999-12-31 23:59:59.999999",
    ]
    timestamp = parse_time(F.col("text"), fraction=True)
    df = create_df(spark, "text string", [(time,) for time in times])
    for period, expected in (
        (Period.month(1, 1), times[0]),
        (Period.month(9999, 12), times[3]),
    ):
        assert period.is_whole_months and rows(
            df.filter(period.contains(timestamp))
        ) == [(expected,)]


@pytest.mark.parametrize(
    ("stars", "ratings", "tier"),
    [
        (399, 100, 1),
        (4, 1, 2),
        (449, 100, 2),
        (9, 2, 3),
        (489_999_999, 100_000_000, 3),
        (49, 10, 4),
    ],
)
def test_tier_uses_unrounded_mean_rating(spark, stars, ratings, tier):
    assert rows(spark.range(1).select(Tariff().tier(F.lit(stars), F.lit(ratings)))) == [
        (tier,)
    ]


def test_tiers_must_be_in_ascending_order():
    with pytest.raises(ValueError, match="ascending"):
        Tariff(
            tiers=(
                PayTier(Decimal(4), Decimal(0), Decimal(0)),
                PayTier(Decimal(0), Decimal(0), Decimal(0)),
            )
        )
