from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from panelhouse import MarketRules
from panelhouse.functions import dates, symbols
from panelhouse.functions.payloads import decode_records, record_fields
from panelhouse.functions.sql import finite_or_null, is_in, literal, map_lookup
from tests.building import day, make_df, parse_timestamp
from tests.watching import get_physical_plan


def evaluate(spark, expression: str, inputs, data_type: str = "string") -> dict:
    """Evaluate a SQL expression over inputs in column ``x`` and map each input to its result."""
    inputs = list(inputs)
    results = (
        make_df(spark, f"x {data_type}", [(x,) for x in inputs])
        .selectExpr(expression)
        .collect()
    )
    return {x: row[0] for x, row in zip(inputs, results, strict=True)}


def test_decodes_records_from_array_under_first_key(spark):
    expected = {
        '{"z":[{"a":"1"}],"b":[{"a":"2"}],"n":3}': [{"a": "1"}],
        ' {\n"out.\\"block" :\t[ {"a":"\\uc2a4","b":null} , {} ] } ': [
            {"a": "스", "b": None},
            {},
        ],
        '{"":[{"a":7,"b":true}]}': [{"a": "7", "b": "true"}],
        '{"rows":[]}': [],
        '{"r":[{"a":"1"}],"records under the first key":[{"a":"2"}],"r":[]}': [
            {"a": "1"}
        ],
    }
    assert evaluate(spark, decode_records("x"), expected) == expected


def test_decoding_preserves_number_formatting(spark):
    numbers = ["1.50", "1e3", "-0", "-0.10E+02", "0.12345678901234567890123", "9" * 40]
    records = ", ".join(
        f'{{"a": {n}, "b:1":"x\\":2.0", "c":{{"d":3}},"e":[4]}}' for n in numbers
    )
    body = f'{{"rows":[{records}],"ms":7}}'
    assert evaluate(spark, decode_records("x"), [body])[body] == [
        {"a": number, "b:1": 'x":2.0', "c": '{"d":3}', "e": "[4]"} for number in numbers
    ]


def test_decoding_preserves_nested_json_text_at_any_depth(spark):
    values = [
        '[{"x":1}]',
        '{"b":{"c":1},"d":2}',
        "[1.50]",
        '{"e":1E400,"e":-0.0,"":[[],{},null,true]}',
        '["]}\\\\","[{\\" $1 ","\\u00e9 😀"]',
        '{"k":[' * 200 + "0.10" + "]}" * 200,
    ]
    bodies = {
        f'{{"r":[{{"a":{v},"b":2.50}},{{"c":"[","a":{v}}}],"z":[[{v}]]}}': v
        for v in values
    }
    assert evaluate(spark, decode_records("x"), bodies) == {
        body: [{"a": value, "b": "2.50"}, {"c": "[", "a": value}]
        for body, value in bodies.items()
    }
    assert "Python" not in get_physical_plan(
        spark.range(1).selectExpr(decode_records("string(id)"))
    )


def test_decodes_random_nested_records_regardless_of_indentation(spark):
    rng, expected = random.Random(0), {}

    def random_json_value(depth: int):
        size = rng.randrange(4)
        kind = rng.randrange(4 if depth else 2)
        if kind == 0:
            return "".join(rng.choices('[]{}",:\\ \n1-é', k=size))
        if kind == 1:
            return rng.choice([None, True, False, -3, 1e-7, 2.5])
        items = [random_json_value(depth - 1) for _ in range(size)]
        return items if kind == 2 else {f"{{{i}": item for i, item in enumerate(items)}

    def serialize_value(value) -> str | None:
        is_null_or_string = value is None or isinstance(value, str)
        return (
            value
            if is_null_or_string
            else json.dumps(value, ensure_ascii=False, separators=",:")
        )

    for i in range(300):
        records = [
            {name: random_json_value(4) for name in "a1]"[: i % 4]}
            for _ in range(i % 5)
        ]
        indent = i % 3 or None
        body = json.dumps(
            {"r[": records, "s": random_json_value(5)},
            ensure_ascii=False,
            indent=indent,
        )
        expected[body] = [
            {name: serialize_value(x) for name, x in record.items()}
            for record in records
        ]
    assert evaluate(spark, decode_records("x"), expected) == expected


def test_malformed_bodies_decode_to_null(spark):
    # These response bodies are deliberately malformed.
    bodies = [
        "",
        "{}",
        "null",
        "<html>Busy</html>",
        '{"fault":"expired","rows":[]}',
        '{"rows":"[{}]"}',
        '{"rows":{"a":"1"}}',
        '[{"rows":[]}]',
        '{"rows":[{"a":"1"},2]}',
        '{"rows":[null]}',
        '{"rows":[{"a":"1"}',
        '{"rows":[{"a":"1"}],"ms":7',
        '{"rows":[]} trailing',
        '{"rows":[]},{"rows":[]}',
        '{"rows":[]}]',
        '{"r":[{"a":"1"}]},{}]',
        '{"rows":[{"a":01}]}',
        '{"rows":[{"a":1.}]}',
        "{\"rows\":[{'a':'1'}]}",
        '{"rows":[{"a":NaN}]}',
        '{"rows":[{"a":[1 2]}]}',
        '{"rows":[{"a":{"b":[01]}}]}',
        '{"rows":[{"a":[{]}}]}',
        '{"rows":[["a"]]}',
    ]
    for fields in (None, ["a"], []):
        assert evaluate(spark, decode_records("x", fields), bodies) == dict.fromkeys(
            bodies
        )


RECORDS = st.lists(
    st.dictionaries(st.text(), st.none() | st.text(), max_size=3), max_size=3
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    key=st.text(), records=RECORDS, escaped=st.booleans(), indent=st.none() | st.just(1)
)
def test_json_round_trips_and_truncated_bodies_decode_to_null(
    spark, key, records, escaped, indent
):
    body = json.dumps(
        {key: records, key + "!": [{"x": "y"}]}, ensure_ascii=escaped, indent=indent
    )
    truncated_bodies = [body[:length] for length in range(len(body))]
    decoded = evaluate(spark, decode_records("x"), [body, *truncated_bodies])
    assert decoded == {body: records, **dict.fromkeys(truncated_bodies)}


def test_duplicate_field_keeps_last_value(spark):
    body = '{"rows":[{"a":"1","b":"2","a":"3"}]}'
    fields = evaluate(spark, record_fields(f"{decode_records('x')}[0]"), [body])[body]
    assert list(map(tuple, fields)) == [("b", "2"), ("a", "3")]


def test_period_parsing_is_strict(spark):
    expected = {
        "2024": (day("2024-01-01"), day("2024-12-31")),
        "2024-2": (day("2024-02-01"), day("2024-02-29")),
        "2023-02": (day("2023-02-01"), day("2023-02-28")),
        "20240229": (day("2024-02-29"),) * 2,
        "2024-02-29": (day("2024-02-29"),) * 2,
    }
    invalid = [
        None,
        "",
        " 2024",
        "2024\n",
        "202402",
        "2024-13",
        "2023-02-29",
        "2024-2-3",
        "２０２４",
    ]
    expected |= dict.fromkeys(invalid, (None, None))
    bounds_expr = f"struct({dates.period_start('x')}, {dates.period_end('x')})"
    assert evaluate(spark, bounds_expr, expected) == expected


def test_period_keys(spark):
    key_exprs = [
        dates.application_month("x"),
        dates.last_month_key("x", 3),
        dates.last_month_key("x", 12),
        dates.month_key(dates.month_start(f"{dates.month_no('x')} - 4")),
    ]
    expected = {
        day("2023-12-29"): ["2024-01", "2023-12", "2023-12", "2023-08"],
        day("2024-04-01"): ["2024-05", "2024-06", "2024-12", "2023-12"],
    }
    assert (
        evaluate(spark, f"array({', '.join(key_exprs)})", expected, "date") == expected
    )


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    expected = {parse_timestamp("2023-03-12T02:30:10"): "2023-03-12 02:00:00"}
    hour_expr = f"string({dates.hour_start('x')})"
    assert evaluate(spark, hour_expr, expected, "timestamp_ntz") == expected


def test_parses_amounts(spark):
    expected = {"486,000,000,000,000": 486 * 10**12, "007": 7, "9" * 18: 10**18 - 1}
    expected |= dict.fromkeys([None, "", ",", "-", "-5", "1.5", " 1", "1\n", "1" * 19])
    assert evaluate(spark, symbols.parse_amount("x"), expected) == expected


def test_sectors_are_mapped_by_exact_label_before_removing_commas(spark):
    expected = {
        "반도체": "전기전자",
        "반도체 ": "반도체 ",
        "반,도체": "반도체",
        "": "",
        None: None,
    }
    assert (
        evaluate(spark, symbols.harmonise_sector("x", MarketRules()), expected)
        == expected
    )


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "'); --",
        "${spark.app.name}",
        1e-7,
        -3,
        True,
        day("2024-02-29"),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(is_in("id", []), map_lookup("id", {})).first() == (
        False,
        None,
    )


def test_non_finite_numbers_become_null(spark):
    inputs = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert (
        list(evaluate(spark, finite_or_null("x"), inputs, "double").values())
        == [1.5] + [None] * 4
    )
