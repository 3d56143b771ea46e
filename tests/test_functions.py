"""Column function tests using fixed cases and property-based comparisons with Python."""

import json
import math
import sys
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cistern.functions import documents, numbers, text, values
from cistern.functions.bands import Bands, cut_bins, threshold_band
from cistern.functions.dates import epoch_ms_year, utc_date
from cistern.plans.wells import rules
from tests.support import generated, models
from tests.support.data import utc

INF, NAN = math.inf, math.nan
few_examples_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def evaluate(spark):
    def run(func, inputs):
        df = spark.createDataFrame(pa.table({"input": list(inputs)}))
        return [row[0] for row in df.select(func(F.col("input"))).collect()]

    return run


@pytest.fixture(scope="module")
def check(evaluate):
    def run(func, cases):
        assert dict(zip(cases, evaluate(func, cases))) == cases

    return run


def test_clean_string(check):
    valid = {
        "  Old\t Mill ": "Old Mill",
        "a\xa0\x1fb\n": "a b",
        "nan": "nan",
        "na me": "na me",
    }
    check(
        text.clean_string,
        valid | dict.fromkeys([" N/A ", "None", "nA", "NULL\n", "", " ", None]),
    )
    check(text.clean_string, {12: "12"})


@few_examples_settings
@given(
    st.lists(
        st.text(st.characters(categories=["Z", "Cc", "Cf", "Lo", "So"])), min_size=40
    )
)
def test_clean_string_matches_python_whitespace_splitting(evaluate, texts):
    assert evaluate(text.clean_string, texts) == [
        " ".join(t.split()) or None for t in texts
    ]


def test_truncate_counts_code_points_and_strips_trailing_space(check):
    check(
        lambda c: text.truncate(c, 3),
        {"ab cd": "ab", "\N{DROPLET}" * 4: "\N{DROPLET}" * 3},
    )


def test_display_formats(check):
    check(text.format_count, {0: "0", 1234567: "1,234,567"})
    rounding_ties = {Decimal("1234.25"): "1234.2", Decimal("0.35"): "0.4", None: None}
    check(lambda c: text.format_fixed(c, 1), rounding_ties)
    check(
        lambda c: text.format_values("{} of {}", c, F.lit(3)),
        {"{}": "{} of 3", None: None},
    )


def test_clean_float(check):
    valid = {
        " 12 ": 12,
        "1e3": 1000,
        "1_000": 1000,
        ".5": 0.5,
        "5.": 5,
        "-INF": -INF,
        "\t7\xa0": 7,
    }
    invalid = ["nan", "12f", "1d", "0x1p3", "1,5", "1__0", "1_", "", ".", "1 2", None]
    check(numbers.clean_float, valid | dict.fromkeys(invalid))


def test_clean_float_with_bounds_and_default(check):
    cases = {"0": 0, "10": 10, "10.5": -1, "-1e-9": -1, "junk": -1, None: -1}
    check(lambda c: numbers.clean_float(c, default=-1, minimum=0, maximum=10), cases)
    check(lambda c: numbers.clean_float(c, minimum=0), {"inf": INF, "-1": None})


def test_clean_integer(check):
    invalid = dict.fromkeys(["x", "inf", "9223372036854775808", "-1e19"])
    check(numbers.clean_integer, {"3.7": 3, "-3.7": -3, "1e3": 1000} | invalid)


def test_coerce_number(check):
    check(
        numbers.coerce_number, {" +1.5 ": 1.5, "inf": INF, "1_000": None, "NaN": None}
    )


def test_overflows_matches_try_cast(evaluate):
    edge = 999999.995
    doubles = [
        0.0,
        edge,
        -edge,
        math.nextafter(edge, 0),
        math.nextafter(edge, INF),
        INF,
        NAN,
    ]
    failed_casts = evaluate(lambda c: c.try_cast("decimal(8,2)").isNull(), doubles)
    assert (
        evaluate(lambda c: numbers.overflows(c, DecimalType(8, 2)), doubles)
        == failed_casts
    )


@pytest.mark.parametrize("scale, stride", [(2, 1), (2, 20_011), (4, 24_007)])
def test_decimal_cast_rounds_half_away_from_zero(spark, scale, stride):
    unit = Decimal(1).scaleb(-scale)
    lower = (F.col("id") * stride).cast("decimal(12,0)") * unit
    rounded = (
        (lower + unit / 2).cast("string").cast("double").cast(DecimalType(12, scale))
    )
    assert spark.range(400_000).filter(rounded != lower + unit).isEmpty()


def test_epoch_ms_year(check):
    years = {0.0: 1970, -0.5: 1969, -5364662400000.0: 1800, 1924991999999.0: 2030}
    out_of_range = dict.fromkeys([-5364662400001.0, 1924992000000.0, 1e300, -INF, None])
    check(lambda c: epoch_ms_year(c, 1800, 2030), years | out_of_range)


def test_utc_date(check):
    check(utc_date, {utc(2024, 3, 1, 23, 59): date(2024, 3, 1)})
    check(utc_date, {utc(1969, 12, 31, 1): date(1969, 12, 31)})


def test_stored_bands_include_their_lower_edge(check):
    low, medium, high, very_high = rules.STORED_YIELD_BANDS.labels
    cases = {
        -1.0: low,
        9.99: low,
        10.0: medium,
        100.0: high,
        500.0: very_high,
        None: None,
    }
    check(lambda c: threshold_band(c, rules.STORED_YIELD_BANDS), cases)


def test_analysis_bands_include_their_upper_edge(check):
    shallow, medium, _, very_deep, ultra_deep = rules.DEPTH_BANDS.labels
    cases = {
        0.0: None,
        30.0: shallow,
        30.01: medium,
        200.0: very_deep,
        INF: ultra_deep,
        None: None,
    }
    check(lambda c: cut_bins(c, rules.DEPTH_BANDS), cases)


@pytest.mark.parametrize(
    "edges, labels", [((0, 1), ("a",)), ((1, 0), ("a", "b")), ((), ())]
)
def test_invalid_bands_raise_value_error(edges, labels):
    with pytest.raises(ValueError):
        Bands(edges, labels)


def test_infer_scalar(check):
    common = {
        "007": "7|",
        "000": "0|",
        "-5": "-5.0|",
        ".50": "0.5|",
        "12-3": "|12-3",
        "": "|",
    }
    check(
        lambda c: values.infer_scalar(c, strict=True),
        common | {"1e3": "|1e3", "+7": "|+7"},
    )
    check(
        values.infer_scalar, common | {"1e3": "1000.0|", "-nan": "NaN|", "1_0": "10.0|"}
    )


def test_is_truthy_distinguishes_numeric_zero_from_string_zero(check):
    truthy = ["|0", "| ", "0.01|", "-1|", "10|", "NaN|", "true", '["|"]', "|false"]
    falsy = ["|", "0|", "-0.0|", "0e7|", "false", "[]", "{}"]
    check(values.is_truthy, dict.fromkeys(truthy, True) | dict.fromkeys(falsy, False))


@few_examples_settings
@given(st.lists(st.floats(), min_size=200))
def test_floats_use_shortest_round_trip_representation(evaluate, floats):
    floats = [
        *floats,
        1e7,
        1.5e-7,
        -INF,
        INF,
        NAN,
        2e23,
        1e16,
        1e16 - 2,
        1e-4,
        -2.5e-5,
        0.0,
    ]
    floats = [number for number in floats if not 0 < abs(number) < sys.float_info.min]
    formatted = evaluate(lambda c: values.as_text(values.from_double(c)), floats)
    for number, text in zip(floats, formatted):
        assert (repr(float(text)), len(text)) == (repr(number), len(repr(number)))
    assert formatted[-11:] == list(map(repr, floats[-11:]))


def test_infinity_is_staged_as_valid_json(evaluate):
    def normalize_document(document):
        fields = documents.map_values(
            documents.fields_of(document), values.normalize_number
        )
        return documents.to_json_object(fields)

    (text,) = evaluate(normalize_document, ['{"a": 1e999, "b": -1E400}'])
    assert json.loads(text, parse_constant=pytest.fail) == {"a": INF, "b": -INF}


def test_normalize_number_returns_canonical_form(check):
    cases = {
        "1e3|": "1000.0|",
        "1.50|": "1.5|",
        "-0|": "0|",
        "0.10000000000000000001|": "0.1|",
    }
    check(
        values.normalize_number,
        cases | {v: v for v in ("12|", "0.25|", "|1.50", "true")},
    )


def test_fields_preserve_order_type_and_formatting(evaluate):
    document = '{"b": 1.50, "B": "1.50", "a:\\"": -1E3, "n": null}'
    (fields,) = evaluate(documents.fields_of, [document])
    assert fields == [("b", "1.50|"), ("B", "|1.50"), ('a:"', "-1E3|"), ("n", None)]


def test_sanitize_keys_keeps_last_value_on_collision(check):
    def sanitize(document):
        return documents.to_json_object(
            documents.sanitize_keys(documents.fields_of(document))
        )

    check(
        sanitize, {'{"a.b":1,"$c":"x","a_b":null}': '{"_c":"x","a_b":null}', "{}": "{}"}
    )


edge_case_text = st.text(st.sampled_from('"\\|:,{}[] \n-0.eNIa\N{DROPLET}'), max_size=8)
json_values = st.recursive(
    st.none() | st.booleans() | st.integers() | st.floats() | edge_case_text,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(edge_case_text, inner, max_size=3),
    max_leaves=5,
)


@few_examples_settings
@given(
    st.lists(
        st.dictionaries(edge_case_text, json_values, max_size=4),
        min_size=25,
        max_size=25,
    )
)
def test_document_round_trip(evaluate, objects):
    serialized = [json.dumps(o) for o in objects]
    actual = evaluate(
        lambda c: documents.to_json_object(documents.fields_of(c)), serialized
    )
    assert [json.dumps(json.loads(document)) for document in actual] == serialized


def test_large_documents_are_not_truncated(evaluate):
    large_doc = {
        "notes": 'a "quoted", line\n' * 40_000,
        "list": [None] * 40_000,
        "last": 1,
    }
    inputs = [json.dumps(large_doc, separators=(",", ":"))]
    assert (
        evaluate(lambda c: documents.to_json_object(documents.fields_of(c)), inputs)
        == inputs
    )
    assert evaluate(text.clean_string, ["word " * 100_000]) == [
        ("word " * 100_000).strip()
    ]


def test_only_complete_strict_json_is_well_formed(check):
    malformed = [
        "",
        "{",
        '{"a":1}}',
        '{"a":1} x',
        "{'a':1}",
        '{"a":NaN}',
        "[01]",
        "{1:2}",
        None,
    ]
    malformed += [
        doc + suffix for doc in ('{"a":1}', "[]") for suffix in generated.JSON_SUFFIXES
    ]
    cases = dict.fromkeys(['{"a": [1]}', " [] ", "1"], True) | dict.fromkeys(
        malformed, False
    )
    check(documents.is_well_formed, cases)
    check(
        lambda c: documents.parse_strict_json(c, "string")["complete"].isNotNull(),
        cases,
    )


@few_examples_settings
@given(st.randoms(use_true_random=True))
def test_json_validation_matches_python_on_mutated_bodies(check, rng):
    def make_mutated_body():
        body = (
            '{"features": [{"a": [1.5e3, "x\\"y", null]}, {"b": -0, "complete": true}]}'
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.choice([rng.randrange(len(body)), len(body)])
            token = rng.choice(
                [*'{}[],:"\\ 0e-\n', "", "NaN", *generated.JSON_SUFFIXES]
            )
            body = body[:pos] + token + body[pos + rng.randint(0, 1) :]
        return body

    pages = [{"format": "json", "body": make_mutated_body()} for _ in range(500)]
    cases = {
        page["body"]: models.parse_page_records(page) is not None for page in pages
    }
    check(documents.is_well_formed, cases)
    schema = "struct<features array<string>>"
    check(
        lambda c: documents.parse_strict_json(c, schema)["complete"].isNotNull(), cases
    )
