"""Generate small input tables by sampling from lists of edge cases.

All data is synthetic, and much of it is intentionally malformed.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from xml.sax.saxutils import escape

from tests.support.data import utc

NAN, INF = float("nan"), float("inf")
NO_BREAK = "\xa0"
EM_SPACE = "\N{EM SPACE}"
NEXT_LINE = "\x85"
BYTE_ORDER_MARK = chr(0xFEFF)
DROPLET = "\N{DROPLET}"
WIDE_A = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"

TEXTS = [
    *(
        "Ashford",
        "ashford",
        "Éske",
        "E\N{COMBINING ACUTE ACCENT}ske",
        DROPLET,
        WIDE_A,
        "Unknown",
    ),
    *(
        "",
        " ",
        "N/A",
        " none ",
        "NULL",
        "nA",
        "nan",
        "0",
        "12",
        "a|b",
        "|",
        "7|",
        "true",
        "[]",
    ),
    *(
        f"{NO_BREAK}Old\t Mill{EM_SPACE}",
        f"x{NEXT_LINE}",
        'say "hi": 1, "b": 2',
        "back\\slash\\",
    ),
    *(
        "t" * 50,
        "t" * 51,
        DROPLET * 50,
        "c" * 101,
        "n" * 254 + " tail",
        "p" * 99 + " q",
        "<&>",
    ),
]
NUMERIC_TEXTS = [
    *(
        "12",
        " 12 ",
        f"\t7{NO_BREAK}",
        "007",
        "0",
        "-5",
        "+7",
        ".5",
        "5.",
        "1e3",
        "1E-2",
        "1_000",
    ),
    *(
        "1__0",
        "_1",
        "1_",
        "12f",
        "0x1A",
        "1,5",
        "1.2.3",
        "12-3",
        ".",
        "-",
        "e5",
        "1e999",
        "12\n",
    ),
    *(
        "inf",
        "-Infinity",
        "+INF",
        "NaN",
        "-nan",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "",
        "N/A",
    ),
]
NUMBERS = [
    *(
        "0",
        "-0",
        "0.0",
        "0e5",
        "1",
        "-1",
        "12",
        "12.0",
        "12.50",
        "1e3",
        "1.005",
        "9.996",
        "10",
    ),
    *(
        "100",
        "500",
        "1000",
        "1000.01",
        "5000",
        "5000.5",
        "550000.12345",
        "1000000",
        "1200000",
    ),
    *(
        "12345678.9",
        "99999999.994",
        "99999999.995",
        "99999999.99995",
        "1e19",
        "0.00001",
        "-0.5",
    ),
    *(
        "962409600000",
        "-5364662400000",
        "-5364662400001",
        "1924991999999",
        "1924992000000",
    ),
    "123456789012345678901234567890",
]
EXTREME_NUMBERS = [
    "1e999",
    "-1e999",
    "2e23",
    "1e16",
    "9999999999999998.0",
    "0.0001",
    "-0.000025",
]
# Suffixes that could extend or close an object or array that a parser wraps around the body.
JSON_SUFFIXES = [',"k":1', ',"complete":true}', ",1", '],"complete":true}', '],"k":[1']
TEXT_KEYS = [
    "SOURCENAM",
    "SOURCETYP",
    "COUNTY",
    "TOWNLAND",
    "ABSTRACTIO",
    "ABSTRACTION",
    "LOCACC",
]
NUMBER_KEYS = ["HOLEDEPTHM", "DTB_M", "DRILL_DATE", "YIELD_M3D", "YIELD", "X", "Y"]
LABELS = [None, "Unknown", "Bore", "bore", "Spring", DROPLET, WIDE_A, ""]
VEHICLE_CSV_HEADER = (
    "vehicle_id,make,model,ev_type,county,model_year,electric_range,modified_at"
)


def generate_tables(seed):
    """Return generated rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "well_feeds": _generate_well_feeds(rng),
        "well_pages": _generate_well_pages(rng),
        "well_docs": _generate_well_docs(rng),
        "well_mart": _generate_well_mart(rng),
        "well_loads": _generate_well_loads(rng),
        "well_extracts": _generate_well_extracts(rng),
        "vehicle_csv_lines": _generate_vehicle_csv_lines(rng),
        "vehicle_changes": _generate_vehicle_changes(rng),
        "vehicle_mart": _generate_vehicle_mart(rng),
        "indicator_pages": _generate_indicator_pages(rng),
        "indicator_values": _generate_indicator_values(rng),
        "vehicle_files": _generate_vehicle_files(rng),
    }


def _random_timestamp(rng):
    return utc(2024, 3, 1) + timedelta(hours=11 * rng.randrange(8))


def _add_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_well_id(rng):
    base_id = f"W{rng.randrange(500)}"
    oversized_id = "k" * 99 + rng.choice(" ab") + base_id
    return rng.choice([base_id] * 12 + [f" {base_id}\t", "PENDING", oversized_id])


def _random_json_fields(rng):
    """Return random (field name, JSON literal) pairs."""

    def random_literal(texts, number_probability):
        if rng.random() < number_probability:
            return rng.choice(NUMBERS)
        return json.dumps(rng.choice([None, *texts]), ensure_ascii=rng.random() < 0.5)

    fields = {"WELL_ID": random_literal(TEXTS, 0.3)} if rng.random() < 0.2 else {}
    fields.setdefault(
        rng.choice(["WELL_ID", "Well_ID", "well_id"]), json.dumps(_random_well_id(rng))
    )
    for key in [*TEXT_KEYS, *NUMBER_KEYS, "TYPE"]:
        for field_name in (key, key.lower()):
            if rng.random() < 0.4:
                is_numeric = key in NUMBER_KEYS
                fields[field_name] = random_literal(
                    *((NUMERIC_TEXTS, 0.7) if is_numeric else (TEXTS, 0.1))
                )
    return rng.sample(list(fields.items()), len(fields))


def _render_json_object(rng, fields):
    colon, comma = rng.choice([(":", ","), (" : ", ",\n ")])
    return (
        "{" + comma.join(json.dumps(key) + colon + value for key, value in fields) + "}"
    )


def _random_point(rng):
    return [
        (axis, rng.choice([*NUMBERS, "null", '"east"', '" 5 "', '"NaN"']))
        for axis in "xy"
    ]


def _generate_well_docs(rng):
    edge_case_fields = [[], [], [('a "quoted": 1, key', "1")], [("", '""')]]
    return [
        {
            "ingest_seq": seq,
            "feed": f"feed-{rng.randrange(6)}",
            "attrs": _render_json_object(
                rng,
                (
                    _random_json_fields(rng) + rng.choice(edge_case_fields)
                    if seq % 97
                    else []
                ),
            ),
            "geometry": rng.choice(
                [None, "{}", _render_json_object(rng, _random_point(rng))]
            ),
            "fetched_at": _random_timestamp(rng),
            "source": "register",
        }
        for seq in rng.sample(range(-100, 5000), 900)
    ]


def _generate_well_feeds(rng):
    return [
        {
            "feed": f"feed-{feed_no}",
            "source": f"publisher {feed_no}",
            "source_url": rng.choice([None, "https://wells.example"]),
            "started_at": _random_timestamp(rng),
            "declared_count": rng.choice([None, 0, 25]),
        }
        for feed_no in range(3, 44)
    ]


def _random_page_fields(rng):
    extra_fields = [
        [],
        [],
        [("DTB.M", "3"), ("A.B", "1"), ("A_B", "null")],
        [("R", "1"), ("R", '"2"')],
    ]
    extra_fields += [[("TOWNLAND", rng.choice(EXTREME_NUMBERS))]]
    return _random_json_fields(rng) + rng.choice(extra_fields)


def _render_xml_children(rng, fields, prefix=""):
    def render_child(key, literal):
        text = json.loads(literal, parse_int=str, parse_float=str) or ""
        content = rng.choice(
            [escape(text)] * 5 + [f"<![CDATA[{text}]]>", f"{escape(text)}<i/>z"]
        )
        return f"<{prefix}{key}>{content}</{prefix}{key}>"

    return "".join(render_child(*field) for field in fields)


def _random_xml_body(rng, record_count):
    def random_feature():
        fields = _render_xml_children(rng, _random_page_fields(rng))
        point = _render_xml_children(rng, _random_point(rng))
        return rng.choice(
            [
                f"<Feature><Attributes>{fields}</Attributes><Geometry>{point}</Geometry></Feature>",
                f"<Feature/><Feature id='1'>\n<attributes>{fields}</attributes></Feature>",
                f"<Feature><Shape><Geometry>{point}</Geometry></Shape></Feature>",
                "<Feature><Attributes/><geometry><x>1</x><y/></geometry></Feature>",
                f"<w:Feature>{_render_xml_children(rng, _random_page_fields(rng), 'w:')}</w:Feature>",
            ]
        )

    if rng.random() < 0.25:
        rows = (
            _render_xml_children(rng, _random_page_fields(rng))
            for _ in range(record_count)
        )
        return (
            f"<dump xmlns='urn:x'>{''.join(f'<row>{row}</row>' for row in rows)}</dump>"
        )
    features = "".join(random_feature() for _ in range(record_count))
    return (
        "<?xml version='1.0' encoding='ISO-8859-1'?><!-- <Feature> -->"
        f"<FeatureSet xmlns:w='urn:w'><Features>{features}</Features></FeatureSet>"
    )


def _random_json_body(rng, record_count, geojson):
    def random_feature():
        other_type_fields = [
            ("$n", '{"k": ["a", ":1", -2.50]}'),
            ("ok", "true"),
            ("l", "[]"),
        ]
        extra_fields = rng.choice([[], other_type_fields])
        fields = rng.choice(
            [_render_json_object(rng, _random_page_fields(rng) + extra_fields)] * 9
            + ["null", "{}", "[1]"]
        )
        x, y = (literal for _, literal in _random_point(rng))
        geometries = [
            f'{{"type": "Point", "coordinates": [{x}, {y}, 3]}}',
            f'{{"type": "Point", "coordinates": [{x}]}}',
            f'{{"type": "MultiPoint", "coordinates": [[{x}, {y}]]}}',
        ]
        geometry = rng.choice(
            [
                "null",
                "{}",
                *(
                    geometries
                    if geojson
                    else [_render_json_object(rng, _random_point(rng))]
                ),
            ]
        )
        section = "properties" if geojson else "attributes"
        feature = _render_json_object(rng, [(section, fields), ("geometry", geometry)])
        malformed_features = ["{}", "null", "5", json.dumps('{"attributes": {"a": 1}}')]
        return rng.choice([feature] * 20 + malformed_features)

    return f'{{"tags": ["a", ":1"], "features": [{", ".join(random_feature() for _ in range(record_count))}]}}'


def _generate_well_pages(rng):
    def random_body(page_format, page_size):
        record_count = rng.choice([page_size] * 12 + [0, page_size - 1, page_size + 1])
        if page_format == "xml":
            body, error_body = (
                _random_xml_body(rng, record_count),
                "<e><code>4</code><m>no</m><d/></e>",
            )
        else:
            body, error_body = (
                _random_json_body(rng, record_count, page_format == "geojson"),
                '{"features": 3}',
            )
        invalid_bodies = [
            None,
            "",
            body[:-1],
            body[: len(body) // 2],
            body + "}",
            "[1]",
            error_body,
        ]
        return rng.choice(
            [body] * 80 + invalid_bodies + [body + suffix for suffix in JSON_SUFFIXES]
        )

    pages = []
    for feed_no in range(40):
        for page_format in rng.sample(["xml", "json", "geojson"], rng.randint(1, 3)):
            page_size = rng.randint(2, 5)
            for page_index in range(rng.randint(1, 7)):
                page = {
                    "feed": f"feed-{feed_no}",
                    "format": page_format,
                    "page_size": page_size,
                }
                page |= {
                    "page_offset": page_index * page_size,
                    "landed_at": _random_timestamp(rng),
                }
                attempts = rng.choice([1] * 15 + [0, 2, 2])
                pages += [
                    page | {"body": random_body(page_format, page_size)}
                    for _ in range(attempts)
                ]
    return [
        page | {"page_id": 3 * n}
        for n, page in enumerate(rng.sample(pages, len(pages)))
    ]


def _random_well_record(rng, random_measure):
    flag_cols = ("has_yield_data", "has_depth_data", "has_location_data")
    label_cols = (
        "source_name",
        "source_type",
        "townland",
        "yield_category",
        "abstraction_purpose",
    )
    measure_cols = (
        "hole_depth_m",
        "depth_to_bedrock_m",
        "yield_m3_day",
        "coord_x",
        "coord_y",
    )
    return {
        **{name: rng.choice([True, True, False, None]) for name in flag_cols},
        **{name: rng.choice(LABELS) for name in label_cols},
        **{name: random_measure() for name in measure_cols},
        "county": rng.choice(
            [*LABELS, "Large", "Large", "Large", f"C{rng.randrange(20)}"]
        ),
        "drill_year": rng.choice([None, 1990, 1991, 1992, 1995]),
        "data_completeness_score": rng.choice([None, 70, 73, 85, 100]),
    }


def _generate_well_mart(rng):
    def random_measure():
        sample = round(rng.lognormvariate(3, 1.2), 2)
        value = rng.choice(
            [sample] * 14 + [None, 0, 0, -4, 30, 30.01, 60, 200, 12.25, 1234.35]
        )
        return None if value is None else Decimal(str(value))

    rows = [_random_well_record(rng, random_measure) for _ in range(330)]
    rows += [{"source_type": "No depths", "county": "No measures"} for _ in range(3)]
    rows += [{"source_type": "Level", "hole_depth_m": Decimal("0.1")} for _ in range(7)]
    rows += [
        {"source_type": "Low", "hole_depth_m": Decimal(d)}
        for d in (1, 90, 91, 92, 93, 94)
    ]
    return [row | {"id": 7 * n - 20, "well_id": f"W{n}"} for n, row in enumerate(rows)]


def _generate_well_loads(rng):
    valid_values = [
        None,
        0.0,
        1.005,
        2.675,
        -1.005,
        9.996,
        0.00005,
        1e-7,
        999999.994,
        12.34565,
    ]
    out_of_range_values = [
        NAN,
        INF,
        -INF,
        999999.995,
        99999999.995,
        -99999999.99995,
        1e300,
    ]
    rows = [
        _random_well_record(
            rng, lambda: rng.choice(valid_values * 20 + out_of_range_values)
        )
        | {
            "record_seq": seq,
            "run_at": datetime(2024, 3, rng.choice([3, 10, 17]), 2, 30),
            "well_id": f"W{rng.randrange(250, 450)}",
        }
        for seq in range(300)
    ]
    rejected_run_record = {
        "run_at": datetime(2024, 3, 5),
        "well_id": "W1",
        "coord_x": NAN,
    }
    return _add_duplicates(rng, [*rows, rejected_run_record | {"record_seq": 300}])


def _generate_well_extracts(rng):
    measure_cols = ("hole_depth_m", "yield_m3_day", "data_completeness_score")
    rows = [
        {name: rng.choice([None, *NUMBERS, *NUMERIC_TEXTS]) for name in measure_cols}
        | {name: rng.choice(LABELS) for name in ("well_id", "county", "source_type")}
        | {
            name: rng.choice([None, NAN, 0.0, 53.5])
            for name in ("latitude", "longitude")
        }
        for _ in range(300)
    ]
    return _add_duplicates(rng, rows)


def _generate_vehicle_csv_lines(rng):
    texts = [
        "V1",
        " padded ",
        "",
        "a,b",
        'a "b"',
        '"',
        '""',
        ',"',
        "back\\",
        "#x",
        DROPLET,
        "null",
    ]
    years = ["2020"] * 12 + ["", "-1", "+7", "2020.0", " 2020", "MY20", "2147483648"]
    ranges = ["220"] * 12 + ["", "0", "-3.5", ".5", "n/a", "12f", "NaN", "inf", "1 "]
    ranges += ["1e999", "2E2"]
    timestamps = ["2024-03-01T02:00:00Z"] * 12 + [
        "",
        "2024-02-29T23:59:59Z",
        "2023-02-29T00:00:00Z",
    ]
    timestamps += [
        "2024-03-01T24:00:00Z",
        "2024-03-01T02:00:60Z",
        "2024-03-01 02:00:00",
        "2024-03-01",
    ]

    def render_csv_field(text):
        must_quote = "," in text or text.startswith('"')
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.3
            else text
        )

    def random_line():
        line = ",".join(
            render_csv_field(rng.choice(pool))
            for pool in [texts] * 5 + [years, ranges, timestamps]
        )
        edge_cases = [
            "",
            " ",
            VEHICLE_CSV_HEADER,
            BYTE_ORDER_MARK + VEHICLE_CSV_HEADER,
            ",,,,,,,",
            line + ",",
            line[:-1],
        ]
        return rng.choice([line] * 25 + edge_cases + [line[: rng.randrange(len(line))]])

    return [
        {
            "line_id": n,
            "file_name": f"f{n % 7}.csv",
            "line_no": n // 7 + 1,
            "line_text": random_line(),
        }
        for n in range(700)
    ]


def _generate_vehicle_files(rng):
    def random_line(day):
        modified_at = f"2024-03-{day + rng.randint(-2, 1):02}T00:00:00Z"
        model = rng.choice(
            [f"M{rng.randrange(99)}"] * 9 + ['"two\nlines"', f"a{NEXT_LINE}\fb"]
        )
        electric_range = rng.choice([str(rng.randrange(300))] * 6 + ["", "-1", "1e999"])
        fields = [
            f" V{rng.randrange(60, 120)}",
            "",
            model,
            "",
            "",
            "2023",
            electric_range,
            modified_at,
        ]
        return rng.choice(
            [",".join(fields)] * 12
            + [",".join([*fields[:-1], ""]), "", VEHICLE_CSV_HEADER]
        )

    def random_body(day):
        text = "".join(
            random_line(day) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(30)
        )
        return rng.choice(
            [text, text, text.rstrip(), text[:-9], BYTE_ORDER_MARK + text]
        )

    days = [4, 4, 4, 6, 6, 6, 4, 8, 8]
    rows = [
        {"landed_at": utc(2024, 3, d, rng.choice([0, 23])), "body": random_body(d)}
        for d in days
    ]
    rows += [
        {"landed_at": utc(2024, 3, 5), "body": empty_body} for empty_body in (None, "")
    ]
    return [row | {"file_id": 3 * n - 4} for n, row in enumerate(rows)]


def _random_vehicle(rng):
    return {
        **{name: rng.choice(LABELS) for name in ("make", "model", "ev_type", "county")},
        "model_year": rng.choice([2011, 2017, 2018, 2019, 2021, 2023]),
        "electric_range": rng.choice(
            [None, 0.0, 84.0, 84.0, 210.5, 272.0, -1.0, NAN, INF]
        ),
        "modified_at": _random_timestamp(rng),
    }


def _generate_vehicle_mart(rng):
    rows = [_random_vehicle(rng) | {"vehicle_id": f"V{n}"} for n in range(80)]
    return [
        row | {"modified_at": row["modified_at"] - timedelta(hours=22)} for row in rows
    ]


def _generate_vehicle_changes(rng):
    def random_change(change_id):
        base_id = f"V{rng.randrange(40, 140)}"
        edge_case_ids = [f" {base_id} ", f"\t{base_id}", base_id.lower(), " ", None]
        vehicle_id = rng.choice([base_id] * 9 + edge_case_ids)
        null_overrides = rng.choice(
            [{}] * 12 + [{"model_year": None}, {"modified_at": None}]
        )
        metadata = {
            "change_id": change_id,
            "vehicle_id": vehicle_id,
            "staged_at": _random_timestamp(rng),
        }
        return _random_vehicle(rng) | metadata | null_overrides

    return _add_duplicates(rng, [random_change(n) for n in range(400)])


def _generate_indicator_pages(rng):
    def random_entry():
        fields = {
            "indicator": rng.choice(
                [{"id": "GDP.TOTAL"}, {"id": "POP.TOTAL"}] * 5 + [{}, "text"]
            ),
            "country": rng.choice(
                [{"id": c, "value": f' "{c}" '} for c in "ABCDE"] + [None, {}]
            ),
            "date": rng.choice(
                ["2015", "2016", "2023"] * 3 + ["2021Q3", "", " 2020", None, 2019]
            ),
            "value": rng.choice(
                [rng.random()] * 9 + [0, 1e21, None, "-12.5", "..", "", "NaN", True]
            ),
        }
        return rng.choice([fields] * 20 + [{}, None, 7])

    def random_body():
        body = json.dumps(
            [{"page": 1}, [random_entry() for _ in range(rng.randrange(9))]]
        )
        invalid_bodies = [
            '[{"message": "no"}]',
            "[{}, null]",
            '[{}, "[1]"]',
            "[{}, {}]",
            "{}",
        ]
        invalid_bodies += [body + suffix for suffix in JSON_SUFFIXES]
        return rng.choice(
            [body] * 20 + [None, "", body[:-1], body[:-9], body + "]", *invalid_bodies]
        )

    return [
        {"response_id": n, "request_id": n, "page_no": 1}
        | {"fetched_at": _random_timestamp(rng), "body": random_body()}
        for n in range(80)
    ]


def _generate_indicator_values(rng):
    def random_observation(obs_id):
        indicator = rng.choice(
            ["GDP.TOTAL", "POP.TOTAL"] * 3 + ["gdp.total", "LEVEL", "", None]
        )
        value = rng.choice([rng.uniform(-5, 50) * 1e9] * 12 + [0.0, None, NAN, INF])
        return {
            "obs_id": obs_id,
            "country": rng.choice([*"ABCDEF", "a", " A", "", None]),
            "indicator": indicator,
            "year": rng.choice([2014, 2015, 2016, 2018, 2023, 2024, None]),
            "value": 0.1 if indicator == "LEVEL" else value,
            "fetched_at": _random_timestamp(rng),
        }

    return _add_duplicates(rng, [random_observation(n) for n in range(700)])
