"""Test each rule of the document-to-record transform against a sample batch."""

import json

import pytest

from cistern.plans.wells import audit, transform
from tests.support.compare import collect_sorted_tuples
from tests.support.data import create_df

COMPLETE_ATTRS = {
    "WELL_ID": "A",
    "SOURCETYP": "Borehole",
    "COUNTY": "Ashford",
    "TOWNLAND": "T",
    "HOLEDEPTHM": 30,
    "DTB_M": 4,
    "DRILL_DATE": 962409600000,
    "YIELD_M3D": 100,
    "X": 550000,
    "Y": 600000,
}
BATCH = {
    1: COMPLETE_ATTRS,
    2: {"WELL_ID": " A "},
    3: {"well_id": "a"},
    4: {"WELL_ID": "N/A", "well_id": "B"},
    5: {"WELL_ID": "C", "HOLEDEPTHM": 0, "YIELD_M3D": 0, "DRILL_DATE": 0},
    6: {"WELL_ID": "D", "holedepthm": 0, "YIELD_M3D": "0"},
    7: {"WELL_ID": "E", "YIELD": -1},
    8: {"WELL_ID": "E", "YIELD": 5},
    9: {"WELL_ID": "F", "HOLEDEPTHM": 5001, "DTB_M": 1001},
    10: {"WELL_ID": "G", "X": 1000000, "Y": 5},
    11: {"WELL_ID": "H", "X": -7},
    12: {"WELL_ID": "I"},
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        {"ingest_seq": seq, "attrs": json.dumps(attrs)} for seq, attrs in BATCH.items()
    ]
    rows[-1]["geometry"] = '{"x": 1, "y": 1}'
    return create_df(spark, "well_docs", reversed(rows))


def test_converts_documents_to_records(docs):
    records_df = transform.to_records(transform.get_first_documents(docs))
    flag_columns = ["has_yield_data", "has_depth_data", "has_location_data"]
    value_columns = [
        "well_id",
        "drill_year",
        "yield_category",
        "coord_x",
        "data_completeness_score",
    ]
    assert collect_sorted_tuples(records_df.select(*value_columns, *flag_columns)) == [
        ("A", 2000, "High (100-500 m³/day)", 550000, 100, True, True, True),
        ("C", None, "Unknown", None, 70, False, False, False),
        ("D", None, "Low (<10 m³/day)", None, 70, True, True, False),
        ("F", None, "Unknown", None, 70, False, False, False),
        ("G", None, "Unknown", None, 70, False, False, False),
        ("H", None, "Unknown", -7, 80, False, False, False),
        ("I", None, "Unknown", 1, 90, False, False, True),
        ("a", None, "Unknown", None, 70, False, False, False),
    ]


def test_rejected_documents_include_reason(docs):
    rejected_df = transform.get_rejected_documents(
        docs, transform.get_first_documents(docs)
    )
    assert collect_sorted_tuples(
        rejected_df.select("ingest_seq", "well_id", "reason", "failed_rules")
    ) == [
        (2, "A", "duplicate", None),
        (4, None, "missing_well_id", None),
        (7, "E", "invalid", "yield_m3_day"),
        (8, "E", "duplicate", None),
    ]


def test_transform_stats(docs):
    assert transform.transform_stats(
        transform.get_first_documents(docs)
    ).first().asDict() == {
        "total": 12,
        "valid": 8,
        "missing_well_id": 1,
        "duplicates": 2,
        "validation_errors": 1,
        "missing_county": 8,
        "invalid_depth": 1,
        "invalid_coordinates": 1,
        "has_yield": 3,
        "has_depth": 2,
    }


def test_audit_flags_well_as_lost_when_first_document_is_invalid(docs):
    audit_df = audit.duplicate_well_audit(docs)
    assert collect_sorted_tuples(audit_df.select("well_id", "lost")) == [
        ("A", False),
        ("E", True),
    ]
