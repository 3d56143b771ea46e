"""Slow, row-by-row reference implementations of staging, using standard library parsers."""

import csv
import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, takewhile
from xml.dom import minidom
from xml.parsers.expat import ExpatError

VEHICLE_FIELDS = (
    "vehicle_id,make,model,ev_type,county,model_year,electric_range,modified_at"
)


@dataclass
class Record:
    number: int
    layout: str
    attributes: dict
    geometry: dict

    def field_rows(self):
        """Yield a (section, field, kind, text, number) tuple for each field."""
        for section in ("attributes", "geometry"):
            for name, value in getattr(self, section).items():
                kind_by_type = {
                    str: "text",
                    int: "int",
                    float: "float",
                    type(None): "null",
                }
                kind = kind_by_type.get(type(value), "other")
                number = (
                    float(value)
                    if kind in ("int", "float") and value == value
                    else None
                )
                yield section, name, kind, value if kind == "text" else None, number

    def sanitized(self):
        sanitized_attrs = {
            re.sub(r"[.$]", "_", name): value for name, value in self.attributes.items()
        }
        return Record(self.number, self.layout, sanitized_attrs, self.geometry)


def parse_page_records(page):
    """Return the records in a page, or None if parsing fails."""
    try:
        if page["format"] == "xml":
            return _parse_xml_records(minidom.parseString(page["body"] or ""))
        return _parse_json_records(_parse_strict_json(page["body"]), page["format"])
    except (ExpatError, ValueError):
        return None


def _parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    return json.loads(text or "", parse_constant=reject_constant)


def _get_field_or_empty(obj, name, expected_type):
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def _parse_json_records(document, page_format):
    records = []
    for record_no, feature in enumerate(
        _get_field_or_empty(document, "features", list)
    ):
        geometry = _get_field_or_empty(feature, "geometry", dict)
        if page_format == "geojson":
            coords = [
                c
                for c in _get_field_or_empty(geometry, "coordinates", list)[:2]
                if type(c) in (int, float)
            ]
            is_point = geometry.get("type") == "Point" and len(coords) == 2
            geometry = dict(zip("xy", coords)) if is_point else {}
        section = "properties" if page_format == "geojson" else "attributes"
        records.append(
            Record(
                record_no,
                page_format,
                _get_field_or_empty(feature, section, dict),
                geometry,
            )
        )
    return records


def _get_child_elements(node):
    return [child for child in node.childNodes if child.nodeType == child.ELEMENT_NODE]


def _iter_child_texts(node):
    for child in _get_child_elements(node):
        leading_nodes = takewhile(
            lambda part: part.nodeType != part.ELEMENT_NODE, child.childNodes
        )
        yield child.localName, "".join(part.data for part in leading_nodes)


def _parse_float_or_text(text):
    try:
        return float(text) if text.strip().isascii() else text
    except ValueError:
        return text


def _coerce_value(text, strict):
    if re.fullmatch("[0-9]+", text):
        return int(text)
    return (
        text
        if strict and not re.fullmatch("-?[0-9.]+", text)
        else _parse_float_or_text(text)
    )


def _parse_fields_leniently(node):
    return {
        name: _coerce_value(text.strip(), False)
        for name, text in _iter_child_texts(node)
        if text.strip()
    }


def _find_section(feature, name):
    """Return (tag, text) pairs for the children of the first descendant called ``name``.

    Fall back to the lowercase name if that element is missing or has no child elements.
    """
    for tag_name in (name, name.lower()):
        for element in feature.getElementsByTagNameNS("*", tag_name)[:1]:
            if children := list(_iter_child_texts(element)):
                return children
    return []


def _parse_xml_records(document):
    records = []
    for record_no, feature in enumerate(
        document.getElementsByTagNameNS("*", "Feature")
    ):
        attributes, geometry = _find_section(feature, "Attributes"), _find_section(
            feature, "Geometry"
        )
        record = Record(
            record_no,
            "structured",
            {
                name: _coerce_value(text.strip(), True) if text else None
                for name, text in attributes
            },
            {name: _parse_float_or_text(text) for name, text in geometry if text},
        )
        if not any(record.field_rows()):
            record = Record(record_no, "flat", _parse_fields_leniently(feature), {})
        if any(record.field_rows()):
            records.append(record)
    candidate_nodes = [
        node
        for node in document.getElementsByTagName("*")
        if len(_get_child_elements(node)) > 2
    ]
    rows = [
        fields
        for fields in map(_parse_fields_leniently, candidate_nodes)
        if len(fields) > 1
    ]
    return records or [
        Record(record_no, "discovered", row, {}) for record_no, row in enumerate(rows)
    ]


def simulate_pagination(pages):
    """Return (stop offset, stop reason, retained records by offset) for each feed and format."""
    downloads = defaultdict(dict)
    for page in sorted(pages, key=lambda page: page["page_id"]):
        downloads[page["feed"], page["format"], page["page_size"]][
            page["page_offset"]
        ] = page
    pagination = {}
    for (feed, page_format, page_size), pages_by_offset in downloads.items():
        records_by_offset = {}
        for offset in count(0, page_size):
            records = (
                parse_page_records(pages_by_offset[offset])
                if offset in pages_by_offset
                else None
            )
            if records:
                records_by_offset[offset] = records
            if not records or len(records) < page_size:
                break
        if records is None:
            stop_reason = "failed" if offset in pages_by_offset else "missing"
        else:
            stop_reason = "short" if records else "empty"
        pagination[feed, page_format] = offset, stop_reason, records_by_offset
    return pagination


def count_retained_records(pagination, feed, page_format):
    *_, records_by_offset = pagination.get((feed, page_format), ({},))
    return sum(map(len, records_by_offset.values()))


def expected_staged_records(pages, geojson=False):
    """Yield (feed, offset, format, record) for each staged document, in ingestion order."""
    pagination = simulate_pagination(pages)
    for (feed, page_format), (_, _, records_by_offset) in sorted(pagination.items()):
        selected_format = (
            "xml" if count_retained_records(pagination, feed, "xml") >= 10 else "json"
        )
        if page_format == ("geojson" if geojson else selected_format):
            for offset, records in records_by_offset.items():
                yield from (
                    (feed, offset, page_format, record.sanitized())
                    for record in records
                )


def expected_staged_documents(pages, with_geojson=False):
    """Return the staged records as ``well_docs`` rows, with ``source`` set to the page format."""
    records = [
        *expected_staged_records(pages),
        *expected_staged_records(pages if with_geojson else [], geojson=True),
    ]
    records.sort(key=lambda record: record[0])

    def render_literal(value):
        if isinstance(value, float) and math.isfinite(value):
            return repr(value)
        return json.dumps(
            str(value) if isinstance(value, (float, list, dict, bool)) else value
        )

    def render_json_object(fields):
        return (
            "{"
            + ",".join(
                f"{json.dumps(k)}:{render_literal(v)}" for k, v in fields.items()
            )
            + "}"
        )

    return [
        {
            "ingest_seq": seq,
            "feed": feed,
            "attrs": render_json_object(record.attributes),
            "geometry": render_json_object(record.geometry),
            "source": page_format,
        }
        for seq, (feed, _, page_format, record) in enumerate(records)
    ]


def parse_vehicle_line(text):
    """Parse a CSV line into (status, fields by name); skipped or corrupt lines get None as fields."""
    if text.removeprefix(chr(0xFEFF)) in ("", VEHICLE_FIELDS):
        return "skipped", None
    try:
        *labels, year, electric_range, timestamp = (
            f or None for f in next(csv.reader([text], strict=True))
        )
        if not re.fullmatch("[-+.0-9eE]*", (year or "") + (electric_range or "")):
            return "corrupt", None
        if year and not -(2**31) <= int(year) < 2**31:
            return "corrupt", None
        modified_at = timestamp and datetime.strptime(
            timestamp, "%Y-%m-%dT%H:%M:%SZ"
        ).replace(tzinfo=UTC)
        fields = [
            *labels,
            year and int(year),
            electric_range and float(electric_range),
            modified_at,
        ]
        return "sound", dict(zip(VEHICLE_FIELDS.split(","), fields, strict=True))
    except (csv.Error, ValueError):
        return "corrupt", None


def split_files_into_lines(files):
    """Split ``vehicle_files`` rows into ``vehicle_csv_lines`` rows."""
    lines = [
        {
            "file_name": f"vehicles_{file['file_id']}.csv",
            "line_no": line_no,
            "line_text": text,
        }
        for file in sorted(files, key=lambda file: file["file_id"])
        for line_no, text in enumerate(
            re.split("\r\n|\r|\n", (file["body"] or "").removeprefix(chr(0xFEFF))), 1
        )
    ]
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def expected_delivery_log(files, initial_mart):
    """Return the log rows expected from incrementally loading each day's files into the mart."""
    mart, log = {vehicle["vehicle_id"]: vehicle for vehicle in initial_mart}, []

    def get_watermark():
        return max((vehicle["modified_at"] for vehicle in mart.values()), default=None)

    def is_valid(row):
        has_required_fields = row["vehicle_id"] and None not in (
            row["model_year"],
            row["modified_at"],
        )
        return has_required_fields and 0 <= (row["electric_range"] or 0) < math.inf

    for day in sorted({file["landed_at"].date() for file in files}):
        day_files, watermark = [
            file for file in files if file["landed_at"].date() == day
        ], get_watermark()
        parsed = filter(
            None,
            (
                parse_vehicle_line(line["line_text"])[1]
                for line in split_files_into_lines(day_files)
            ),
        )
        staged = [
            row | {"vehicle_id": (row["vehicle_id"] or "").strip(" ")} for row in parsed
        ]
        changes = [
            row
            for row in staged
            if not watermark or (row["modified_at"] or watermark) >= watermark
        ]
        valid = sorted(filter(is_valid, changes), key=lambda row: row["modified_at"])
        latest_by_id = {row["vehicle_id"]: row for row in valid}
        upsert_counts = len(latest_by_id.keys() - mart), len(latest_by_id.keys() & mart)
        mart |= latest_by_id
        ranges = [v["electric_range"] or 0 for v in mart.values()]
        known_ranges = [miles for miles in ranges if 0 < miles < math.inf]
        counts = (
            len(day_files),
            len(staged),
            len(staged) - len(changes),
            len(changes) - len(valid),
            *upsert_counts,
        )
        log.append(
            (
                day,
                *counts,
                len(mart),
                get_watermark(),
                sum(known_ranges) / len(known_ranges) if known_ranges else None,
            )
        )
    return log


def parse_indicator_response(response):
    """Return the staged rows for a response, or None if its JSON or structure is invalid."""
    try:
        document = _parse_strict_json(response["body"])
    except ValueError:
        return None
    if not (
        isinstance(document, list)
        and len(document) > 1
        and isinstance(document[1], list)
    ):
        return None
    rows = []
    for record_no, entry in enumerate(document[1]):
        entry = entry if isinstance(entry, dict) else {}
        date = str(entry.get("date"))
        value = entry.get("value")
        is_numeric = type(value) in (int, float) or re.fullmatch(
            r"-?\d+(\.\d+)?", str(value)
        )
        rows.append(
            {
                "response_id": response["response_id"],
                "record_no": record_no,
                "country": _get_field_or_empty(entry, "country", dict).get("id"),
                "country_name": _get_field_or_empty(entry, "country", dict).get(
                    "value"
                ),
                "indicator": _get_field_or_empty(entry, "indicator", dict).get("id"),
                "year": int(date) if re.fullmatch("[0-9]{4}", date) else None,
                "value": float(value) if is_numeric else None,
                "fetched_at": response["fetched_at"],
            }
        )
    return rows
