import base64
import csv
import io
import re
from collections import Counter
from datetime import date
from decimal import Decimal
from statistics import fmean

import pyarrow.parquet as pq

from tests.brute_force.common import group_by, try_parse_json, drop_nulls

FEEDBACK_TYPES = {
    "feedback_id": str,
    "campaign_code": str,
    "customer_id": str,
    "rating": int,
    "comment": str,
}


def list_origin_files(tables, folder, suffix):
    pattern = re.escape(folder) + "/[^/]*" + re.escape(suffix)
    return [
        file
        for path, file in tables.store("origin").items()
        if file["object_type"] == "FILE" and re.fullmatch(pattern, path)
    ]


def list_fetched_files(tables, folder, suffix):
    return [
        file
        for file in list_origin_files(tables, folder, suffix)
        if file["http_status"] == 200
    ]


def lines(content, skip=0):
    text = (content or "").removeprefix("\ufeff")
    return [line for line in re.split("\r?\n", text)[skip:] if line]


def parse_spend_record(line):
    try:
        spend_id, code, spend_date, amount, note = [
            field or None for field in next(csv.reader([line]))
        ]
        spend_date, amount = spend_date and date.fromisoformat(
            spend_date
        ), amount and Decimal(amount).quantize(Decimal("0.01"))
    except (ValueError, ArithmeticError):
        return None
    return (
        (spend_id, code, spend_date, amount, note)
        if abs(amount or 0) < 10**10
        else None
    )


def parse_feedback_record(line):
    record = try_parse_json(line)
    if not isinstance(record, dict):
        return None
    device = record.get("device")
    if any(
        type(record.get(field)) not in (expected_type, type(None))
        for field, expected_type in {**FEEDBACK_TYPES, "device": dict}.items()
    ):
        return None
    if abs(record.get("rating") or 0) >= 2**31 or not isinstance(
        (device or {}).get("os"), str | None
    ):
        return None
    return *map(record.get, FEEDBACK_TYPES), (
        None if device is None else (device.get("os"),)
    )


def read_spend_records(tables):
    files = list_fetched_files(tables, "marketing/spend", ".csv")
    return [
        (f["file_path"], line, parse_spend_record(line))
        for f in files
        for line in lines(f["content"], 1)
    ]


def read_feedback_records(tables):
    files = list_fetched_files(tables, "marketing/feedback", ".json")
    return [
        (f["file_path"], line, parse_feedback_record(line))
        for f in files
        for line in lines(f["content"])
    ]


def scan_csv_folder(tables):
    yield from (
        (path, *record) for path, _, record in read_spend_records(tables) if record
    )


def scan_json_folder(tables):
    for path, line, record in read_feedback_records(tables):
        yield (
            (path, *record[:5], record[5] and record[5][0], None)
            if record
            else (path, *[None] * 6, line)
        )


def load_data_folders(tables):
    for name, suffix, records in (
        ("spend", ".csv", read_spend_records(tables)),
        ("feedback", ".json", read_feedback_records(tables)),
    ):
        valid_count = sum(record is not None for _, _, record in records)
        yield name, len(
            list_fetched_files(tables, f"marketing/{name}", suffix)
        ), valid_count, len(records) - valid_count


def resolve_landed_file(file, mirror):
    mirror_file = mirror.get(file["file_path"], {"http_status": 404})
    source_file = file if mirror_file["http_status"] == 404 else mirror_file
    return source_file if source_file["http_status"] == 200 else None


def land_then_table(tables):
    origin_files = list_origin_files(tables, "marketing/feedback", ".json")
    records = []
    for file in drop_nulls(
        [resolve_landed_file(file, tables.store("mirror")) for file in origin_files]
    ):
        records += drop_nulls(
            [parse_feedback_record(line) for line in lines(file["content"])]
        )
    for code, group in group_by(records, lambda record: record[1]).items():
        ratings = drop_nulls([record[3] for record in group])
        yield code, len(group), len(ratings), fmean(ratings) if ratings else None


def campaign_spend_feedback(tables):
    spend, feedback = (
        group_by(
            {r for _, _, r in records if r and r[1] is not None},
            lambda record: record[1],
        )
        for records in (read_spend_records(tables), read_feedback_records(tables))
    )
    clicks = [
        e
        for e in tables.mail_events
        if (e["event_type"] or "").strip(" ").lower() == "click"
    ]
    for campaign_id, code in {
        (c["campaign_id"], c["campaign_code"]) for c in tables.raw_campaigns
    }:
        total_spend = sum(
            drop_nulls([record[3] for record in spend[code]]), Decimal("0.00")
        )
        ratings = drop_nulls([record[3] for record in feedback[code]])
        unique_clicks = len(
            {e["customer_id"] for e in clicks if e["campaign_id"] == campaign_id}
            - {None}
        )
        mean_rating = fmean(ratings) if ratings else None
        cost_per_click = float(total_spend) / unique_clicks if unique_clicks else None
        yield campaign_id, total_spend, len(
            feedback[code]
        ), mean_rating, unique_clicks, cost_per_click


def is_valid_untyped_record(line, content, file_format):
    if file_format == "json":
        return isinstance(try_parse_json(line), dict)
    header, fields = csv.reader([content.splitlines()[0] or '""', line])
    return len(fields) == len(header) == len(set(header))


def get_demo_data_sets(demo):
    return {
        (spec["source_folder"], spec["source_format"])
        for spec in drop_nulls(demo["data_folders"])
        if spec["target_table_name"] or spec["target_volume_folder"]
        if spec["source_folder"] and spec["source_format"] in ("csv", "json")
    }


def validate_records(file, file_format):
    """Return a validity flag for each record in a file."""
    if file_format != "parquet":
        records = lines(file.get("content"), skip=int(file_format == "csv"))
        return [
            is_valid_untyped_record(line, file["content"], file_format)
            for line in records
        ]
    if not (content := file.get("content_base64") or file.get("content")):
        return []
    try:
        return [True] * len(
            pq.ParquetFile(io.BytesIO(base64.b64decode(content))).read()
        )
    except (ValueError, OSError):
        return [False]


def count_valid_and_invalid(files, file_format):
    valid_flags = [
        is_valid
        for file in drop_nulls(files)
        for is_valid in validate_records(file, file_format)
    ]
    return valid_flags.count(True), valid_flags.count(False)


def load_demo_data_sets(tables):
    demo_counts = Counter(
        data_set
        for demo in tables.demo_catalog
        for data_set in get_demo_data_sets(demo)
    )
    mirror = tables.store("mirror")
    for (folder, file_format), demo_count in demo_counts.items():
        files = [
            resolve_landed_file(file, mirror)
            for file in list_origin_files(tables, folder, f".{file_format}")
        ]
        yield folder, file_format, demo_count, *count_valid_and_invalid(
            files, file_format
        ), files.count(None)


def load_demo_tables(tables):
    tables.stored_files += [
        blob | {"object_type": "FILE"} for blob in tables.stored_blobs
    ]
    mirror = tables.store("mirror")
    for demo in tables.demo_catalog:
        for i, spec in enumerate(drop_nulls(demo["data_folders"])):
            table_name = spec["target_table_name"]
            file_format = spec["source_format"]
            is_supported_format = file_format in ("csv", "json", "parquet")
            target = (
                table_name
                or is_supported_format
                and spec["target_volume_folder"]
                or None
            )
            files, suffix = [], f".{file_format}" if table_name else ""
            if target and is_supported_format and spec["source_folder"]:
                files = list_origin_files(tables, spec["source_folder"], suffix)
                files = [file for file in files if not file["file_path"].endswith("/")]
            if not (table_name or spec["target_volume_folder"]):
                route = "no_target"
            elif not files:
                route = "no_files" if is_supported_format else "bad_format"
            elif table_name and all(file["http_status"] == 200 for file in files):
                route = "direct"
            else:
                route, files = "landing", [
                    resolve_landed_file(file, mirror) for file in files
                ]
            record_counts = count_valid_and_invalid(
                files if table_name else [], file_format
            )
            counts = (len(drop_nulls(files)), files.count(None), *record_counts)
            yield demo["demo_name"], i, target, route, *counts
