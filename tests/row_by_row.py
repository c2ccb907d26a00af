"""Row-by-row reference implementations used to verify the distributed loaders."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from tallyhouse.schema import RAW_TABLES


def strict_load(records):
    """Load each delivery atomically and yield its date, accepted flag, input record counts and resulting tables."""
    tables = {table.name: {} for table in RAW_TABLES}
    for delivery_date, files in _group_by_delivery(records):
        staged = {name: dict(rows) for name, rows in tables.items()}
        outcomes = {
            _try_insert(staged, table, text, delivery_date)
            for table in RAW_TABLES
            for _, text in files.get(table.name, [])
        }
        accepted = outcomes <= {"inserted", "skipped"} and all(
            table.name in files for table in RAW_TABLES
        )
        if accepted:
            tables = staged
        input_counts = {
            table.name: len(files.get(table.name, [])) for table in RAW_TABLES
        }
        yield delivery_date, accepted, input_counts, {
            name: list(rows.values()) for name, rows in tables.items()
        }


def lenient_load(records):
    """Load records individually and return the per-record outcomes and the resulting tables."""
    tables = {table.name: {} for table in RAW_TABLES}
    outcomes = [
        (
            record_id,
            delivery_date,
            table.name,
            _try_insert(tables, table, text, delivery_date),
        )
        for delivery_date, files in _group_by_delivery(records)
        for table in RAW_TABLES
        for record_id, text in files.get(table.name, [])
    ]
    return outcomes, {name: list(rows.values()) for name, rows in tables.items()}


def _group_by_delivery(records):
    files = defaultdict(lambda: defaultdict(list))
    for record_id, day, file_name, text in sorted(records):
        files[day][file_name.removesuffix(".csv")].append((record_id, text))
    return [
        (day, {name: lines[1:] for name, lines in files[day].items()})
        for day in sorted(files)
    ]


def _try_insert(tables, table, text, delivery_date):
    """Try to insert a record and return the outcome. The delivery date is stored as the row's last value."""
    try:
        fields = next(csv.reader([text]))
        row = {
            field.name: _parse_field(field, value)
            for field, value in zip(table.fields, fields, strict=True)
        }
    except ValueError:
        return "malformed"
    key = tuple(row[name] for name in table.key)
    if key in tables[table.name]:
        return "skipped"
    if any(
        (row[field.name],) not in tables[field.parent] for field in table.foreign_keys
    ):
        return "orphan"
    tables[table.name][key] = (*row.values(), delivery_date)
    return "inserted"


def _parse_field(field, text):
    trimmed = text.strip(" ")
    if field.max_length and len(text.rstrip(" ")) <= field.max_length:
        return text[: field.max_length]
    if (
        field.type == "bigint"
        and re.fullmatch(r"[+-]?[0-9]+", trimmed)
        and -(2**63) <= int(trimmed) < 2**63
    ):
        return int(trimmed)
    if field.type == "date" and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", trimmed):
        return date.fromisoformat(trimmed)
    if field.type.startswith("decimal") and re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", trimmed
    ):
        scale = int(field.type[-2])
        value = Decimal(trimmed).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        if abs(value) < 10 ** (18 - scale):
            return value
    raise ValueError(text)
