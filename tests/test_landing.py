"""Tests for landed file ingestion, using Python's CSV reader as the reference."""

import re
from collections import defaultdict

import pytest

from tests.brute_force import read_landed_records, deliveries
from tests.building import (
    in_order,
    make_landed_file,
    read_rows,
    collect_sorted_rows,
    table,
    write_tables,
)
from tests.comparing import run_sql_definition
from trackside import queries
from trackside.errors import BadDataError
from trackside.plans.landing.records import (
    validate_files,
    collect_headers,
    rejected_records,
)
from trackside.sources.deliveries import PUNCTUALITY_TABLE
from trackside.sources.scratch import scratch_scope

# Synthetic files, deliberately malformed for these tests.
MALFORMED_FILES = [
    make_landed_file(1, "communes", "COM,DEP,REG\n1,2,3\n1,2,3,4\n"),
    make_landed_file(2, "communes", "COM\n1\n"),
    make_landed_file(3, "gares", ""),
    make_landed_file(4, "departements", "code_departement\n1\n"),
]


def test_check_landed_files(spark, tables):
    expected = [
        (
            file.row["file_id"],
            file.row["dataset"],
            file.verdict,
            "|".join(file.absent) or None,
        )
        + (
            (len(file.lines), len(file.lines) - len(file.accepted()))
            if is_valid
            else (None, None)
        )
        for file in deliveries(tables)
        for is_valid in [file.verdict == "ok"]
    ]
    assert collect_sorted_rows(queries.check_landed_files(spark, tables)) == expected


def test_strict_validation_lists_all_invalid_files(spark):
    with pytest.raises(BadDataError) as exc_info:
        validate_files(table(spark, "landed_files", MALFORMED_FILES), strict=True)
    assert str(exc_info.value).splitlines()[:-1] == [
        "3 faulty files:",
        "communes_1.csv (file 1): 1 overlong records",
        "communes_2.csv (file 2): missing_columns DEP|REG",
        "gares_3.csv (file 3): empty",
    ]
    assert (
        validate_files(
            table(spark, "landed_files", MALFORMED_FILES[3:]), strict=True
        ).count()
        == 1
    )


def test_validation_error_points_to_full_list_of_invalid_files(spark):
    files_df = table(
        spark,
        "landed_files",
        [make_landed_file(file_id, "gares", "") for file_id in range(10_005)],
    )
    with pytest.raises(
        BadDataError, match="^10005 faulty files"
    ) as exc_info, scratch_scope():
        validate_files(files_df, strict=True)
    invalid_files_df = spark.read.parquet(
        str(exc_info.value).rpartition("listed in ")[2]
    )
    assert collect_sorted_rows(invalid_files_df) == [
        (n, f"gares_{n}.csv", "empty") for n in range(10_005)
    ]


def test_column_limit_applies_per_dataset(spark, monkeypatch):
    monkeypatch.setattr("trackside.plans.landing.records.MAX_COLUMNS", 3)
    headers = collect_headers(table(spark, "landed_files", MALFORMED_FILES))
    assert headers == {
        "communes": ["COM", "DEP", "REG"],
        "departements": ["code_departement"],
    }
    with pytest.raises(BadDataError, match="communes"):
        collect_headers(
            table(
                spark,
                "landed_files",
                [make_landed_file(1, "communes", "COM,DEP,REG,X")],
            )
        )


def test_rejected_records_include_raw_content_and_reason(spark):
    rejected_df = rejected_records(table(spark, "landed_files", MALFORMED_FILES))
    assert collect_sorted_rows(
        rejected_df, "file_id", "record_no", "reason", "content"
    ) == [
        (1, 2, "overlong_record", "1,2,3,4"),
        (2, None, "missing_columns", "COM\n1\n"),
        (3, None, "empty", ""),
    ]


def test_ingest_punctuality_files(spark, tables, tmp_path):
    def parse_int(text):
        return (
            int(match[1])
            if (match := re.fullmatch(r" *(-?\d{1,18})(\.0)? *", text))
            else None
        )

    def parse_float(text):
        return (
            float(text)
            if re.fullmatch(r" *[-+]?[\d.]+([eE][-+]?\d+)? *", text)
            else None
        )

    parsers = dict.fromkeys(
        ["trains_planned", "trains_cancelled", "late_arrivals"], parse_int
    )
    parsers |= dict.fromkeys(
        ["mean_delay_15_air", "pct_station", "pct_passengers"], parse_float
    )
    result = queries.ingest_punctuality_files(spark, tables, str(tmp_path))
    expected = []
    for row in read_landed_records(tables, PUNCTUALITY_TABLE):
        parsed = {
            name: parse(row[name]) for name, parse in parsers.items() if row[name]
        }
        row |= parsed | {"n_unreadable": list(parsed.values()).count(None)}
        expected.append(tuple(row[name] for name in result.columns))
    assert collect_sorted_rows(result) == expected
    reasons = {row["reason"] for row in read_rows(tmp_path, "rejected_punctuality")}
    assert reasons == {"empty", "missing_columns", "overlong_record"}


def test_ingest_lookup_files(spark, tables, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key_columns = {
        "communes": ("com", "dep"),
        "departements": ("code_departement", "code_region"),
        "gares": ("nom_gare", "code_commune"),
    }
    expected = [
        (dataset, src_pos, row["file_id"], row[key], row[parent_key])
        for dataset, (key, parent_key) in key_columns.items()
        for src_pos, row in enumerate(read_landed_records(tables, dataset), start=1)
    ]
    assert collect_sorted_rows(queries.ingest_lookup_files(spark, tables)) == expected


def test_unknown_lookup_columns_are_stored(spark, awkward, tmp_path):
    queries.ingest_lookup_files(spark, awkward, str(tmp_path))
    stored_rows = [
        (row["src_pos"], row["ARR"]) for row in read_rows(tmp_path, "communes")
    ]
    assert in_order(stored_rows) == [(1, None), (2, None), (3, "x")]


def test_catalogue_edition_changes(spark, tables, tmp_path):
    def group_entries_by_key(folder: str) -> dict[str, list[tuple]]:
        def index_by_src_pos(query_name: str) -> dict[int, dict]:
            rows = run_sql_definition(query_name, folder).to_pylist()
            return {
                r["src_pos"]: r
                for r in rows
                if r.get("source_column", "gares")[:5] == "gares"
            }

        positions = index_by_src_pos("parse_positions")
        codes = index_by_src_pos("normalize_codes")
        entries = defaultdict(list)
        for src_pos, row in index_by_src_pos("normalize_names").items():
            coordinates = (
                positions[src_pos]["latitude"],
                positions[src_pos]["longitude"],
            )
            entries[row["gare_clean"]].append(
                (coordinates, codes[src_pos]["clean_code"])
            )
        return entries

    def classify_change(before: list, after: list) -> str:
        if not before or not after:
            return "removed" if before else "added"
        moved, recoded = (set(a) != set(b) for a, b in zip(zip(*before), zip(*after)))
        return "moved" if moved else "recoded" if recoded else "same"

    landed_rows = [
        row | {"src_pos": i}
        for i, row in enumerate(read_landed_records(tables, "gares"))
    ]
    old = group_entries_by_key(tables)
    new = group_entries_by_key(write_tables(tmp_path, gares=landed_rows))
    keys = sorted({*old, *new} - {None})
    expected = [
        (k, len(old[k]), len(new[k]), classify_change(old[k], new[k])) for k in keys
    ]
    assert (
        collect_sorted_rows(queries.catalogue_edition_changes(spark, tables))
        == expected
    )
