"""Tests for listing and reading files on disk. The malformed lines are synthetic test data."""

import csv
import gzip
import io
import os
import random
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from candlemill.errors import CharsetError
from candlemill.functions.text import MISSING_TOKENS
from candlemill.sources.captured_feed import FeedReplay
from candlemill.sources.csv_files import CsvFiles, Dialect, read_csv
from candlemill.sources.deliveries import (
    get_readable_bars,
    malformed_lines,
    parse_deliveries,
)
from candlemill.sources.listing import list_files_for_days, list_files, build_manifest
from candlemill.storage import Folder, ScratchFolder
from tests.builders import HEADER, EDGE_CASE_KEYS, april, make_csv_line, write_files
from tests.compare import collect_rows
from tests.odd_market import make_edge_case_tables


def collect_object_keys(listing_df):
    return [key for (key,) in collect_rows(listing_df, "object_key")]


def make_csv_source(spark, folder, *reader_args):
    return CsvFiles(list_files(spark, folder), *reader_args)


def test_prefixes_match_literally_and_need_no_trailing_slash(spark, tmp_path):
    keys = ["a/one.csv", "a/deep/two.csv", "ab.csv", "a*,{x}/three.csv", "A/four.csv"]
    folder = write_files(tmp_path / "odd [name]", dict.fromkeys(keys, ["x"]))
    assert collect_object_keys(list_files(spark, folder, ["a/"])) == [
        "a/deep/two.csv",
        "a/one.csv",
    ]
    assert collect_object_keys(list_files(spark, folder, ["a/d", "ab", "a/deep/"])) == [
        "a/deep/two.csv",
        "ab.csv",
    ]
    assert collect_object_keys(list_files(spark, folder, ["a*,{"])) == [
        "a*,{x}/three.csv"
    ]
    assert collect_object_keys(list_files(spark, folder, ["no-prefix/"])) == []
    assert collect_object_keys(list_files(spark, folder, [])) == []


def test_listing_includes_empty_and_hidden_files(spark, tmp_path):
    files = {
        "a/data.csv": ["ä"],
        "a/empty.csv": [],
        "a/_upload.csv": ["x"],
        "_tmp/b.csv": ["x"],
    }
    folder = write_files(tmp_path, files | {"a/.data.csv.crc": ["x"]})
    assert collect_object_keys(list_files(spark, folder)) == sorted(files)
    assert collect_rows(build_manifest(spark, folder, ["a/", "a/d", "b"])) == [
        ("a/", "a/_upload.csv", 2),
        ("a/", "a/data.csv", 3),
        ("a/", "a/empty.csv", 0),
        ("a/d", "a/data.csv", 3),
    ]


def test_folder_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(ValueError, match="leaves"):
        Folder(spark, str(tmp_path / "inner")).create("a/../../escaped", "")


def test_modification_times_are_in_utc(spark, tmp_path):
    folder = write_files(tmp_path, {"a.csv": ["x"]})
    modified_at = datetime(2022, 4, 5, 12, 30)
    os.utime(tmp_path / "a.csv", (0, modified_at.replace(tzinfo=UTC).timestamp()))
    assert list_files(spark, folder).first().last_modified == modified_at


def test_scan_reads_only_listed_days_and_files(spark, tmp_path):
    files = {
        f"{april(day)}/{hour}.csv": [HEADER, make_csv_line("A", april(day))]
        for day in (4, 5, 6)
        for hour in (8, 9)
    }
    listing_df = list_files_for_days(
        spark, write_files(tmp_path, files), [april(5), april(6), april(7)]
    )
    assert collect_object_keys(listing_df) == sorted(files)[2:]
    source = CsvFiles(listing_df)

    write_files(
        tmp_path,
        {"2022-04-05/after_listing.csv": [HEADER, make_csv_line("B", april(5))]},
    )
    assert (
        collect_rows(get_readable_bars(parse_deliveries(source)), "ISIN")
        == [("A",)] * 4
    )


def test_reads_files_with_edge_case_keys(spark, tmp_path):
    folder = write_files(tmp_path, {key: ["name", key] for key in EDGE_CASE_KEYS})
    assert collect_rows(make_csv_source(spark, folder).text_columns(["name"])) == [
        (key, key) for key in sorted(EDGE_CASE_KEYS)
    ]


def test_reads_files_through_viewfs_mount_table(spark, configure, tmp_path):
    configure(
        "fs.viewfs.mounttable.sources.link./in",
        Path(write_files(tmp_path, {"d/_a.csv": ["a", "1"]})).as_uri(),
    )
    assert collect_rows(
        make_csv_source(spark, "viewfs://sources/in/d").text_columns(["a"])
    ) == [("_a.csv", "1")]
    assert (
        collect_rows(
            make_csv_source(spark, "viewfs://sources/in/absent").text_columns(["a"])
        )
        == []
    )


def test_columns_are_resolved_by_name_per_file(spark, tmp_path):
    files = {
        "1.csv": ["a,b", "1,2"],
        "2.csv": ['"b",extra,a', "4,x,3"],
        "3.csv": ["B,a", "x,5"],
        "4.csv": ["a,b"],
    }
    df = make_csv_source(spark, write_files(tmp_path, files)).text_columns(["a", "b"])
    assert collect_rows(df) == [
        ("1.csv", "1", "2"),
        ("2.csv", "3", "4"),
        ("3.csv", "5", None),
    ]


def test_header_is_first_non_blank_line(spark, tmp_path):
    files = {
        "plain.csv": ["a,ä", "1,2"],
        "windows.csv": ["\N{ZERO WIDTH NO-BREAK SPACE}a,b\r", "1,2\r"],
        "late_header.csv": ["", "  ", "c", "1"],
        "blank.csv": [" "],
    }
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"d,e\n1,2\n"))
    source = make_csv_source(spark, write_files(tmp_path, files))
    assert source.names == {"a", "ä", "b", "c", "d", "e"}
    assert collect_rows(source.text_columns(["a", "b", "c", "e"])) == [
        ("late_header.csv", None, None, "1", None),
        ("packed.csv.gz", None, None, None, "2"),
        ("plain.csv", "1", None, None, None),
        ("windows.csv", "1", "2", None, None),
    ]


@pytest.mark.usefixtures("cluster_like")
@pytest.mark.parametrize(
    ("charset", "stored_as", "text"),
    [
        ("windows-1252", "cp1252", "Œuvre €"),
        ("gb18030", "gb18030", "欧元 €🙂"),
        ("utf-16", "utf-16-le", "\u0a41\u4100 🙂"),
        ("utf-16", "utf-16-be", "\u4100\u0a41 🙂"),
    ],
)
def test_decodes_each_charset_across_input_splits(
    spark, tmp_path, charset, stored_as, text
):
    rows = [(f"{i:04}", text * (1 + i % 7 + 2000 * (i == 5))) for i in range(2000)]
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}" * (charset == "utf-16")
    folder = write_files(
        tmp_path,
        {"f.csv": [bom + " " * 5000, "no,text", *map(",".join, rows)]},
        stored_as,
    )
    assert (
        collect_rows(
            make_csv_source(spark, folder, Dialect(charset), True).text_columns(
                ["no", "text"]
            ),
            "no",
            "text",
        )
        == rows
    )


@pytest.mark.parametrize(
    "dialect", [Dialect(), Dialect("iso-8859-1", ";"), Dialect("utf-8", "|")]
)
def test_random_fields_from_python_csv_writer_round_trip(spark, tmp_path, dialect):
    rng = random.Random(6)
    rows = [
        [
            "".join(rng.choices('a ,;|"\\#ü\t', k=rng.randint(0, 5)))
            for _ in range(rng.randint(2, 4))
        ]
        for _ in range(3000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=dialect.separator).writerows([["x", "y", "z"], *rows])
    folder = write_files(
        tmp_path, {"random.csv": buffer.getvalue().splitlines()}, dialect.charset
    )

    actual_df = make_csv_source(spark, folder, dialect).text_columns(["x", "y", "z"])
    valid_rows = [(*row, "")[:3] for row in rows if len(row) <= 3]
    expected = [
        tuple(None if field in MISSING_TOKENS else field for field in row)
        for row in valid_rows
    ]
    assert sorted(collect_rows(actual_df, "x", "y", "z"), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.usefixtures("cluster_like")
def test_header_is_skipped_once_across_input_splits(spark, tmp_path):
    lines = [HEADER, *[make_csv_line("A", april(4))] * 50] * 20
    parsed_df = parse_deliveries(
        make_csv_source(spark, write_files(tmp_path, {"glued.csv": lines}))
    )
    assert get_readable_bars(parsed_df).count() == 1000
    assert (
        collect_rows(malformed_lines(parsed_df))
        == [("glued.csv", HEADER, "bad_date")] * 19
    )


def test_malformed_line_reports_first_failed_check(spark, tmp_path):
    expected_reasons = {
        "A,T,2022-02-30,09:00,x,1,1,1,x,": "too_many_fields",
        "A,T,2022-02-30,09:00,x,1,1,1,x": "bad_date",
        "A,T,2022-04-04,09:00,1,1,1,x,x": "bad_price",
        "A,T,2022-04-04,09:00,1,1,1,1,4.5": "bad_volume",
        "," * 30_000: "too_many_fields",
    }
    parseable_lines = ["A,NA,2022-04-04,9:05,1,2,3,4,4.0", "A,T"]
    parsed_df = parse_deliveries(
        make_csv_source(
            spark,
            write_files(tmp_path, {"f": [HEADER, *expected_reasons, *parseable_lines]}),
        )
    )
    assert (
        dict(collect_rows(malformed_lines(parsed_df), "line_text", "reason"))
        == expected_reasons
    )
    assert collect_rows(get_readable_bars(parsed_df)) == [
        ("f", "A", "T", *[None] * 7),
        ("f", "A", None, april(4), "9:05", 1.0, 2.0, 3.0, 4.0, 4),
    ]


def test_undecodable_bytes_raise_only_in_strict_mode(spark, tmp_path):
    folder = write_files(tmp_path, {"f.csv": ["a", "café", "tea"]}, "iso-8859-1")
    assert collect_rows(make_csv_source(spark, folder).text_columns(["a"]), "a") == [
        ("caf\N{REPLACEMENT CHARACTER}",),
        ("tea",),
    ]
    with pytest.raises(Exception, match="f.csv is not valid utf-8"):
        make_csv_source(spark, folder, Dialect(), True).text_columns(["a"]).collect()
    with pytest.raises(CharsetError, match="utf-9"):
        Dialect("utf-9")


def test_read_csv_applies_dialect_and_rejects_mismatched_headers(spark, tmp_path):
    folder = write_files(
        tmp_path, {"1.csv": ["a;b", "ü;2"], "2.csv": ["b;a", "3;4"]}, "iso-8859-1"
    )
    dialect = Dialect("iso-8859-1", ";")
    assert collect_rows(read_csv(spark, [f"{folder}/1.csv"], dialect=dialect)) == [
        ("ü", "2")
    ]
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, [folder], dialect=dialect).collect()


def test_feed_replay_restores_exact_bytes_in_arrival_order_and_cleans_up(
    spark, odd_market
):
    tables = make_edge_case_tables()
    with FeedReplay.of_data_set(spark, odd_market) as feed:
        folder = Path(urlparse(feed.path).path)
        for cutoff in feed.arrival_cuts(2):
            feed.deliver(until=cutoff)
            for file_id, key, arrived_at, charset, _, header in tables["feed_files"]:
                path = folder / key
                assert path.exists() == (arrived_at <= cutoff)
                body = [
                    text
                    for _, line_file_id, text in sorted(tables["feed_lines"])
                    if line_file_id == file_id
                ]
                content = (
                    ""
                    if header is None
                    else "".join(f"{line}\n" for line in [header, *body])
                )
                assert not path.exists() or path.read_bytes() == content.encode(charset)
    assert not folder.exists()


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "neighbour").write_text("keep me")
    with pytest.raises(InterruptedError), ScratchFolder(
        spark, str(tmp_path)
    ) as scratch:
        scratch.create("inner/file", "text")
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]
