"""Tests for reading and writing WARC archives. The pages and corrupt files are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.datasource import EqualTo, In, IsNull, Not, StringEndsWith
from pyspark.sql.types import StructType

from tests.builders import make_dataframe
from tests.compare import to_row_multiset
from tests.llm.samples import generate_prose, with_conflicting_columns
from topicweir.llm.corpus import read_table
from topicweir.llm.jobs import archived_pages
from topicweir.llm.warc.pages import archive_pages, list_pages, read_archives
from topicweir.llm.warc.predicates import evaluate
from topicweir.llm.warc.records import (
    CorruptArchiveError,
    format_record,
    gzip_member,
    scan_records,
    parse_http_message,
)
from topicweir.llm.warc.source import WarcReader

PAGES_SCHEMA = "page_id bigint, url string, html string"
BLOCKS = [
    b"",
    generate_prose(30_000, 1).encode(),
    b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    b"end",
]
RECORDS = [
    format_record({"WARC-Type": f"kind{n}"}, block) for n, block in enumerate(BLOCKS)
]
LAYOUTS = {
    "plain": b"".join(RECORDS),
    "members_with_lengths": b"".join(map(gzip_member, RECORDS)),
    "members": b"".join(map(gzip.compress, RECORDS)),
    "one_member": gzip.compress(b"".join(RECORDS)),
}


def get_payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_all_pages_round_trip(spark, sample_dir):
    first_id_by_html, expected = {}, Counter()
    for page_id, _, html in sorted(read_table(spark, sample_dir, "pages").collect()):
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected[page_id, *get_payload_size_and_digest(html), *type_and_ref] += 1
    assert to_row_multiset(archived_pages(spark, sample_dir)) == expected


def test_identical_payloads_are_deduplicated_with_revisit_records(spark, tmp_path):
    long_html = "é😀\r\n" * 400_000
    pages = {
        (5, "http://a.example/\r\nWARC-Type: fake", long_html): ("revisit", 2),
        (2, None, long_html): ("response", None),
        (None, "", long_html): ("revisit", 2),
        (3, "c", None): ("response", None),
        (3, "d", None): ("response", None),
        (4, "e", ""): ("revisit", 3),
        (None, "f", "alone"): ("response", None),
    }
    archive_pages(
        with_conflicting_columns(make_dataframe(spark, pages, PAGES_SCHEMA)),
        str(tmp_path),
    )
    assert to_row_multiset(list_pages(spark, str(tmp_path))) == Counter(
        (page_id, *get_payload_size_and_digest(html), *type_and_ref)
        for (page_id, _, html), type_and_ref in pages.items()
    )
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert warc_bytes.count(long_html.encode()) == 1 and warc_bytes.count(
        b"\r\nWARC-Type: "
    ) == len(pages)


def test_filters_are_pushed_down_and_small_payloads_skip_deduplication(
    spark, tmp_path, capsys
):
    pages = [
        (n, f"http://{'ab'[n % 2]}.example/{n}", "large" if n > 3 else "s")
        for n in range(8)
    ]
    archive_pages(
        make_dataframe(spark, pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=2
    )
    records_df = read_archives(spark, str(tmp_path), "target_uri LIKE 'http://a%'")
    records_df.explain()
    assert "StartsWith" not in capsys.readouterr().out
    responses_df = records_df.filter("record_type = 'response'")
    payloads_df = responses_df.union(
        records_df.filter("record_type = 'revisit'")
    ).select("payload")
    assert to_row_multiset(payloads_df) == {(b"s",): 2, (b"large",): 1, (b"",): 1}
    assert (responses_df.count(), records_df.count()) == (3, 4)


def test_empty_input_writes_no_records(spark, tmp_path):
    archive_pages(make_dataframe(spark, [], PAGES_SCHEMA), str(tmp_path / "new"))
    assert not list_pages(spark, str(tmp_path / "new")).collect()


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("wanted", [(0, 1, 2, 3), (3,), (1,)])
def test_content_blocks_can_be_skipped_in_every_layout(layout, wanted):
    records = enumerate(scan_records(io.BytesIO(LAYOUTS[layout])))
    actual = [
        (headers["warc-type"], n in wanted and read_block())
        for n, (_, headers, read_block) in records
    ]
    assert actual == [
        (f"kind{n}", n in wanted and block) for n, block in enumerate(BLOCKS)
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_truncated_file_raises_corrupt_archive_error(layout):
    with pytest.raises(CorruptArchiveError):
        list(scan_records(io.BytesIO(LAYOUTS[layout][:20_000])))


def test_filter_pushdown_skips_payload_decompression_and_prunes_files(tmp_path):
    corrupt_bytes = bytearray(LAYOUTS["members_with_lengths"])
    corrupt_bytes[20_000:30_000] = b"\xff" * 10_000
    for name in ("a.warc.gz", "b.warc.gz", "_hidden.warc.gz"):
        (tmp_path / name).write_bytes(corrupt_bytes)
    (tmp_path / "c.warc").write_bytes(b"not an archive")

    def read_payloads(record_type: str) -> list[list]:
        options = {"path": str(tmp_path), "minpartitions": "8"}
        reader = WarcReader(StructType.fromDDL("payload binary"), options)
        payload_filter = IsNull(("payload",))
        filters = [
            EqualTo(("record_type",), record_type),
            StringEndsWith(("path",), ".gz"),
            payload_filter,
        ]
        assert reader.pushFilters(filters) == [payload_filter]
        partition_batches = map(reader.read, reader.partitions())
        return [
            [batch["payload"].to_pylist() for batch in batches]
            for batches in partition_batches
        ]

    assert read_payloads("kind3") == [[[b"end"]], [[b"end"]]]
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_payloads("kind1")


def test_filters_use_sql_null_semantics_for_missing_headers():
    missing, present = {"date": None}, {"date": "x"}
    assert evaluate(Not(EqualTo(("date",), "y")), missing) is None
    assert evaluate(Not(EqualTo(("date",), "y")), present)
    assert evaluate(Not(In(("date",), ("y", None))), present) is None
    assert evaluate(IsNull(("date",)), missing)


def test_parses_folded_and_repeated_headers_and_encoded_bodies():
    record = b"WARC/1.0\r\nA: 1\r\n\t2\r\na: 3\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    assert next(scan_records(io.BytesIO(record)))[1]["a"] == "1 2, 3"
    body = gzip.compress(b"page")
    head = b"HTTP/1.1 404 No\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    assert parse_http_message(head + b"%x\r\n%s\r\n0\r\n\r\n" % (len(body), body)) == (
        404,
        b"page",
    )


def test_archives_can_be_written_and_read_from_background_threads(spark, tmp_path):
    def run_in_new_thread(func):
        with ThreadPoolExecutor(max_workers=1) as pool:
            return pool.submit(func).result()

    duplicate_pages = [(1, None, "<p>same</p>"), (2, None, "<p>same</p>")]
    pages_df = spark.createDataFrame(
        duplicate_pages, "page_id bigint, url string, html string"
    )
    run_in_new_thread(lambda: archive_pages(pages_df, str(tmp_path)))
    rows = run_in_new_thread(lambda: list_pages(spark, str(tmp_path)).collect())
    assert {row.page_id: row.refers_to for row in rows} == {1: None, 2: 1}
