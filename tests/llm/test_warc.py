"""Test that WARC archives round-trip exactly, conform to the format and are deterministic."""

import gzip
import hashlib
import io
import re

import pytest

from breachbook.errors import InvalidInputError
from breachbook.llm.warc import read_warc, write_warc
from breachbook.llm.warc_records import build_page_record, parse_pages
from tests.llm.corpus import sort_null_safe, generate_text, with_conflicting_columns
from tests.samples import make_df
from tests.test_task_retries import inject_task_failure

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One resembles a WARC record, and a third of the others are duplicates.
PAGES = [
    (-1, None, None),
    (0, "http://example.org/0", ""),
    *[(n, "http://example.org/small", "x" * 99) for n in (1, 2)],
    *[(n, "http://example.org/large", "é" * 50) for n in (3, 3, 4, 4)],
    (4, "http://example.org/other", "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\n" * 9),
    (5, "http://example.org/long", generate_text(200_000, 0)),
    *[
        (n, f"http://example.org/{n}", generate_text(60, n % 3 and n))
        for n in range(10, 200)
    ],
]


def pages(spark, rows):
    return with_conflicting_columns(make_df(spark, rows, SCHEMA))


def read_warc_files(archive_dir):
    return {
        file.name: file.read_bytes() for file in sorted(archive_dir.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    rows = [*PAGES, (None, "http://example.org/", "no id")]
    manifest_df = write_warc(
        pages(spark, rows), str(archive_dir), max_file_bytes=9000, min_shards=40
    )
    return archive_dir, sorted(manifest_df.collect())


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, archive):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        first_page_id = min(page[0] for page in PAGES if page[2] == html)
        is_revisit = len(payload) >= 100 and first_page_id != page_id
        type_fields = ("revisit", first_page_id) if is_revisit else ("response", None)
        digest = hashlib.sha256(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                *type_fields,
                len(payload),
                digest,
                None if is_revisit else payload,
            )
        )
    assert sort_null_safe(
        read_warc(spark, str(archive[0])).drop("file").collect()
    ) == sort_null_safe(expected)


def test_files_are_ordered_rolled_over_and_listed_with_checksums(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert [row.name for row in manifest] == list(files) and not list(
        archive_dir.glob(".*.open")
    )
    assert any(not name.endswith("00000.warc.gz") for name in files)
    for row in manifest:
        assert row.sha256 == hashlib.sha256(files[row.name]).hexdigest()
        assert row.bytes == len(files[row.name]) and (
            row.bytes <= 9000 or row.pages == 1
        )

    text = gzip.decompress(b"".join(files.values())).decode()
    page_ids = re.findall(r"\nPage-ID: (\S+)", text)
    assert list(map(int, page_ids)) == [page_id for page_id, _, _ in PAGES]
    record_ids = re.findall(r"WARC-Record-ID: (\S+)", text)
    assert len(set(record_ids)) == len(PAGES) + len(files)
    assert set(re.findall(r"WARC-Refers-To: (\S+)", text)) < set(record_ids)


@pytest.mark.usefixtures("like_a_cluster")
def test_output_is_independent_of_row_order_partitioning_and_retries(
    spark, configure, archive, tmp_path
):
    configure("spark.sql.shuffle.partitions", 5)
    reordered_df = inject_task_failure(
        make_df(spark, PAGES[::-1], SCHEMA).repartition(3)
    )
    write_warc(reordered_df, str(tmp_path), max_file_bytes=9000, min_shards=40)
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])


def test_prevents_url_header_injection_and_rejects_corrupt_records():
    record = gzip.decompress(
        build_page_record(1, "é\r\nPage-ID: 2", b"body", "0", 0, None, "2020")
    )
    [page] = parse_pages(io.BytesIO(record))
    assert (page.page_id, page.url) == (1, "%C3%A9%0D%0APage-ID:%202")
    with pytest.raises(InvalidInputError, match="damaged"):
        list(parse_pages(io.BytesIO(record.replace(b"body", b"b0dy"))))


def test_empty_table_writes_no_warc_files(spark, tmp_path):
    assert write_warc(pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).collect() == [] and not read_warc_files(
        tmp_path
    )
