"""CSV readers return exact lines and byte offsets regardless of how the files are split."""

import bz2
import gzip
import re
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from breachbook.errors import InvalidInputError
from breachbook.ingest.export import CSV_FILES, export_csv
from breachbook.ingest.queries import land_delivered_files
from breachbook.plans import jobs
from breachbook.plans.queries import incidents_by_country
from breachbook.plans.shared_scan import SharedScan
from breachbook.sources.csv_files import read_csv_lines, read_csv_text
from breachbook.sources.policies import scan_delimited
from breachbook.sources.tables import read_incidents, read_lines
from tests.comparison import physical_plan
from tests.samples import GOLDEN_LINES, read_table_rows, write_tables

BOM = "\N{BYTE ORDER MARK}"
LINES = [
    *GOLDEN_LINES,
    "",
    "Café \N{FIRE},2016",
    "x" * 900,
    f"{BOM}a\u2028b\x85c",
    "",
    "last",
]

FILES = {
    "north desk/unix.csv": "\n".join(LINES) + "\n",
    "north desk/windows 100%+.csv": "\r\n".join(LINES) + "\r\n",
    "south/returns.csv": "\r".join(LINES),
    "south/marked.csv": BOM + "\r\n".join(LINES[:3]),
    "south/mixed.csv": 'a\r\r\n"b\nc"\n\rd\r',
    "south/deeper/packed.csv.gz": "\n".join(LINES),
    "south/blank.csv": "\n",
    "south/empty.csv": "",
}


@pytest.fixture
def written_lines(tmp_path):
    """Write the sample files and return the path, directory, byte offset and text of each line."""
    lines = []
    for name, text in FILES.items():
        path = tmp_path / "drop" / name
        content = text.encode()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)
        offset = 0
        for raw_line in content.splitlines(keepends=True):
            line = raw_line.decode().rstrip("\r\n").removeprefix("" if offset else BOM)
            lines.append((f"file:{path}", path.parent.name, offset, line))
            offset += len(raw_line)
    return sorted(lines)


@pytest.fixture(params=[397, 2**20])
def split_bytes(request, spark, configure):
    configure("spark.sql.files.maxPartitionBytes", request.param)
    configure("spark.sql.files.maxPartitionNum", 2)
    hadoop_conf = spark._jsc.hadoopConfiguration()
    key = "mapreduce.input.fileinputformat.split.maxsize"
    hadoop_conf.setLong(key, request.param)
    yield
    hadoop_conf.unset(key)


@pytest.mark.usefixtures("split_bytes")
def test_lines_and_offsets_are_exact(spark, tmp_path, written_lines):
    rows = read_csv_lines(spark, str(tmp_path / "drop")).collect()
    actual = [(row.file_path, row.feed, row.byte_offset, row.line) for row in rows]
    assert sorted(actual) == written_lines
    assert len({row.file_id for row in rows}) == len(FILES) - 1


@pytest.mark.usefixtures("split_bytes")
def test_read_csv_text_identifies_first_line_of_each_file(
    spark, tmp_path, written_lines
):
    rows = read_csv_text(spark, str(tmp_path / "drop")).collect()
    expected = sorted((offset == 0, line) for *_, offset, line in written_lines)
    assert sorted((row.byte_offset == 0, row.line) for row in rows) == expected


@pytest.mark.usefixtures("written_lines")
def test_jobs_without_quarantine_share_one_jvm_only_csv_scan(spark, tmp_path):
    lenient_jobs = [job for job in jobs.standard_jobs() if not job.policy.quarantines]
    lines = read_lines(spark, str(tmp_path / "drop"), with_origin=False)
    plan = physical_plan(SharedScan(lenient_jobs).tally(lines))
    assert (
        len(lenient_jobs) == 6
        and plan.count("FileScan text") == plan.count("Exchange") == 1
    )
    assert not re.search("Python|Arrow|Pandas|RDD", plan)


def test_only_first_line_is_header_with_cr_line_endings(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b"Country,Year\rBasque Country,2020\rUK,2020\r")
    counts = incidents_by_country(spark, str(tmp_path / "old.csv")).collect()
    assert sorted(row.report_line for row in counts) == ["Basque Country\t1", "UK\t1"]


def test_landing_is_idempotent_and_produces_report_input(
    spark, tmp_path, store, written_lines, stop_before_commit
):
    def land_files():
        return land_delivered_files(spark, str(tmp_path / "drop"), store.root)

    land_files()
    stop_before_commit(land_files)
    land_files()
    table = spark.read.parquet(f"{store.root}/incident_lines.parquet")
    landed = table.select("file_path", "feed", "byte_offset", "line").collect()
    assert sorted(landed) == written_lines
    assert ("UK", 20) in [
        row[:2] for row in incidents_by_country(spark, store.root).collect()
    ]


def test_landing_compacts_small_files(spark, tmp_path, store):
    (tmp_path / "drop").mkdir()
    for file_id in range(0, 400, 2):
        (tmp_path / "drop" / f"{file_id}.csv").write_bytes(b"a\r\nb")
        (tmp_path / "drop" / f"{file_id + 1}.csv.gz").write_bytes(
            gzip.compress(b"a\r\nb")
        )
    landed = land_delivered_files(
        spark, str(tmp_path / "drop"), store.root, numbered=True
    )
    expected = [
        (file_id, *line) for file_id in range(400) for line in [(0, "a"), (3, "b")]
    ]
    assert sorted(landed.collect()) == expected
    assert len(landed.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism


def test_small_files_share_arrow_batches_of_bounded_size(spark, tmp_path):
    df_class = type(spark.range(0))
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as spy:
        read_csv_lines(spark, str(tmp_path))
    split_lines = spy.call_args.args[1]

    def split_into_batches(files):
        return list(
            split_lines(
                [
                    pa.record_batch(
                        {"path": list(files), "content": list(files.values())}
                    )
                ]
            )
        )

    assert (
        len(split_into_batches({f"{file_id}.csv": b"a\r\nb" for file_id in range(500)}))
        == 1
    )
    batches = split_into_batches(
        {"large.csv.gz": gzip.compress((b"x" * 99 + b"\n") * 100_000)}
    )
    assert len(batches) > 1 and max(batch.nbytes for batch in batches) < 2 * 2**20


def test_preserves_file_ids_and_offsets_across_batches(spark, tmp_path):
    expected = []
    for file_id, newline in enumerate(["\n", "\r\n", "\r"]):
        lines = [f"{file_id}{line_number:0999}" for line_number in range(900)]
        (tmp_path / f"{file_id}.csv").write_bytes(newline.join(lines).encode())
        expected += [
            (file_id, n * (1000 + len(newline)), line) for n, line in enumerate(lines)
        ]
    assert (
        sorted(land_delivered_files(spark, str(tmp_path), numbered=True).collect())
        == expected
    )


@pytest.mark.parametrize("task_bytes", [1, 2**20])
def test_small_and_large_files_are_read_consistently(
    spark, tmp_path, configure, task_bytes
):
    configure("spark.sql.files.maxPartitionBytes", task_bytes)
    # The unusual file names and invalid UTF-8 bytes are synthetic test data.
    files = {
        "a,b [1] {2,3} ${user.name} *?\\.csv": (
            b"caf\xe9\rx",
            [(0, "caf\ufffd"), (5, "x")],
        ),
        "mark.csv": (BOM.encode(), []),
        "marked_blank.csv": (f"{BOM}\n{BOM}".encode(), [(0, ""), (4, BOM)]),
        "packed.csv.bz2": (bz2.compress(b"only"), [(0, "only")]),
        "long.csv": (
            b"a\x0b\x0c\r\n" * 60_000,
            [(5 * n, "a\x0b\x0c") for n in range(60_000)],
        ),
    }
    for name, (content, _) in files.items():
        (tmp_path / name).write_bytes(content)
    lines = read_csv_lines(spark, str(tmp_path))
    expected = [
        (f"file:{tmp_path / name}", *line) for name in files for line in files[name][1]
    ]
    assert sorted(lines.select("file_path", "byte_offset", "line").collect()) == sorted(
        expected
    )
    assert lines.sparkSession is spark


def test_numbered_files_keep_their_ids(spark, tmp_path):
    (tmp_path / "-7.csv").write_text("a\nb")
    landed = land_delivered_files(spark, str(tmp_path), numbered=True)
    assert sorted(landed.collect()) == [(-7, 0, "a"), (-7, 2, "b")]


def test_csv_export_round_trips(spark, odd_dir, store):
    export_csv(read_incidents(spark, odd_dir), store)
    scanned = scan_delimited(
        spark, store.folder(CSV_FILES), jobs.STATS_BY_COUNTRY_ATTACK.policy
    )
    trim_chars = "".join(map(chr, range(0x21)))
    expected = [
        (
            *(
                (row[name] or "").strip(trim_chars)
                for name in ("country", "attack_type")
            ),
            row["financial_loss"],
            row["resolution_hours"],
        )
        for row in read_table_rows(odd_dir, "incidents")
        if None not in (row["financial_loss"], row["resolution_hours"])
        and abs(row["financial_loss"]) < 10**15
        and not any(re.search("[,\r\n]", str(value)) for value in row.values())
    ]
    assert expected and sorted(row[-4:] for row in scanned.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("with_origin", [True, False])
def test_rejects_parquet_files_as_text_input(spark, tmp_path, with_origin):
    input_dir = write_tables(tmp_path, incidents=[{"incident_id": 1}])
    with pytest.raises(PySparkException, match="expected CSV text"):
        read_lines(spark, input_dir, with_origin).collect()


def test_missing_input_error_includes_path(spark, tmp_path):
    with pytest.raises(InvalidInputError, match="nowhere"):
        read_lines(spark, str(tmp_path / "nowhere"))
