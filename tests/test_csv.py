"""Tests for reading and converting CSV files. All malformed records here are synthetic."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, configured
from understudy.errors import MalformedCsvError
from understudy.plans.conversion import convert_folder
from understudy.sources.csv import PARTS_MARKER, read_csv, read_csv_with_schema

# Force Spark to split even a small file into many input partitions.
SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": "700"}
SCHEMA = "n int, a string, b string"


@pytest.fixture
def write(tmp_path):
    def write_file(text, name="table.csv"):
        path = tmp_path / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        return str(path)

    return write_file


def quote_csv_field(text):
    return "" if text is None else '"' + text.replace('"', '""') + '"'


def make_edge_case_rows(count):
    rng = random.Random(3)
    tokens = [
        '"',
        ",",
        "\n",
        "\n",
        "\r\n",
        "\\",
        " ",
        "null",
        "é\U0001f600",
        "7,x,y",
        "#",
    ]

    def make_field():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(tokens, k=rng.randint(0, 6)))
        )

    return [(row_id, make_field(), make_field()) for row_id in range(count)]


def test_infers_types_and_preserves_strings(spark, write):
    df = read_csv(
        spark,
        write(
            "id,zip,ts,d,msg,f,b,none\n"
            '1,01037,2018-01-02 03:04:05,2018-01-02,"a ""q""\nb",1.5,true,\n'
            '2,20000,2018-01-03 03:04:05,2018-01-03,"",2,FALSE,\n'
            "3,30000,,,,,,"
        ),
    )
    expected_types = "bigint bigint timestamp_ntz date string double boolean string"
    assert [data_type for _, data_type in df.dtypes] == expected_types.split()
    assert sorted(df.drop("none").collect()) == [
        (
            1,
            1037,
            datetime(2018, 1, 2, 3, 4, 5),
            date(2018, 1, 2),
            'a "q"\nb',
            1.5,
            True,
        ),
        (2, 20000, datetime(2018, 1, 3, 3, 4, 5), date(2018, 1, 3), "", 2.0, False),
        (3, 30000, None, None, None, None, None),
    ]


def test_schema_inference_scans_all_rows(spark, write):
    path = write("v,day\n" + "1,2024-01-01\n" * 5000 + "n/a,2024-01-01\n")
    assert read_csv(spark, path).dtypes == [("v", "string"), ("day", "date")]
    assert read_csv(spark, path, parse_dates=False).dtypes == [
        ("v", "string"),
        ("day", "string"),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CRLF"])
def test_records_spanning_partitions_round_trip(spark, write, as_if_large, line_end):
    rows = [*make_edge_case_rows(500), (500, "many lines\n" * 300, '""' * 4000)]
    lines = [
        "n,a,b",
        *(f"{n},{quote_csv_field(a)},{quote_csv_field(b)}" for n, a, b in rows),
        "",
    ]
    with configured(spark, SMALL_PARTITION_CONF):
        assert_same_rows(read_csv(spark, write(line_end.join(lines))).collect(), rows)


def test_ambiguous_quote_lines_are_paired_in_order(spark, write):
    df = read_csv(spark, write("only\n" + '"\n"\n' * 5))
    assert df.collect() == [("\n",)] * 5


def test_edge_case_headers_yield_valid_column_names(spark, write):
    df = read_csv(spark, write('\ufeff"two\nlines",a,A,\n1,2,3,4\n'))
    assert df.columns == ["two\nlines", "a", "A_3", "column_4"]
    assert df.collect() == [(1, 2, 3, 4)]


@pytest.mark.parametrize(
    ("text", "fault"),
    [
        ("a,b\n1,2,3\n", "too_many_fields"),
        ("a,b\n1\n", "too_few_fields"),
        ('a,b\n1,"2\n3,4\n', "broken_quoting"),
        ('a,b\n1,"2"x\n', "broken_quoting"),
        ('a,"b\n1,2\n', "broken_quoting"),
        ("", "no header"),
    ],
)
def test_malformed_file_raises(spark, write, text, fault):
    with pytest.raises(MalformedCsvError, match=fault):
        read_csv(spark, write(text))


def test_rejects_invalid_records_without_affecting_valid_ones(spark, write):
    invalid_records = {
        '1,"never closed,x': "broken_quoting",
        '2,5" nail,x': "broken_quoting",
        "3,x": "too_few_fields",
        "4,x,y,z": "too_many_fields",
        "5.0,x,y": "bad_n",
        "99999999999,x,y": "bad_n",
        '"",x,y': "bad_n",
    }
    valid_csv = '10,plain,\n11,"\nstarts on a new line"," b "\n'
    path = write(
        "n,a,b\n" + "".join(f"{record}\n{valid_csv}" for record in invalid_records)
    )
    records = read_csv_with_schema(spark, path, StructType.fromDDL(SCHEMA))
    expected = [(10, "plain", None), (11, "\nstarts on a new line", " b ")] * len(
        invalid_records
    )
    assert_same_rows(records.accepted.collect(), expected)
    assert_same_rows(records.rejected.collect(), invalid_records.items())


def test_folder_conversion_continues_after_failures(spark, write, tmp_path):
    for name in ("good [1].v1.csv", "notes.txt", "LOUD.CSV", "old.csv/deep.csv"):
        write("a,b\n1,é\n1,é\n", name)
    write("a,b\n1,2,3\n", "bad.csv")
    write("a,b\n", "empty.csv")
    output = tmp_path / "out"
    bad, empty, good = sorted(
        convert_folder(spark, str(tmp_path / "raw"), str(output)).collect()
    )
    assert (
        bad[:-1] == ("bad.csv", "failed", 10, None, None, None, None, None)
        and bad.error
    )
    assert empty[:6] == ("empty.csv", "converted", 4, "empty.parquet", 0, 2)
    assert good[:6] == ("good [1].v1.csv", "converted", 14, "good [1].v1.parquet", 2, 2)
    (part_file,) = (output / good.output_name).glob("*.parquet")
    assert good.parquet_bytes == part_file.stat().st_size
    assert good.reduction_pct == pytest.approx(100 * (14 - good.parquet_bytes) / 14)
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "SNAPPY"
    assert not (output / "bad.parquet").exists()


def test_existing_table_is_overwritten_only_on_success(spark, write, tmp_path):
    def convert(text):
        write(text)
        convert_folder(spark, str(tmp_path / "raw"), str(tmp_path))
        return pq.read_table(tmp_path / "table.parquet").to_pydict()

    assert convert("a\n1\n") == {"a": [1]}
    assert convert("b\nx\n") == {"b": ["x"]}
    assert convert("c\n1,2\n") == {"b": ["x"]}


def test_empty_folder_returns_empty_report(spark, tmp_path):
    assert convert_folder(spark, str(tmp_path), str(tmp_path / "out")).isEmpty()


@pytest.mark.parametrize("padding", [0, 2000], ids=["one block", "several blocks"])
def test_multiline_record_with_extra_field_is_fully_rejected(spark, write, padding):
    record = f'1,"pasted: {"x" * padding}\n2,ghost,row\n{"y" * padding}end",z,EXTRA'
    with configured(spark, SMALL_PARTITION_CONF):
        path = write(f"n,a,b\n{record}\n3,real,row\n")
        records = read_csv_with_schema(spark, path, StructType.fromDDL(SCHEMA))
        assert records.accepted.collect() == [(3, "real", "row")]
        assert records.rejected.collect() == [(record, "too_many_fields")]


def test_records_spanning_part_files_round_trip(spark, write, tmp_path):
    rows = [*make_edge_case_rows(12), (12, "kept\n\ufeffmark", "x" * 2000)]
    text = "\n".join(
        [
            "n,a,b",
            *(f"{n},{quote_csv_field(a)},{quote_csv_field(b)}" for n, a, b in rows),
        ]
    )
    for name in (PARTS_MARKER, "part-0"):
        write("", f"table [1].csv/{name}")
    for part_number, line in enumerate(text.split("\n"), start=1):
        write(line + "\n", f"table [1].csv/part-{part_number}")
    assert_same_rows(
        read_csv(spark, str(tmp_path / "raw/table [1].csv")).collect(), rows
    )


def test_only_folders_with_parts_marker_are_converted(spark, write, tmp_path):
    for name in ("good.csv", "subfolder.csv", "unordered.csv"):
        write("a\n1\n", f"{name}/part-0")
        write("2\n", f"{name}/part-1")
    write("3\n", "unordered.csv/part-1-again")
    write("", f"good.csv/{PARTS_MARKER}")
    write("", f"unordered.csv/{PARTS_MARKER}")
    report = convert_folder(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    good, unordered = sorted(report.collect())
    assert good[:6] == ("good.csv", "converted", 6, "good.parquet", 2, 1)
    assert unordered[:2] == ("unordered.csv", "failed")
