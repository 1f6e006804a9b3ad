import csv
import gzip
import io
import random
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, assert_job_fails, settings
from tillhouse.errors import InvalidInputError
from tillhouse.functions.csv_text import NULL_MARKERS
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.csv_records import ReadStrategy, choose_read_strategy
from tillhouse.sources.jsonl_files import read_jsonl
from tillhouse.sources.locations import Source


@pytest.fixture
def folder_of(tmp_path):
    """Provide a function that writes each text to its own file and returns the directory path."""

    def write_files(*texts: str) -> str:
        for index, text in enumerate(texts):
            (tmp_path / f"part-{index}.txt").write_bytes(text.encode())
        return str(tmp_path)

    return write_files


@given(
    st.lists(st.tuples(*[st.text('a,"\n\r \\#é\t', max_size=5)] * 3), min_size=100),
    st.randoms(),
)
def test_csv_round_trip_across_line_endings_and_input_splits(
    spark, tmp_path_factory, records, rng
):
    path = tmp_path_factory.mktemp("csv") / "file.csv"
    line_endings = rng.choice([["\n", "\r\n"], ["\n"], ["\r\n"]])
    with path.open("w", newline="", encoding="utf-8") as file:
        for record in [("a", "b", "c"), *records]:
            csv.writer(buffer := io.StringIO()).writerow(record)
            file.write(
                buffer.getvalue().removesuffix("\r\n") + rng.choice(line_endings)
            )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "150"}):
        df = read_csv(spark, str(path), "a string, b string, c string")
        assert_rows_equal(df, [[cell or None for cell in record] for record in records])


@pytest.mark.parametrize(
    ("alphabet", "reading"),
    [('a," \\#é\t', ReadStrategy.BY_LINE), ('a," \\#é\t\n', ReadStrategy.BY_FILE)],
)
def test_csv_round_trip_with_native_spark_parser(spark, folder_of, alphabet, reading):
    rng, buffer = random.Random(0), io.StringIO()
    cells = ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(6000)]
    records = [*zip(cells[::2], cells[1::2]), ("the", "end, quoted")]
    csv.writer(buffer, lineterminator="\n").writerows([("a", "b"), *records])
    location = folder_of(buffer.getvalue())
    assert choose_read_strategy(spark, location) == reading
    assert_rows_equal(
        read_csv(spark, location), [(a or None, b or None) for a, b in records]
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        assert choose_read_strategy(spark, location) != ReadStrategy.BY_FILE


@pytest.mark.parametrize("note", ["plain", "a\r\nb", "a\n\n\r\n \n,b\r" * 9], ids=len)
def test_mixed_line_endings_preserve_values_and_record_boundaries(
    spark, folder_of, note
):
    location = folder_of(
        f'\ufeffid,note,x\r\n1,a\n2,12" b\n\r\n3,"{note}"\r\n',
        f'\nid,note,x\n4,"{note}",NA\r\n5,c,d',
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "20"}):
        assert_rows_equal(
            read_csv(spark, location),
            [
                (1, "a", None),
                (2, '12" b', None),
                (3, note, None),
                (4, note, None),
                (5, "c", "d"),
            ],
        )


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        ('a,b\n1,"x\n2,y\n', "quote is never closed in .*part-1.txt"),
        ("a,b\n1,2,\n", "longer than its header in .*part-1.txt"),
        ("b,a\n1,2\n", "CSV header does not conform"),
    ],
)
def test_detects_malformed_csv_with_multiline_records(
    spark, folder_of, second_file, message
):
    with assert_job_fails(message):
        read_csv(
            spark, folder_of('a,b\n1,"x\ny"\n', second_file), "a int, b string"
        ).count()


def test_types_are_inferred_from_all_cells_unless_declared(spark, folder_of):
    header = "id,price,opt.in,day,unused,phone,at\n"
    location = folder_of(
        header + "1,2,True,2024-01-02,,007,2024-03-10 02:30:00.000001\n",
        header + "NA, 2.5 ,false,2024-01-03,null,008,\n",
    )
    df = read_csv(spark, location, "at timestamp_ntz, phone string, absent int")
    assert df.columns == header.strip().split(",")
    assert dict(df.dtypes)["unused"] == "double"
    assert_rows_equal(
        df,
        [
            (
                1,
                2.0,
                True,
                "2024-01-02",
                None,
                "007",
                datetime(2024, 3, 10, 2, 30, 0, 1),
            ),
            (None, 2.5, False, "2024-01-03", None, "008", None),
        ],
    )


def test_null_markers_require_exact_match(spark, folder_of):
    non_markers = ["na", " NA", "Null"]
    records = "".join(f'{cell},"{cell}"\n' for cell in [*NULL_MARKERS, *non_markers])
    expected = [(None, None)] * 19 + [(cell, cell) for cell in non_markers]
    assert_rows_equal(read_csv(spark, folder_of("bare,quoted\n" + records)), expected)


@pytest.mark.parametrize("multi_line", [True, False])
def test_short_records_are_padded_and_empty_lines_skipped(spark, folder_of, multi_line):
    df = read_csv(spark, folder_of('a,b,c\n\n1,"x,y,z"\n\n2\n'), multi_line=multi_line)
    assert_rows_equal(df, [(1, "x,y,z", None), (2, None, None)])


@pytest.mark.parametrize("multi_line", [True, False])
@pytest.mark.parametrize("record", ["1,2,3", "1,2,", "1,2,,,5"])
def test_record_with_extra_fields_fails_despite_column_pruning(
    spark, folder_of, record, multi_line
):
    df = read_csv(
        spark, folder_of(f"a,b\n1,2\n{record}\n"), "a int, b int", multi_line=multi_line
    )
    for action in (df.collect, df.select("a").collect, df.count):
        with assert_job_fails(f"longer than its header in .*part-0.txt: {record}"):
            action()


def test_value_not_matching_declared_type_fails(spark, folder_of):
    with assert_job_fails("id must be bigint, but is: x7"):
        read_csv(spark, folder_of("id\n1\nx7\n"), "id bigint").collect()


def test_files_with_mismatched_headers_fail(spark, folder_of):
    with assert_job_fails("CSV header does not conform"):
        read_csv(spark, folder_of("a,b\n1,2\n", "b,a\n2,1\n")).collect()


def test_blank_and_duplicate_column_names(spark, folder_of):
    text = ",a,A,a\n0,1,2,3\n"
    df = read_csv(spark, folder_of(text))
    assert df.first().asDict() == {"unnamed": 0, "a": 1, "A_1": 2, "a_2": 3}
    with pytest.raises(InvalidInputError, match="blank or repeated column names"):
        read_csv(spark, folder_of(text, text))


def test_header_only_csv_is_empty_and_missing_header_fails(spark, folder_of):
    df = read_csv(spark, folder_of("a,b\n"))
    assert (df.dtypes, df.count()) == ([("a", "string"), ("b", "string")], 0)
    with pytest.raises(InvalidInputError, match="no CSV header"):
        read_csv(spark, folder_of(""))


def test_large_csv_with_single_line_records_is_split_into_partitions_by_default(
    spark, folder_of
):
    location = folder_of("n\n" + "".join(f"{n}\n" for n in range(5000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(spark, location, "n bigint")
        assert df.rdd.getNumPartitions() > 4
        assert_rows_equal(df, [(n,) for n in range(5000)])


def test_reads_compressed_files(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(b'id,note\n1,"x\ny"\n'))
    assert_rows_equal(read_csv(spark, str(tmp_path)), [(1, "x\ny")])


def test_jsonl_schema_includes_all_keys_and_preserves_nesting(spark, folder_of):
    text = '{"id": "a", "tags": ["x"]}\r\n\n\u3000\n{"id": "b", "meta": {"sla": 4}}'
    df = read_jsonl(spark, folder_of(text))
    assert df.columns == ["id", "meta", "tags"]
    assert_rows_equal(df, [("a", None, ["x"]), ("b", (4,), None)])


def test_declared_schema_does_not_add_or_drop_columns(spark, folder_of):
    location = folder_of('{"id": 7, "orderID": 10, "Status": "a", "status": "b"}')
    df = read_jsonl(spark, location, "id string, order_id bigint")
    assert df.first().asDict() == {
        "id": "7",
        "Status_1": "a",
        "orderID": 10,
        "status": "b",
    }
    with assert_job_fails("status must be bigint, but is: b"):
        read_jsonl(spark, location, "status bigint").collect()


def test_jsonl_schema_inference_handles_mixed_and_unknown_types(spark, folder_of):
    text = '{"a": 1, "b": 1, "c": null, "d": {}, "e": {"x y": []}}\n{"a": 2.5, "b": [true]}'
    assert_rows_equal(
        read_jsonl(spark, folder_of(text)),
        [(1.0, "1", None, "{}", ([],)), (2.5, "[true]", None, None, None)],
    )


@pytest.mark.parametrize("schema", [None, "z int"])
@pytest.mark.parametrize(
    "line", ["{bad", "{'z':1}", '{"z":1} junk', '{"z":1},{"z":2}', "[1]"]
)
def test_jsonl_with_one_malformed_line_fails(spark, folder_of, line, schema):
    with assert_job_fails("Malformed JSON line in .*part-0.txt"):
        read_jsonl(spark, folder_of(f'{{"z": 0}}\n{line}\n'), schema).collect()


def test_jsonl_with_only_blank_lines_fails(spark, folder_of):
    with pytest.raises(ValueError, match="is empty"):
        read_jsonl(spark, folder_of("\n\t\n  \n"))


def test_source_fingerprint_changes_when_files_change(spark, folder_of):
    source = Source(folder_of("a\n1\n"), "csv")
    original_fingerprint = source.fingerprint(spark)
    assert source.fingerprint(spark) == original_fingerprint
    folder_of("a\n1\n2\n")
    assert source.fingerprint(spark) != original_fingerprint
