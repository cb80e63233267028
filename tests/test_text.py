"""Tests for LibSVM and CSV parsing. The malformed lines are synthetic."""

import pytest
from pyspark.ml.functions import vector_to_array

from softbins.sources import text
from softbins.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows
from tests.samples import create_df

LIBSVM_VALID_CASES = {
    "1 1:2 3:-4.5": (1.0, [2.0, 0.0, -4.5]),
    "\ufeff\ufeff +2.  0002:.5e1 \t\r": (2.0, [0.0, 5.0, 0.0]),
    "-1e-999": (0.0, [0.0, 0.0, 0.0]),
}
LIBSVM_INVALID_CASES = {
    "1 0:2": "index_out_of_range",
    "1 4:2": "index_out_of_range",
    "1 99999999999999999999:2": "index_out_of_range",
    "1 2:1 2:1": "indexes_not_ascending",
    "1 3:1 2:1": "indexes_not_ascending",
    "1" + " 1:1" * 50_000: "indexes_not_ascending",
    "1 1:1e999": "number_too_large",
    "1 1:NaN": "malformed_line",
    "1 1:2d": "malformed_line",
    "1\t1:2": "malformed_line",
    "1:2 2:3": "malformed_line",
    "1 1:2 # note": "malformed_line",
    "1 1:３": "malformed_line",
    "1 1:2\u2028": "malformed_line",
    " \ufeff1 1:2": "malformed_line",
}
CSV_VALID_CASES = {
    "1,2,3,0": (0.0, [1.0, 2.0, 3.0]),
    "\ufeff +1. ,\t.5 , -3e2,2\r": (2.0, [1.0, 0.5, -300.0]),
}
CSV_INVALID_CASES = {
    "a,b,c,kind": "not_a_number",
    '"1",2,3,0': "not_a_number",
    "1,,3,0": "not_a_number",
    "1,2 2,3,0": "not_a_number",
    "Infinity,2,3,0": "not_a_number",
    "1,2,3,0,": "wrong_field_count",
    "1;2;3;0": "wrong_field_count",
    "# note": "wrong_field_count",
    "1," * 50_000 + "1": "wrong_field_count",
    "1e999,2,3,0": "number_too_large",
}
BLANK_LINES = [None, "", " \t\r", "\ufeff"]

parametrize_formats = pytest.mark.parametrize(
    "parse, read, good, bad, skipped",
    [
        (
            text.parse_libsvm,
            text.read_libsvm,
            LIBSVM_VALID_CASES,
            LIBSVM_INVALID_CASES,
            [*BLANK_LINES, " # 1 1:2"],
        ),
        (
            text.parse_csv,
            text.read_labeled_csv,
            CSV_VALID_CASES,
            CSV_INVALID_CASES,
            BLANK_LINES,
        ),
    ],
    ids=["libsvm", "csv"],
)


def create_lines_df(spark, raw_lines):
    return create_df(
        spark,
        [(i, i % 3, line) for i, line in enumerate(raw_lines)],
        SCHEMAS["csv_lines"],
    )


@parametrize_formats
def test_parser_assigns_status_to_every_line(spark, parse, read, good, bad, skipped):
    parsed_df = parse(create_lines_df(spark, [*good, *bad, *skipped]), 3)
    actual = collect_sorted_rows(
        parsed_df, "line_id", "status", "reason", "label", "features"
    )
    assert [row[1:] for row in actual] == [
        *(("good", None, *vector) for vector in good.values()),
        *(("bad", reason, None, None) for reason in bad.values()),
        *[("skipped", None, None, None)] * len(skipped),
    ]


@parametrize_formats
def test_file_reader_matches_in_memory_parsing(
    spark, tmp_path, parse, read, good, bad, skipped
):
    lines_df = create_lines_df(spark, [*good, *bad, *skipped] * 2)
    input_dir = tmp_path / "files"
    quarantine_dir = tmp_path / "bad"
    text.write_line_files(lines_df, str(input_dir))
    assert len(list(input_dir.glob("file_id=*/part-*"))) == 3
    parsed_df = read(spark, str(input_dir), 3)
    columns = ["file_id", "status", "reason", "label", "features"]
    assert collect_sorted_rows(parsed_df, *columns) == collect_sorted_rows(
        parse(lines_df, 3), *columns
    )
    assert collect_sorted_rows(
        text.stage_valid_lines(parsed_df, str(quarantine_dir)), "label", "features"
    ) == sorted([*good.values()] * 2)
    assert collect_sorted_rows(
        spark.read.parquet(str(quarantine_dir)), "raw_line", "reason"
    ) == sorted([*bad.items()] * 2)


def test_libsvm_reader_matches_builtin_reader_on_valid_input(spark, tmp_path):
    path = tmp_path / "points.txt"
    path.write_text("# header\n0 1:0.5 700:2\n\n1 2:-1e3 3:4 1000:7\n2\n")
    builtin_df = spark.read.format("libsvm").option("numFeatures", 1000).load(str(path))
    expected = collect_sorted_rows(
        builtin_df.select("label", vector_to_array("features"))
    )
    assert (
        collect_sorted_rows(text.vectors(text.read_libsvm(spark, str(path), 1000)))
        == expected
    )
