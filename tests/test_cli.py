"""End-to-end CLI tests, from CSV input to fuzzy membership output."""

import pytest

from softbins.cli import main
from tests.comparing import collect_sorted_rows
from tests.samples import make_iris_rows, create_df


def test_fit_describe_and_apply(spark, tmp_path, capsys):
    csv_path, model_path, input_path, output_path = (
        str(tmp_path / name) for name in ("iris.csv", "model", "new", "out")
    )
    lines = [
        "a,b,c,d,species",
        *(
            ",".join(map(str, [*features, label]))
            for label, features in make_iris_rows()
        ),
    ]
    (tmp_path / "iris.csv").write_text("\n".join(lines))
    main(
        [
            "fit",
            csv_path,
            model_path,
            *"--format csv --num-features 4 --max-bins 30 --categorical 1 2 --shard-by".split(),
        ]
    )
    fit_output = capsys.readouterr().out
    assert "feature 0: 4.3, 5.85, 7.9" in fit_output

    main(["describe", model_path])
    assert capsys.readouterr().out == fit_output

    create_df(
        spark,
        [(7, 5.85, 0.0, 0.0, 9.0)],
        "id int, a double, b double, c double, d double",
    ).write.parquet(input_path)
    main(
        [
            "apply",
            input_path,
            model_path,
            output_path,
            *"--columns a b c d --keep id".split(),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [
        (7, 0, 1, 1.0),
        (7, 3, 4, 1.0),
    ]


@pytest.mark.parametrize(
    "options, message",
    [(["--sample-fraction", "2"], "sample_fraction"), ([], "does not exist")],
)
def test_invalid_arguments_exit_with_error_message(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit) as exc_info:
        main(["fit", str(tmp_path / "missing"), str(tmp_path / "model"), *options])
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
