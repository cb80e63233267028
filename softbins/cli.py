"""Command line: fit a model on files, describe it, or apply it to new rows."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from softbins.fitting import fit
from softbins.model import FuzzyModel
from softbins.operators.values import as_vectors
from softbins.session import build_session
from softbins.settings import FitSettings
from softbins.sources import text

_TEXT_READERS = {"libsvm": text.read_libsvm, "csv": text.read_labeled_csv}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. On invalid parameters or input, print an error and exit with code 2."""
    parser = _parser()
    args = parser.parse_args(argv)
    try:
        args.run(SparkSession.getActiveSession() or build_session(args.master), args)
    except (ValueError, AnalysisException) as exc:
        parser.exit(2, f"softbins: {exc}\n")


def _fit(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {field.name: getattr(args, field.name) for field in fields(FitSettings)}
    settings = FitSettings(
        **{name: value for name, value in options.items() if value is not None}
    )
    if args.format in _TEXT_READERS:
        if settings.num_features is None:
            raise ValueError(f"--num-features is required for {args.format} input")
        parsed = _TEXT_READERS[args.format](spark, args.input, settings.num_features)
        model = fit(
            text.stage_valid_lines(parsed, args.quarantine),
            by=args.by,
            **vars(settings),
        )
    else:
        rows = _read_table(spark, args)
        model = fit(
            rows,
            label=args.label,
            by=args.by,
            quarantine=args.quarantine,
            **vars(settings),
        )
    model.save(args.model)
    _report(model)


def _describe(spark: SparkSession, args: argparse.Namespace) -> None:
    _report(FuzzyModel.load(spark, args.model))


def _apply(spark: SparkSession, args: argparse.Namespace) -> None:
    model = FuzzyModel.load(spark, args.model)
    transform = model.strongest_sets if args.strongest else model.fuzzify
    transform(_read_table(spark, args), args.keep).write.parquet(args.output)


def _read_table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return as_vectors(
        spark.read.load(args.input, args.format), args.columns or args.features
    )


def _report(model: FuzzyModel) -> None:
    if not model.by:
        print(model.listing())
    model.complexity().show()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="softbins", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    input_parser = argparse.ArgumentParser(add_help=False)
    input_parser.add_argument("input", help="file or folder to read")
    input_parser.add_argument(
        "--features", default="features", help="array or vector column"
    )
    input_parser.add_argument(
        "--columns", nargs="+", help="numeric columns to use instead of --features"
    )

    fit_parser = subparsers.add_parser(
        "fit", parents=[input_parser], help="learn fuzzy sets and save the model"
    )
    fit_parser.add_argument("model", help="new folder for the model")
    fit_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", *_TEXT_READERS]
    )
    fit_parser.add_argument("--label", default="label", help="class column")
    fit_parser.add_argument(
        "--by", nargs="+", default=(), help="fit one model per group of these columns"
    )
    fit_parser.add_argument(
        "--quarantine", help="table that receives the unusable rows or lines"
    )
    fit_parser.add_argument(
        "--shard-by", nargs="*", help="shard columns; none given means one shard"
    )
    fit_parser.add_argument(
        "--categorical", nargs="+", type=int, help="features to leave out"
    )
    for name in ("num-features", "num-classes", "max-bins", "seed"):
        fit_parser.add_argument(f"--{name}", type=int)
    for name in ("min-info-gain", "sample-fraction", "min-instances-ratio"):
        fit_parser.add_argument(f"--{name}", type=float)
    for name in ("impurity", "strategy", "sample-key"):
        fit_parser.add_argument(f"--{name}")
    fit_parser.set_defaults(run=_fit)

    describe_parser = subparsers.add_parser(
        "describe", help="print a saved model and its complexity"
    )
    describe_parser.add_argument("model", help="folder of a saved model")
    describe_parser.set_defaults(run=_describe)

    apply_parser = subparsers.add_parser(
        "apply", parents=[input_parser], help="write the memberships of new rows"
    )
    apply_parser.add_argument("model", help="folder of a saved model")
    apply_parser.add_argument("output", help="new Parquet table")
    apply_parser.add_argument("--format", default="parquet", choices=["parquet", "orc"])
    apply_parser.add_argument(
        "--keep", nargs="+", required=True, help="columns that identify a row"
    )
    apply_parser.add_argument(
        "--strongest", action="store_true", help="only each value's strongest set"
    )
    apply_parser.set_defaults(run=_apply)
    return parser
