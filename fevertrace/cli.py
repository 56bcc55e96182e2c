"""Command-line interface: run an analysis on a data directory, or a report on CSV or text files."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fevertrace import jobs, plans, streaming
from fevertrace.jobs.corpus import rank_words_in_files
from fevertrace.jobs.reports import run_outbreak_study, run_search_report
from fevertrace.session import build_session
from fevertrace.sources.files import store_parquet
from fevertrace.sources.tables import TABLES, Source

Analysis = Callable[[SparkSession, str], DataFrame]
FILE_FORMATS = ("parquet", "csv")
REPORTS = {"search-report": run_search_report, "outbreak-study": run_outbreak_study}


def discover_analyses() -> dict[str, Analysis]:
    """Return all public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, jobs, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, _is_analysis)
        if function.__module__ == module.__name__
    }


def _is_analysis(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    has_expected_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_expected_params and signature.return_annotation is DataFrame


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    analyses = discover_analyses()
    parser = _build_parser(analyses)
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, analysis in analyses.items():
            settings = "".join(
                f" [{p.name}={p.default}]"
                for p in _get_setting_parameters(analysis).values()
            )
            print(f"{name}{settings}: {inspect.getdoc(analysis).splitlines()[0]}")
        return
    try:
        overrides = dict(
            _parse_setting(analyses[options.name], text) for text in options.settings
        )
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(options.master)
    match options.command:
        case "search-report" | "outbreak-study":
            report = REPORTS[options.command]
            result = report(
                spark, options.input_dir, options.output_dir, options.line_breaks
            )
        case "top-words":
            result = rank_words_in_files(spark, options.books, options.stop_list)
        case _:
            result = analyses[options.name](
                spark, _resolve_sources(spark, options), **overrides
            )
            result = store_parquet(result, options.output) if options.output else result
    result.show(options.show, truncate=False)


def _resolve_sources(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, Source]:
    """Resolve each table's source from the data directory, applying path and column overrides."""
    sources = {
        name: table.source(spark, options.data_dir) for name, table in TABLES.items()
    }
    for file_format in FILE_FORMATS:
        sources |= {
            name: Source(path, file_format) for name, path in vars(options)[file_format]
        }
    for qualified_column, source_column in options.column:
        name, _, column = qualified_column.partition(".")
        sources[name] = replace(
            sources[name], names={**sources[name].names, column: source_column}
        )
    return sources


def _make_assignment_parser(
    valid_names: Collection[str],
) -> Callable[[str], tuple[str, str]]:
    def parse_assignment(text: str) -> tuple[str, str]:
        name, _, value = text.partition("=")
        if name not in valid_names or not value:
            raise argparse.ArgumentTypeError(
                f"{text!r} does not assign to one of {sorted(valid_names)}"
            )
        return name, value

    return parse_assignment


def _get_setting_parameters(analysis: Analysis) -> dict[str, inspect.Parameter]:
    """Return the parameters after ``spark`` and ``data_dir`` that can be set from the CLI.

    Keyword-only parameters take tables, so they are excluded.
    """
    parameters = list(inspect.signature(analysis).parameters.values())[2:]
    return {p.name: p for p in parameters if p.kind is not p.KEYWORD_ONLY}


def _parse_setting(analysis: Analysis, assignment: str) -> tuple[str, object]:
    """Parse ``name=value``, converting the value to the type of that parameter's default."""
    name, _, text = assignment.partition("=")
    if name not in _get_setting_parameters(analysis):
        raise ValueError(f"{analysis.__name__} has no setting {name!r}")
    converters = {int: int, float: float, bool: _read_flag, date: date.fromisoformat}
    return name, converters.get(
        type(_get_setting_parameters(analysis)[name].default), str
    )(text)


def _read_flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text.lower() == "true"


def _build_parser(analyses: dict[str, Analysis]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fevertrace", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=50, help="rows to print (default: 50)"
    )
    parser.set_defaults(settings=[])
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the analyses")

    run_parser = subparsers.add_parser(
        "run", help="run an analysis on a folder of Parquet or CSV tables"
    )
    run_parser.add_argument(
        "name", choices=analyses, metavar="name", help="one of the listed analyses"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "settings", nargs="*", metavar="setting=value", help="as shown by list"
    )
    run_parser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    for file_format in FILE_FORMATS:
        run_parser.add_argument(
            f"--{file_format}",
            type=_make_assignment_parser(TABLES),
            action="append",
            default=[],
            metavar="table=path",
            help=f"read a table from this {file_format} file or folder",
        )
    run_parser.add_argument(
        "--column",
        type=_make_assignment_parser(
            [f"{name}.{col}" for name in TABLES for col in TABLES[name].columns]
        ),
        action="append",
        default=[],
        metavar="table.column=name",
        help="what your files call a column",
    )

    for name in REPORTS:
        report_parser = subparsers.add_parser(
            name, help=f"write the {name.replace('-', ' ')} from CSV"
        )
        report_parser.add_argument(
            "input_dir", help="holds a CSV folder named after each table"
        )
        report_parser.add_argument("output_dir")
        report_parser.add_argument(
            "--no-line-breaks",
            dest="line_breaks",
            action="store_false",
            help="no value spans lines, so large files can be split among tasks",
        )

    words_parser = subparsers.add_parser(
        "top-words", help="rank the words of text files"
    )
    words_parser.add_argument("books")
    words_parser.add_argument(
        "--stop-list", help="text file with one stop word per line"
    )
    return parser
