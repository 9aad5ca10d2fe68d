"""The command line: load raw files, ask for the four reports, or run any job by name."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from docketlens.catalog import Job, jobs
from docketlens.operators.frames import create_literal_df
from docketlens.operators.loading import CAPITAL_STATE_ID, build_tables
from docketlens.operators.requests import (
    ALL_CASES,
    CASES_MATCHING,
    MAP_MATCHING,
    TIME_PLOT,
)
from docketlens.operators.responses import ResponseCache
from docketlens.plans import reports
from docketlens.plans.inputs import has_index, open_indexed
from docketlens.plans.quality import require_valid, validate_database
from docketlens.session import get_session
from docketlens.sources.court_list import CURRENT_LIST_URL
from docketlens.sources.files import is_same_path
from docketlens.sources.raw_files import (
    read_case_files,
    read_court_page,
    read_state_file,
)
from docketlens.sources.snapshots import list_retained_versions, restore
from docketlens.sources.tables import get_table_path, write_table

_REPORTS = {
    ALL_CASES: reports.case_count_map,
    CASES_MATCHING: reports.case_table_report,
    MAP_MATCHING: reports.match_rate_map,
    TIME_PLOT: reports.frequency_series_report,
}
_MAX_CELL_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name:<30}{_get_job_summary(job)}")
        return
    try:
        result_df = args.action(get_session(), args)
    except ValueError as validation_error:
        parser.error(str(validation_error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"missing input: {error.getMessageParameters()['path']}")
    result_df.show(args.rows, _MAX_CELL_WIDTH)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docketlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name, summary, handler, supports_out=True):
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, metavar="DIR", help="folder of the tables"
        )
        if supports_out:
            subparser.add_argument(
                "--out", metavar="DIR", help="folder to save the results in"
            )
        subparser.add_argument(
            "--rows", type=int, default=60, help="rows to print (default 60)"
        )
        subparser.set_defaults(action=handler)
        return subparser

    load_parser = add_command(
        "load", "Build the tables in --data from raw files.", _load, supports_out=False
    )
    load_parser.add_argument(
        "--states", required=True, metavar="CSV", help="the file of states"
    )
    load_parser.add_argument(
        "--courts", required=True, metavar="HTML", help="the saved list of courts"
    )
    load_parser.add_argument(
        "--cases", required=True, metavar="DIR", help="folder of JSON pages"
    )
    load_parser.add_argument(
        "--capital-state-id", type=int, default=CAPITAL_STATE_ID, metavar="ID"
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="publish only if all checks pass"
    )

    add_command(
        "index",
        "Index the cases, so that searches skip files.",
        _index,
        supports_out=False,
    )
    add_command(
        "compact", "Merge the batches of the cache and of the indexes.", _compact
    )
    add_command(
        "versions",
        "List the kept versions of the tables.",
        _versions,
        supports_out=False,
    )
    restore_parser = add_command(
        "restore", "Make a kept version current again.", _restore, supports_out=False
    )
    restore_parser.add_argument("version", type=int, metavar="VERSION")

    for name, job in _REPORTS.items():
        report_parser = add_command(name, _get_job_summary(job), _report)
        if name == TIME_PLOT:
            report_parser.add_argument("words", nargs="+", metavar="WORD")
        elif name != ALL_CASES:
            report_parser.add_argument(
                "word", metavar="WORD", help="a word, quoted phrase or pattern"
            )

    run_parser = add_command("run", "Run a job by name.", _run)
    run_parser.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    run_parser.add_argument(
        "settings", nargs="*", metavar="NAME=VALUE", help="repeat a name for a list"
    )
    subparsers.add_parser("jobs", help="List the jobs that can be run.")
    return parser


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0].replace("``", "")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    build_tables(
        read_state_file(spark, args.states),
        read_court_page(spark, args.courts, CURRENT_LIST_URL),
        read_case_files(spark, args.cases),
        args.data,
        capital_state_id=args.capital_state_id,
        audit=require_valid if args.strict else None,
    )
    return validate_database(spark, args.data)


def _index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _, index = open_indexed(spark, args.data, args.data)
    return create_literal_df(spark, [(index.update(),)], "newly_indexed_files bigint")


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    obsolete_dirs = []
    for option, directory in {"--data": args.data, "--out": args.out}.items():
        if (
            not directory
            or option == "--out"
            and is_same_path(spark, directory, args.data)
        ):
            continue
        paths = ResponseCache(spark, directory).compact()
        if has_index(spark, directory):
            paths += open_indexed(spark, args.data, directory)[1].compact()
        obsolete_dirs += [
            (option, path.removeprefix(directory).lstrip("/")) for path in paths
        ]
    return create_literal_df(spark, obsolete_dirs, "under string, unread_folder string")


def _versions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    rows = (
        (version.number, name, get_table_path(version.folder_of(".", name), name))
        for version in list_retained_versions(spark, args.data)
        for name in sorted(version.slots)
    )
    return create_literal_df(spark, rows, "version bigint, table string, path string")


def _restore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    restore(spark, args.data, args.version)
    return _versions(spark, args)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report_kwargs = {
        name: getattr(args, name) for name in ("word", "words") if name in args
    }
    if not args.out:
        print("The report is only shown. Give --out to save it.", file=sys.stderr)
    return _REPORTS[args.command](spark, args.data, args.out, **report_kwargs)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = jobs()[args.job]
    parameters = parse_job_parameters(job, args.settings)
    if "out_dir" in inspect.signature(job).parameters:
        parameters["out_dir"] = args.out
    result_df = job(spark, args.data, **parameters)
    return (
        write_table(result_df, args.out, f"{args.job}_result")
        if args.out
        else result_df
    )


def parse_job_parameters(job: Job, settings: Sequence[str]) -> dict:
    """Parse ``name=value`` strings into job kwargs, casting each to the type of its default."""
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default not in (parameter.empty, None)
    }
    parameters = {}
    for setting in settings:
        name, separator, raw_value = setting.partition("=")
        if not separator or name not in defaults:
            valid_names = ", ".join(defaults) or "none"
            raise ValueError(
                f"'{setting}' sets no parameter of {job.__name__}, which has: {valid_names}"
            )
        if isinstance(defaults[name], tuple):
            parameters.setdefault(name, []).extend([raw_value] if raw_value else [])
        else:
            parameters[name] = type(defaults[name])(raw_value)
    return parameters
