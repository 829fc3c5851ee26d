"""Command-line interface: ``python -m meterloom run JOB ...`` and ``python -m meterloom query NAME``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame

from meterloom.config import JobConfig
from meterloom.plans import households, learning, published, series, stages
from meterloom.queries.catalog import QUERIES
from meterloom.session import build_session
from meterloom.sources.writers import write_parquet
from meterloom.streaming import jobs as streams

JOBS = {
    job.__name__.replace("_", "-"): job
    for job in (
        stages.split_files,
        stages.export_records,
        stages.build_candidates,
        stages.resolve_candidates,
        stages.impute_readings,
        stages.audit_candidates,
        stages.audit_readings,
        series.build_series,
        series.quarantine_lines,
        series.load_deliveries,
        series.withdraw_files,
        series.trace_deliveries,
        series.export_series,
        series.apply_corrections,
        published.load_archives,
        published.merge_series_files,
        published.extract_meters,
        published.validate_series,
        published.publish_archives,
        households.build_cohort,
        households.gather_cohort,
        households.screen_households,
        households.build_features,
        households.prepare_from_archives,
        households.features_from_exchange,
        learning.segment_meters,
        learning.backtest_forecast,
        learning.learn_gap_filling,
        streams.follow_records,
        streams.follow_entries,
        streams.follow_settled_readings,
        streams.follow_series,
        streams.follow_reporting_gaps,
        streams.follow_daily_totals,
        streams.follow_zero_run_alerts,
        streams.follow_cohort_readings,
    )
}

# CLI options forwarded to any job or query that has a parameter of the same name.
_PARAMETERS = ("meter_id", "meters", "files", "seed")

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("meterloom").setLevel(logging.INFO)
    result = _run_jobs(options) if options.command == "run" else _run_query(options)
    if options.result:
        write_parquet(result, options.result)


def _run_jobs(options: argparse.Namespace) -> DataFrame:
    config = JobConfig.from_json(options.config)
    jobs = _bind_parameters([JOBS[name] for name in options.jobs], options)
    spark = build_session()
    for name, job in zip(options.jobs, jobs, strict=True):
        result = job(spark, config)
        log.info("finished %s", name)
    return result


def _run_query(options: argparse.Namespace) -> DataFrame:
    (query,) = _bind_parameters([QUERIES[options.name]], options)
    result = query(build_session(), options.tables)
    if not options.result:
        result.show()
    return result


def _bind_parameters(
    functions: list[Callable], options: argparse.Namespace
) -> list[Callable]:
    """Bind CLI options to the functions that accept them. Exit on a missing required option or an unused one."""
    provided = {
        name: value
        for name in _PARAMETERS
        if (value := getattr(options, name)) is not None
    }
    function_params = [signature(function).parameters for function in functions]
    for name in _PARAMETERS:
        declared, option = [
            params[name] for params in function_params if name in params
        ], f"--{name.replace('_', '-')}"
        if name in provided and not declared:
            _build_parser().error(f"{option} does not apply here")
        if name not in provided and any(
            param.default is param.empty for param in declared
        ):
            _build_parser().error(f"{option} is required here")
    return [
        partial(
            function,
            **{name: value for name, value in provided.items() if name in params},
        )
        for function, params in zip(functions, function_params, strict=True)
    ]


def _build_parser() -> argparse.ArgumentParser:
    description = "Smart-meter electricity data on Spark. @FILE stands for the lines of a file, such as a list of ids."
    parser = argparse.ArgumentParser(
        prog="meterloom", description=description, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_subcommand(
        name: str, help_text: str, choices: dict[str, Callable]
    ) -> argparse.ArgumentParser:
        epilog = "\n".join(
            f"  {key}\n      {function.__doc__.splitlines()[0]}"
            for key, function in choices.items()
        )
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("--meter-id", metavar="ID", help="the meter to look up")
        subparser.add_argument(
            "--meters", nargs="+", metavar="ID", help="the meters to merge or extract"
        )
        subparser.add_argument(
            "--files", nargs="+", metavar="NAME", help="the exchange files to withdraw"
        )
        subparser.add_argument(
            "--seed", type=int, help="decides which meter is sampled"
        )
        return subparser

    run_parser = add_subcommand("run", "run jobs in the order given", JOBS)
    run_parser.add_argument(
        "jobs",
        nargs="+",
        choices=JOBS,
        metavar="JOB",
        help="any of the jobs listed below",
    )
    run_parser.add_argument(
        "--config",
        required=True,
        help="JSON file with the data folder and other settings",
    )
    run_parser.add_argument(
        "--result", help="also store the last job's result here, as Parquet"
    )

    query_parser = add_subcommand(
        "query", "run a ready-made query over landed tables", QUERIES
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="QUERY", help="one of the queries listed below"
    )
    query_parser.add_argument(
        "--tables", required=True, help="folder with one <name>.parquet per table"
    )
    query_parser.add_argument(
        "--result",
        help="store the result here as Parquet, instead of showing its first rows",
    )
    return parser
