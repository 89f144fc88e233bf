"""Command-line interface. Each entry point is a subcommand, with its keyword arguments as options.

The exit status is 0 on success, 1 on job failure and 2 on a usage error.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from importlib import import_module
from typing import Literal, get_args, get_origin

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from breachbook.errors import JobError
from breachbook.session import get_session
from breachbook.sources.store import open_output

PACKAGES = (
    "plans",
    "ingest",
    "quality",
    "maintenance",
    "insights",
    "estimates",
    "models",
    "streaming",
    "explore",
)

# Help text is shared: an option has the same meaning in every job that accepts it.
OPTION_HELP = {
    "batch": "the name of this batch of lines",
    "batches": "how many commits to divide the backlog into",
    "compact": "after catching up, merge the small files that the batches have left",
    "cutoff": "the publication covers what had arrived by this ISO date or time",
    "decimal_mark": "the mark in printed numbers",
    "deviations": "how many standard deviations from the mean a value may lie",
    "every": "keep running, and look for new files this often, such as '1 minute'",
    "first_year": "the first year that the trend line is fitted to",
    "holdout_from": "the first year that the model doesn't learn from",
    "instant": "the moment to reproduce, as an ISO date or time",
    "k": "how many ranks or clusters to give",
    "label_one_in": "a label is a feature if at least one in this many training incidents has it",
    "last_year": "the last year that the trend line is fitted to",
    "max_sources": "how many of the commonest sources to learn",
    "min_confidence_pct": "how often a rule must hold, in percent",
    "min_fields": "the fewest fields that a line may have",
    "min_incidents": "the fewest incidents that a group needs to take part",
    "min_openings": "the fewest openings that make a wave",
    "min_years": "the fewest years in which a series must be seen",
    "mode": "whether to replace existing output or fail on it",
    "numbered": "take each file's id from its name, such as 7.csv, instead of hashing its path",
    "one_in": "report what at least one in this many incidents has",
    "only": "run these reports instead of all twelve",
    "percent": "the share of the total loss to cover",
    "period": "the span of arrival times that is stored, and rewritten, together",
    "replace": "replace a different batch that is stored under the same name",
    "resamples": "how many resamples to draw",
    "seed": "the same seed gives the same result",
    "size": "how many incidents to draw per country",
    "strict": "fail on an invalid line instead of setting it aside",
    "sweeps": "how many times to update every effect",
    "token": "the cell value to count",
    "tokenizer": "a tokenizer's JSON file, instead of the default one in TOKENIZER_DIR",
}

_log = logging.getLogger("breachbook")


def discover_entry_points(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map command names to the public functions of the packages' `queries` modules."""
    modules = [import_module(f"breachbook.{package}.queries") for package in packages]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = PACKAGES) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    _log.setLevel(logging.INFO)
    jobs = discover_entry_points(packages)
    options = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("command")]
    try:
        spark = get_session(options.pop("cores"), options.pop("memory"))
        _run_job(spark, job, options.pop("input"), **options)
    except (JobError, PySparkException, ValueError) as exc:
        _log.error("%s", exc)
        return 1
    return 0


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    source: str,
    output: str | None,
    **options,
) -> None:
    job_writes_output = "output" in inspect.signature(job).parameters
    paths = [source, output] if job_writes_output else [source]
    result = job(spark, *paths, **options)
    if output is None:
        result.show(truncate=60)
        return
    store = open_output(spark, output)
    if not job_writes_output:
        store.replace("result", result)
    for table in store.tables():
        print(table, store.folder(table), sep="\t")


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "breachbook", description="Security-incident analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        _, input_param, *params = inspect.signature(job).parameters.values()
        csv_hint = ", or CSV files" if input_param.name == "source" else ""
        command.add_argument("input", help=f"the folder of the input tables{csv_hint}")
        command.add_argument(
            "output", nargs="?", help="the output folder; omit it to see rows"
        )
        command.add_argument(
            "--cores", type=int, help="run on this machine, with this many cores"
        )
        command.add_argument(
            "--memory", default="8g", help="with --cores (default: %(default)s)"
        )
        for param in params:
            if param.name != "output":
                command.add_argument(
                    f"--{param.name.replace('_', '-')}", **_argparse_kwargs(param)
                )
    return parser


def _argparse_kwargs(param: inspect.Parameter) -> dict:
    annotation = param.annotation
    help_text = OPTION_HELP[param.name]
    if annotation is bool:
        return {"action": "store_true", "help": help_text}
    if param.default not in (None, ()):
        help_text += " (default: %(default)s)"
    kwargs = {"default": param.default, "help": help_text}
    if get_origin(annotation) is Literal:
        return kwargs | {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return kwargs | {"nargs": "+"}
    parsers = {int: int, float: float, datetime: _instant, datetime | None: _instant}
    return kwargs | {"type": parsers.get(annotation, str)}


def _instant(text: str) -> datetime:
    """Parse an ISO date or timestamp, defaulting to UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
