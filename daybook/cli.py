"""Load daily booking and customer files into a warehouse, and run reports on them."""

import inspect
import logging
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybook.catalog import JOBS
from daybook.errors import BatchRefused, DaybookError
from daybook.operators.batches import pair_landed_files, with_status
from daybook.operators.scd2 import MergeRule
from daybook.plans import retention, rollback
from daybook.plans.daily_load import DailyLoad, Outcome
from daybook.plans.events import enqueue_warehouse_events
from daybook.plans.quarantine import QuarantiningSource
from daybook.plans.watching import load_changed_batches
from daybook.schemas import FEEDS
from daybook.session import session_builder
from daybook.sources.landing import LandingFolder
from daybook.sources.warehouse import FACT_TABLE, Warehouse


def load(options: Namespace) -> None:
    """Load the landed batches that the ledger lacks, or the one that an object key names."""
    with _daily_load_context(options) as job:
        _raise_if_rejected(
            job.load_object(options.key) if options.key else job.catch_up(options.retry)
        )


def reprocess(options: Namespace) -> None:
    """Load batches again whose files were sent anew."""
    with _daily_load_context(options) as job:
        _raise_if_rejected(job.reprocess(options.batches))


def watch(options: Namespace) -> None:
    """Try each pair of files that is new or has changed since the last look."""
    while True:
        with _daily_load_context(options) as job:
            load_changed_batches(job)
        if not options.every:
            return
        time.sleep(options.every)


def withdraw(options: Namespace) -> None:
    """Take a wrongly loaded batch out of both tables and the ledger, keeping the later ones."""
    with _daily_load_context(options) as job:
        rollback.roll_back_batch(job, options.batch)


def purge(options: Namespace) -> None:
    """Erase the customers not seen since a day, and list the old folders that must then be removed."""
    landing = _create_landing_folder(options)
    warehouse = _create_warehouse(options)
    batches = DailyLoad(landing, warehouse).landed()
    feeds = [landing.records(feed, batches) for feed in FEEDS]
    for folder in retention.purge_inactive_customers(warehouse, options.cutoff, feeds):
        print(folder)


def status(options: Namespace) -> None:
    """Show each landed batch as ready, missing_pair or already_processed, the newest first."""
    pairs = pair_landed_files(_create_landing_folder(options).listing())
    backlog = with_status(
        pairs, _create_warehouse(options).ledger().read(), ["date_str"]
    )
    _save_or_show(backlog.orderBy("date_str", ascending=False), options)


def adopt(options: Namespace) -> None:
    """Start a warehouse from an earlier installation's tables and ledger, without copying them."""
    warehouse = _create_warehouse(options)
    if options.fact:
        warehouse.fact().adopt(options.fact)
    if options.history:
        warehouse.history().adopt(options.history)
    if options.ledger:
        warehouse.ledger().adopt(options.ledger)


def show(options: Namespace) -> None:
    """Show a table of a warehouse, or save it as plain Parquet."""
    warehouse = _create_warehouse(options)
    table = warehouse.table(options.table)
    is_fact = options.table == FACT_TABLE and table.exists
    _save_or_show((warehouse.snapshot().fact if is_fact else table).read(), options)


def unused(options: Namespace) -> None:
    """List the data folders that a table no longer needs. Remove them only while no job runs."""
    for folder in _create_warehouse(options).table(options.table).unused_folders():
        print(folder)


def jobs(_: Namespace) -> None:
    """List what the command run offers."""
    print(
        "\n".join(
            f"{name:30}{_get_docstring_summary(job)}" for name, job in JOBS.items()
        )
    )


def run(options: Namespace) -> None:
    """Run a job or report on a folder of input tables."""
    job = JOBS[options.job]
    writes = "output_dir" in inspect.signature(job).parameters
    if options.warehouse and not writes:
        raise DaybookError(
            f"{options.job} writes no tables; keep its result with --save"
        )
    destination = {"output_dir": options.warehouse} if writes else {}
    _save_or_show(job(_spark(), options.data, **destination), options)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. Returns the exit status: 1 if a batch was refused or a job failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("daybook").setLevel(logging.INFO)
    try:
        options.command(options)
    except DaybookError as error:
        print(f"daybook: {type(error).__name__}: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    warehouse, landing, loading, output = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the tables and the ledger"
    )
    landing.add_argument(
        "--landing", required=True, help="the folder that holds source/"
    )
    landing.add_argument(
        "--rfc4180", action="store_true", help='a quote inside quotes is "", not \\"'
    )
    loading.add_argument(
        "--reopen", action="store_true", help="a change opens its new row at once"
    )
    loading.add_argument(
        "--null-safe", action="store_true", help="a vanishing value is a change too"
    )
    loading.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside and load the rest"
    )
    loading.add_argument(
        "--job-name", default="daily_load", help="the job's name in its alerts"
    )
    output.add_argument("--rows", type=int, default=20, help="how many rows to show")
    output.add_argument(
        "--save", help="write all rows to this new Parquet folder instead"
    )

    parser = ArgumentParser(prog="daybook", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable[[Namespace], None], *shared: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_docstring_summary(command)
        added = commands.add_parser(
            command.__name__, parents=shared, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    catching_up = add(load, landing, warehouse, loading)
    catching_up.add_argument("--key", help="the key of either file of one batch")
    catching_up.add_argument(
        "--retry", action="store_true", help="also try refused files that are unchanged"
    )
    add(reprocess, landing, warehouse, loading).add_argument(
        "batches", nargs="+", metavar="BATCH"
    )
    watching = add(watch, landing, warehouse, loading)
    watching.add_argument(
        "--every", type=float, metavar="SECONDS", help="keep looking, with this pause"
    )
    add(withdraw, landing, warehouse, loading).add_argument("batch", metavar="BATCH")
    add(purge, landing, warehouse).add_argument(
        "cutoff", type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    add(status, landing, warehouse, output)
    adopting = add(adopt, warehouse)
    adopting.add_argument("--fact", help="the fact table, as Parquet")
    adopting.add_argument("--history", help="the customer history, as Parquet")
    adopting.add_argument("--ledger", help="the JSON document with processed_dates")
    add(show, warehouse, output).add_argument("table")
    add(unused, warehouse).add_argument("table")
    add(jobs)
    running = add(run, output)
    running.add_argument("job", choices=JOBS, metavar="JOB")
    running.add_argument("--data", required=True, help="the folder of the input tables")
    running.add_argument(
        "--warehouse", help="where the job keeps the tables that it writes"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def _spark() -> SparkSession:
    return session_builder().getOrCreate()


def _create_warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_spark(), options.warehouse)


def _create_landing_folder(options: Namespace) -> LandingFolder:
    return LandingFolder(
        _spark(), options.landing, escape='"' if options.rfc4180 else "\\"
    )


@contextmanager
def _daily_load_context(options: Namespace) -> Iterator[DailyLoad]:
    """The daily job. However the block ends, what the job has reported then goes to the outbox."""
    landing = _create_landing_folder(options)
    warehouse = _create_warehouse(options)
    source = QuarantiningSource(landing, warehouse) if options.quarantine else landing
    try:
        yield DailyLoad(
            source,
            warehouse,
            MergeRule(options.reopen, options.null_safe),
            options.job_name,
        )
    finally:
        enqueue_warehouse_events(warehouse)


def _raise_if_rejected(outcome: Outcome) -> None:
    for batch in outcome.accepted:
        print(f"loaded {batch}")
    if outcome.refused:
        raise BatchRefused(
            "; ".join(f"{batch}: {error}" for batch, error in outcome.refused.items())
        )


def _save_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        rows.printSchema()
        rows.show(options.rows, truncate=False)
