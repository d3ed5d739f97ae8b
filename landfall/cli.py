"""The command line: the listeners, the forwarder, the loaders and the ready-made jobs."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from landfall.operators import ingest
from landfall.operators.events import build_upload_notifications
from landfall.operators.manifests import parse_manifest_uris
from landfall.operators.readers import (
    ForcedCsvReader,
    ExtensionDispatchReader,
    CsvReader,
)
from landfall.plans.catalog import get_all_jobs
from landfall.session import start_session
from landfall.sources.files import FileStore
from landfall.sources.queues import parquet_queue, text_queue
from landfall.sources.store import ObjectStore, Store
from landfall.sources.tables import SCHEMAS, stream_reader
from landfall.streaming.forwarder import Forwarder
from landfall.streaming.job import StreamJob
from landfall.streaming.listeners import FlatListener, Listener

log = logging.getLogger(__name__)

READERS = {
    "csv": CsvReader(),
    "csv-legacy-times": CsvReader(legacy_times=True),
    "anything-as-csv": ForcedCsvReader(),
    "by-extension": ExtensionDispatchReader(),
}
QUEUES = {"parquet": parquet_queue, "text": text_queue}
# How the value of a job's parameter is read, by the type of its default.
_OPTION_PARSERS = {
    **{kind: kind for kind in (str, int, float, Fraction)},
    dict: json.loads,
    date: date.fromisoformat,
    datetime: lambda text: (time := datetime.fromisoformat(text)).replace(
        tzinfo=time.tzinfo or UTC
    ),
}
_FILES_HELP = "s3a://, or a folder with one folder per bucket"


def _create_spark_session(options: Namespace) -> SparkSession:
    return start_session(dict(options.conf))


def _store(options: Namespace) -> Store:
    spark = _create_spark_session(options)
    return (
        FileStore(spark, options.files)
        if options.files
        else ObjectStore.from_tables(spark, options.tables)
    )


def _print_counts(outcomes: DataFrame, status: str = "status") -> int:
    print(json.dumps(dict(outcomes.groupBy(status).count().collect()), sort_keys=True))
    return 0


def _run_streaming_job(
    job: StreamJob, stream: DataFrame, every: str | None
) -> DataFrame:
    """Run a job until its input is used up or, given an interval, until it is interrupted."""
    try:
        job.start(stream, every=every).awaitTermination()
    except KeyboardInterrupt:
        log.info("interrupted; the next start carries on from %s", job.root)
        raise SystemExit(0) from None
    return job.result()


def listen(options: Namespace) -> int:
    """Keep loading the files that flat or Records messages announce."""
    spark = _create_spark_session(options)
    reader = READERS[options.reader]
    job = Listener(
        spark, options.output, partial(_store, options), reader, options.keep_every_load
    )
    return _print_counts(
        _run_streaming_job(
            job, QUEUES[options.queue_format](spark, options.queue), options.every
        )
    )


def listen_flat(options: Namespace) -> int:
    """Keep loading, as CSV, whatever flat messages name."""
    spark = _create_spark_session(options)
    job = FlatListener(spark, options.output, partial(_store, options))
    return _print_counts(
        _run_streaming_job(
            job, QUEUES[options.queue_format](spark, options.queue), options.every
        )
    )


def watch(options: Namespace) -> int:
    """Keep loading the files that appear in a bucket, without any messages."""
    spark = _create_spark_session(options)
    store = FileStore(spark, options.files)
    job = Listener(spark, options.output, lambda: store, READERS[options.reader])
    return _print_counts(
        _run_streaming_job(
            job,
            build_upload_notifications(store.arrivals(options.bucket, options.folder)),
            options.every,
        )
    )


def forward(options: Namespace) -> int:
    """Turn storage events into flat messages in OUTPUT/outbox."""
    spark = _create_spark_session(options)
    events = stream_reader(spark, SCHEMAS["storage_events"]).parquet(options.events)
    return _print_counts(
        _run_streaming_job(Forwarder(spark, options.output), events, options.every),
        "status_code",
    )


def load(options: Namespace) -> int:
    """Load one object now. The exit status tells whether that worked."""
    outcome = ingest.ingest_object(
        _store(options), options.bucket, options.key, options.output
    )
    print(json.dumps(asdict(outcome)))
    return 0 if outcome.status == ingest.LOADED else 1


def bulk(options: Namespace) -> int:
    """Load the objects that text files list, one URI per line."""
    listed = parse_manifest_uris(
        _create_spark_session(options).read.text(options.manifest).toDF("uri")
    )
    return _print_counts(
        ingest.ingest_and_record(
            listed, _store(options), options.output, READERS[options.reader]
        )
    )


def sweep(options: Namespace) -> int:
    """Load the files in some buckets that earlier sweeps into OUTPUT have not."""
    store = _store(options)
    listing = store.listing(options.buckets, options.folder)
    return _print_counts(
        ingest.ingest_new(listing, store, options.output, READERS[options.reader])
    )


def _parse_job_arguments(job: Callable[..., DataFrame], options: Namespace) -> dict:
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }
    parsers = {
        name: _OPTION_PARSERS[type(default)]
        for name, default in defaults.items()
        if type(default) in _OPTION_PARSERS
    }
    if options.root and "root" not in defaults:
        raise SystemExit(f"{options.job} writes nothing, so it takes no --root")
    arguments = {"root": options.root} if options.root else {}
    for name, text in options.set:
        if name not in parsers:
            raise SystemExit(
                f"{options.job} has no parameter {name}; it has: {', '.join(parsers) or 'none'}"
            )
        try:
            arguments[name] = parsers[name](text)
        except ValueError as error:
            raise SystemExit(f"bad value for {name}: {error}") from None
    return arguments


def run(options: Namespace) -> int:
    """Run a ready-made job over the input tables."""
    job = get_all_jobs()[options.job]
    arguments = _parse_job_arguments(job, options)
    result = job(_create_spark_session(options), options.data_dir, **arguments)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)
    return 0


def jobs(options: Namespace) -> int:
    """List the ready-made jobs."""
    for name, job in get_all_jobs().items():
        print(f"{name:<29}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _filled(text: str) -> str:
    if not text.strip():
        raise ArgumentTypeError("must not be empty")
    return text


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not (name and equals):
        raise ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> ArgumentParser:
    session, store, output, interval, queue = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    session.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    kinds = store.add_mutually_exclusive_group(required=True)
    kinds.add_argument("--files", type=_filled, metavar="BASE", help=_FILES_HELP)
    kinds.add_argument(
        "--tables",
        type=_filled,
        metavar="DATA_DIR",
        help="a folder that holds the store as tables",
    )
    output.add_argument(
        "--output",
        type=_filled,
        required=True,
        help="the folder for data, ledger and progress",
    )
    interval.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking for input, such as every '20 seconds'",
    )
    queue.add_argument(
        "--queue",
        type=_filled,
        required=True,
        help="the folder in which messages arrive",
    )
    queue.add_argument(
        "--queue-format",
        choices=QUEUES,
        default="parquet",
        help="text has one body per line",
    )

    parser = ArgumentParser(
        prog="landfall", description="Event-driven file ingestion on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[[Namespace], int], *shared: ArgumentParser, reader: str = ""
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        added = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        added.set_defaults(action=action)
        if reader:
            added.add_argument(
                "--reader", choices=READERS, default=reader, help="default: %(default)s"
            )
        return added

    listener = command(
        listen, session, queue, store, output, interval, reader="csv-legacy-times"
    )
    listener.add_argument(
        "--keep-every-load",
        action="store_true",
        help="a folder per message, not per object",
    )
    command(listen_flat, session, queue, store, output, interval)
    watcher = command(watch, session, output, interval, reader="csv")
    watcher.add_argument(
        "--files", type=_filled, required=True, metavar="BASE", help=_FILES_HELP
    )
    watcher.add_argument("bucket", type=_filled)
    watcher.add_argument(
        "--folder", default="", help="look only under this folder of the bucket"
    )
    forwarder = command(forward, session, output, interval)
    forwarder.add_argument(
        "--events",
        type=_filled,
        required=True,
        help="the folder in which events arrive",
    )
    single = command(load, session, store, output)
    single.add_argument("bucket", type=_filled)
    single.add_argument("key", type=_filled)
    command(bulk, session, store, output, reader="csv").add_argument(
        "manifest", type=_filled
    )
    sweeper = command(sweep, session, store, output, reader="csv")
    sweeper.add_argument("buckets", type=_filled, nargs="+")
    sweeper.add_argument(
        "--folder", default="", help="look only under this folder of each bucket"
    )
    runner = command(run, session)
    runner.add_argument("job", choices=get_all_jobs(), metavar="job")
    runner.add_argument("data_dir", type=_filled)
    runner.add_argument(
        "--root",
        help="where the job keeps its output and progress; default: a new folder",
    )
    runner.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        help="a job parameter, as NAME=VALUE",
    )
    runner.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet table, not the screen",
    )
    command(jobs)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    return options.action(options)
