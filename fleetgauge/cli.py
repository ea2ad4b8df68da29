"""Command-line interface for running batch jobs, streaming jobs and predefined queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from fleetgauge.fleet import Fleet
from fleetgauge.jobs import (
    archive,
    capture_files,
    captures,
    configuration,
    conversion,
    export,
    history,
    training,
)
from fleetgauge.jobs.outbox import THROTTLE_CONFIG_KEYS
from fleetgauge.operators.oid_lists import MAX_OIDS_PER_LIST
from fleetgauge.plans.catalog import all_queries
from fleetgauge.scaling.scratch import scratch_scope
from fleetgauge.session import build_session
from fleetgauge.sources.schemas import INPUT_SCHEMAS
from fleetgauge.sources.transports import HttpTransport, RehearsalTransport
from fleetgauge.streaming.captures import CaptureStream
from fleetgauge.streaming.gauges import GaugeStream, LatestGauges
from fleetgauge.streaming.incidents import SilentDevices, ThresholdAlerts
from fleetgauge.streaming.job import DEFAULT_INTERVAL
from fleetgauge.streaming.polls import CollectorStream, PollStream
from fleetgauge.streaming.relay import LogRelay
from fleetgauge.streaming.replay import replay
from fleetgauge.streaming.windows import DeliveryErrors, GaugeWindows

JOBS = {
    "build-plan": configuration.build_plan,
    "import-captures": capture_files.import_captures,
    "convert-samples": conversion.convert_samples,
    "convert-replies": conversion.convert_replies,
    "convert-capture": conversion.convert_capture,
    "quarantine-responses": captures.quarantine_responses,
    "redact-capture": captures.redact_capture,
    "deliver": export.deliver_samples,
    "resend": export.resend_samples,
    "backfill-outages": export.backfill_outages,
    "export-backlog": export.export_backlog,
    "deliver-backlog": export.deliver_backlog,
    "ingest-logs": archive.ingest_logs,
    "backfill-names": archive.backfill_names,
    "load-readings": history.load_readings,
    "expire-readings": history.expire_readings,
    "store-rollups": history.store_rollups,
    "store-cardinality": history.store_cardinality,
    "train-fault-model": training.train_fault_model,
}
STREAMS = {
    "collector": CollectorStream,
    "captures": CaptureStream,
    "relay": LogRelay,
    "gauges": GaugeStream,
    "polls": PollStream,
    "latest": LatestGauges,
    "windows": GaugeWindows,
    "overheating": ThresholdAlerts,
    "silence": SilentDevices,
    "delivery-errors": DeliveryErrors,
}


def _get_job_kwargs(args: argparse.Namespace) -> dict[str, object]:
    """Return the supplied options that match the job's parameters, excluding the fleet and output directory."""
    param_names = list(inspect.signature(args.work).parameters)[2:]
    return {
        name: getattr(args, name)
        for name in param_names
        if getattr(args, name, None) is not None
    }


def _run_job(fleet: Fleet, args: argparse.Namespace) -> None:
    args.work(fleet, args.output, **_get_job_kwargs(args))


def _run_stream(fleet: Fleet, args: argparse.Namespace) -> None:
    job = args.work(fleet, args.output, **_get_job_kwargs(args))
    if args.replay:
        replay(job, args.arrivals, args.replay)
        return
    job.run(
        args.arrivals, None if args.drain or args.finish else args.every, args.max_files
    )
    if args.finish:
        job.finish()


def _run_query(fleet: Fleet, args: argparse.Namespace) -> None:
    result = args.work(fleet.spark, fleet.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _common_options() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the input tables, each as NAME.parquet",
    )
    return parser


def _job_options() -> argparse.ArgumentParser:
    parser = _common_options()
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the job's tables; reuse it to resume",
    )
    parser.add_argument(
        "--oid-folder", help="take the OID lists from the text files in this folder"
    )
    parser.add_argument(
        "--mapping-folder", help="take the mappings from the JSON files in this folder"
    )
    parser.add_argument(
        "--log-folder",
        help="take the collector logs from the text files in this folder",
    )
    parser.add_argument(
        "--max-oids", type=int, help="OIDs of a list that are polled; 0 for all (128)"
    )
    for table in INPUT_SCHEMAS:
        parser.add_argument(
            f"--{table.replace('_', '-')}",
            metavar="PATH",
            help=f"another place for {table}",
        )
    return parser


def _stream_options() -> argparse.ArgumentParser:
    parser = _job_options()
    parser.add_argument(
        "--arrivals", required=True, help="folder in which new files appear"
    )
    parser.add_argument(
        "--max-files", type=int, help="most files to take into one batch"
    )
    parser.add_argument(
        "--compact-every",
        type=int,
        help="batches between compactions of the output (60)",
    )
    parser.add_argument(
        "--prune",
        action="store_true",
        help="remove the files of this run that compaction replaces",
    )
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every", default=DEFAULT_INTERVAL, help="time between batches (%(default)s)"
    )
    trigger.add_argument(
        "--drain", action="store_true", help="stop once the files present are processed"
    )
    trigger.add_argument(
        "--finish", action="store_true", help="drain, then declare the input complete"
    )
    trigger.add_argument(
        "--replay",
        type=int,
        metavar="N",
        help="stage the stored table as N arrivals, then finish",
    )
    return parser


def _query_options() -> argparse.ArgumentParser:
    parser = _common_options()
    parser.add_argument(
        "--output",
        help="write the result to this new folder instead of showing some of it",
    )
    return parser


def _add_commands(
    parser: argparse.ArgumentParser,
    handlers: dict[str, Callable],
    options: argparse.ArgumentParser,
    runner: Callable,
) -> dict[str, argparse.ArgumentParser]:
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for name, func in handlers.items():
        doc = inspect.getdoc(func)
        summary = doc.splitlines()[0].replace("%", "%%")
        commands.add_parser(
            name, help=summary, description=doc, parents=[options]
        ).set_defaults(work=func, run=runner)
    return commands.choices


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all commands."""
    parser = argparse.ArgumentParser(prog="fleetgauge", description=__doc__)
    groups = parser.add_subparsers(required=True)
    jobs = _add_commands(
        groups.add_parser("job", help="run a batch job"), JOBS, _job_options(), _run_job
    )
    streams = _add_commands(
        groups.add_parser("stream", help="run a stream"),
        STREAMS,
        _stream_options(),
        _run_stream,
    )
    _add_commands(
        groups.add_parser("query", help="run a query"),
        all_queries(),
        _query_options(),
        _run_query,
    )

    transport_kwargs = {"dest": "transport", "action": "store_const"}
    export_commands = [
        jobs[name]
        for name in ("deliver", "resend", "deliver-backlog", "backfill-outages")
    ]
    export_commands += [streams["collector"], streams["relay"]]
    for command in export_commands:
        command.add_argument(
            "--dry-run",
            const=RehearsalTransport(),
            help="open no connection",
            **transport_kwargs,
        )
    streams["gauges"].add_argument(
        "--post",
        const=HttpTransport(),
        help="post the documents too",
        **transport_kwargs,
    )
    for command in (*export_commands, streams["gauges"]):
        command.add_argument(
            "--in-flight", type=int, help="posts that each task has open at once (1)"
        )
        command.add_argument(
            "--tasks-per-collector",
            type=int,
            help="tasks that post to one collector at once (16)",
        )
        command.add_argument(
            "--patience-s",
            type=float,
            help="seconds to wait for a silent collector at the end (30)",
        )
    streams["relay"].add_argument(
        "--endpoint",
        required=True,
        help="URL of the collector that receives the points",
    )
    jobs["import-captures"].add_argument(
        "--arrivals", required=True, help="folder with the capture files"
    )
    for command in (jobs["import-captures"], streams["captures"]):
        command.add_argument(
            "--ports",
            type=int,
            nargs="+",
            help="UDP ports on which the devices listen (161)",
        )
        command.add_argument(
            "--keep-unlisted",
            action="store_true",
            help="name other devices by their addresses",
        )
    for command in (
        jobs["convert-capture"],
        jobs["deliver"],
        streams["gauges"],
        streams["collector"],
    ):
        command.add_argument(
            "--no-host-name",
            dest="name_host",
            action="store_false",
            help="omit the resource",
        )
    jobs["expire-readings"].add_argument(
        "--keep-hours", type=int, required=True, help="hours of readings to keep"
    )
    for name in ("collector", "polls", "windows", "overheating", "silence"):
        streams[name].add_argument(
            "--state-stores", type=int, help="fixed at the first start (one per core)"
        )
    jobs["quarantine-responses"].add_argument(
        "--hex-dump", action="store_true", help="keep the payloads"
    )
    jobs["resend"].add_argument(
        "--earlier", required=True, help="output folder of the export that met failures"
    )
    for command in (jobs["export-backlog"], jobs["deliver-backlog"]):
        command.add_argument("--max-points", type=int, help="points per document (500)")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in `argv`, which defaults to the process's command-line arguments."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = {name: value for name, value in vars(args).items() if value is not None}
    locations = {table: options[table] for table in INPUT_SCHEMAS if table in options}
    folders = {
        name: options.get(name)
        for name in ("oid_folder", "mapping_folder", "log_folder")
    }
    max_oids = options.get("max_oids", MAX_OIDS_PER_LIST) or None
    throttle_conf = {
        key: str(options[name])
        for name, key in THROTTLE_CONFIG_KEYS.items()
        if name in options
    }
    with scratch_scope():
        args.run(
            Fleet(
                build_session(overrides=throttle_conf),
                args.data,
                locations,
                **folders,
                max_oids=max_oids,
            ),
            args,
        )
