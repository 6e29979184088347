"""Command-line interface: ``python -m wearline <job> ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from pathlib import Path

import yaml
from pyspark.sql import SparkSession
from pyspark.sql.functions import avg, count

from wearline.jobs import (
    diagnose,
    preprocess_log,
    preprocess_pump_folder,
    score_workflow,
    train_workflow,
)
from wearline.models.base import DEFAULT_BINS
from wearline.models.catalog import standard_candidates
from wearline.session import build_session
from wearline.sources.store import Store
from wearline.streaming.runner import FILES_PER_BATCH
from wearline.workflow import Workflow


def _load_workflow(path: str) -> Workflow:
    return Workflow.from_dict(yaml.safe_load(Path(path).read_text(encoding="utf-8")))


def _parse_assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wearline", description="Condition monitoring for fleets of machines."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)

    preprocess_parser = subparsers.add_parser(
        "preprocess", help="derive features from a log of raw readings"
    )
    preprocess_parser.add_argument("kind", choices=["rig", "pump"])
    preprocess_parser.add_argument(
        "--heading",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="SENSOR=NAME",
    )
    exports_parser = subparsers.add_parser(
        "preprocess-exports",
        help="derive features from pump exports, setting bad lines aside",
    )
    for subparser in (preprocess_parser, exports_parser):
        subparser.add_argument("source", help="where the input lies")
        subparser.add_argument("folder", help="where to publish the features")

    train_parser = subparsers.add_parser(
        "train", help="choose and save a model for every target"
    )
    train_parser.add_argument(
        "--per-machine", action="store_true", help="give each machine its own models"
    )
    train_parser.add_argument(
        "--trees",
        type=_parse_assignment,
        action="append",
        default=[],
        metavar="CANDIDATE=N",
    )
    train_parser.add_argument(
        "--bins",
        type=int,
        default=DEFAULT_BINS,
        help="quantile bins that trees split between",
    )

    diagnose_parser = subparsers.add_parser(
        "diagnose", help="judge the Master, and the subsystems where it is red"
    )
    diagnose_parser.add_argument(
        "--live",
        action="store_true",
        help="judge each arriving file alone, without onsets",
    )
    diagnose_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='with --live, keep running: e.g. "30 seconds"',
    )
    diagnose_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="with --live, a batch's size",
    )

    score_parser = subparsers.add_parser(
        "score", help="judge every agent, for workflows without a Master"
    )
    for subparser in (train_parser, diagnose_parser, score_parser):
        subparser.add_argument(
            "workflow", type=_load_workflow, help="YAML workflow configuration"
        )
    return parser


def _show_best_models(agent: str, store: Store) -> None:
    print(f"{agent}: {store.folder}")
    grouped = store.read("winners").groupBy("target", "model")
    grouped.agg(count("*").alias("wins"), avg("test_r2").alias("test_r2")).sort(
        "target"
    ).show(1000, False)


def _show_statuses(store: Store) -> None:
    print(store.folder)
    if "diagnosis" in store:
        store.read("diagnosis").groupBy("agent", "status").count().sort(
            "agent", "status"
        ).show(1000, False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print a summary of its output."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    match args.job:
        case "preprocess":
            store = preprocess_log(
                spark, args.kind, args.source, args.folder, dict(args.heading)
            )
            print(*store.locations("features"))
        case "preprocess-exports":
            print(
                *preprocess_pump_folder(spark, args.source, args.folder).locations(
                    "features"
                )
            )
        case "train":
            candidates = standard_candidates(
                {name: int(num_trees) for name, num_trees in args.trees}
            )
            job_options = {"per_machine": args.per_machine, "bins": args.bins}
            stores = train_workflow(spark, args.workflow, candidates, **job_options)
            for agent, store in stores.items():
                _show_best_models(agent, store)
        case "diagnose":
            job_options = {
                "live": args.live,
                "every": args.every,
                "files_per_batch": args.files_per_batch,
            }
            _show_statuses(diagnose(spark, args.workflow, **job_options))
        case "score":
            _show_statuses(score_workflow(spark, args.workflow))
