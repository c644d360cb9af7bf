"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderlake import schemas
from tenderlake.execution import SESSION_SETTINGS
from tenderlake.lake import LAYER_NAMES, Lake
from tenderlake.operators.gold import TARGETS
from tenderlake.operators.periods import PARAMETER_RANGES, resolve_collection_day
from tenderlake.plans.backfill import backfill
from tenderlake.plans.bronze import run_bronze
from tenderlake.plans.daily import PAGE_LAYOUT, catch_up, run_day
from tenderlake.plans.dead_letters import replay_dead_letters
from tenderlake.plans.gold import run_gold
from tenderlake.plans.mirror import mirror_table
from tenderlake.plans.parked import replay_parked_gold, replay_parked_silver
from tenderlake.plans.receipts import Receipt
from tenderlake.plans.rollout import roll_out_rules
from tenderlake.plans.silver import (
    Feed,
    load_landed_records,
    rebuild_silver,
    run_silver,
)
from tenderlake.queries.catalog import all_queries
from tenderlake.sinks.topics import BatchLimit, KafkaTopic, Topic
from tenderlake.sources.layouts import Layout
from tenderlake.streaming.intake import monitor_intake
from tenderlake.streaming.lateness import route_late_messages
from tenderlake.streaming.opportunities import alert_subscribers
from tenderlake.streaming.recovery import watch_recoveries
from tenderlake.streaming.relay import drop_redeliveries
from tenderlake.streaming.stages import DeadLetterConfig
from tenderlake.streaming.status_changes import watch_status_changes

_GOLD_TABLES_BY_NAME = {target.name: target for target in TARGETS}
_CONSUMERS = {
    "intake": monitor_intake,
    "late-messages": route_late_messages,
    "recoveries": watch_recoveries,
    "redeliveries": drop_redeliveries,
    "status-changes": watch_status_changes,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, creating one if needed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tenderlake").setLevel(logging.INFO)
    builder = SparkSession.builder.appName("tenderlake").config(map=SESSION_SETTINGS)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    write_counts = args.run(_build_lake(spark, args) if "lake" in args else spark, args)
    for table, (inserted, updated) in (
        write_counts.items() if getattr(args, "counts", False) else ()
    ):
        print(f"{table}: {inserted} inserted, {updated} updated")


def _run_daily(lake: Lake, args: argparse.Namespace) -> Receipt:
    """Process one day's landed pages through Bronze, Silver and Gold."""
    return run_day(
        lake, _read_landed_pages(lake, args), args.ano, args.mes, args.dia, args.layout
    )


def _run_catch_up(lake: Lake, args: argparse.Namespace) -> Receipt:
    """Process the landed pages of all run requests through Bronze, Silver and Gold."""
    requests = _read_input(lake, args.requests, schemas.RUN_REQUEST)
    return catch_up(lake, requests, _read_landed_pages(lake, args), args.layout)


def _run_bronze(lake: Lake, args: argparse.Namespace) -> Receipt:
    """Ingest and publish the records from one day's landed pages."""
    day = (
        None if args.all_days else resolve_collection_day(args.ano, args.mes, args.dia)
    )
    return run_bronze(lake, _read_landed_pages(lake, args), day, args.layout)


def _run_silver(lake: Lake, args: argparse.Namespace) -> Receipt:
    """Drain the raw topic, or the topic of another source, into Silver."""
    messages = (
        _build_topic(lake, args, args.source).stream(lake.batch_limit)
        if args.source
        else None
    )
    return run_silver(
        lake, messages, _build_feed(args), parking=_build_dead_letter_policy(lake, args)
    )


def _run_gold(lake: Lake, args: argparse.Namespace) -> Receipt:
    """Drain the transformed topic into the five Gold tables."""
    return run_gold(
        lake,
        ano=args.ano,
        mes=args.mes,
        dia=args.dia,
        parking=_build_dead_letter_policy(lake, args),
    )


def _load(lake: Lake, args: argparse.Namespace) -> Receipt:
    """Upsert landed nested records straight into Silver."""
    return load_landed_records(
        lake, _read_input(lake, args.records, schemas.LANDED_RECORD), args.publish
    )


def _run_backfill(lake: Lake, args: argparse.Namespace) -> None:
    """Recompute a past day's Gold aggregates from landed nested records."""
    backfill(
        lake,
        _read_input(lake, args.records, schemas.LANDED_RECORD),
        args.ano,
        args.mes,
        args.dia,
    )


def _run_rebuild_silver(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild Silver from the Bronze documents, overwriting its contents."""
    rebuild_silver(lake, layout=args.layout)


def _run_replay(lake: Lake, args: argparse.Namespace) -> None:
    """Replay the Silver stage's dead letters into Silver."""
    replay_dead_letters(lake, feed=_build_feed(args)).groupBy("outcome").count().show()


def _run_recover(lake: Lake, args: argparse.Namespace) -> None:
    """Replay failed batches from a stage's dead-letter topic."""
    topic = _build_topic(lake, args, args.topic)
    if args.stage == "silver":
        outcomes_df = replay_parked_silver(lake, topic, _build_feed(args))
    else:
        outcomes_df = replay_parked_gold(lake, topic)
    outcomes_df.groupBy("outcome").count().show()


def _run_rollout(lake: Lake, args: argparse.Namespace) -> None:
    """Apply a sector rule set to both existing and future notices."""
    impact_df = roll_out_rules(
        lake, _read_input(lake, args.rules, schemas.SECTOR_RULE), args.rule_set
    )
    impact_df.groupBy("ramo_mei").sum("moved_in", "moved_out").show()


def _run_monitor(lake: Lake, args: argparse.Namespace) -> None:
    """Run a monitoring consumer until it has caught up with the raw topic."""
    _CONSUMERS[args.consumer](lake, lake.raw_topic.stream())


def _run_alerts(lake: Lake, args: argparse.Namespace) -> None:
    """Match new messages on the raw topic against saved searches."""
    subscriptions = _read_input(lake, args.subscriptions, schemas.SUBSCRIPTION)
    alert_subscribers(lake, lake.raw_topic.stream(), subscriptions)


def _run_compact(lake: Lake, args: argparse.Namespace) -> None:
    """Compact the layer and fact tables by partition, and list the superseded paths."""
    fact_tables = (lake.period_facts, lake.monthly_facts, lake.monthly_shares)
    for table in (*lake.layers().values(), *fact_tables):
        table.compact()
        for path in table.superseded_paths():
            print(path)


def _run_mirror(lake: Lake, args: argparse.Namespace) -> None:
    """Upsert a table's changed rows into the MongoDB collection of the same name."""
    mirror_table(lake, args.table, args.database)


def _run_report(lake: Lake, args: argparse.Namespace) -> None:
    """Show or export a Gold table."""
    target = _GOLD_TABLES_BY_NAME[args.table]
    _write_or_show(target.report(lake.gold(target).read()), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query over a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.data_dir), args.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _read_landed_pages(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return (
        _read_input(lake, args.pages, schemas.LANDED_PAGE)
        if args.pages
        else lake.landed_pages.read()
    )


def _read_input(lake: Lake, path: str, expected_schema: StructType) -> DataFrame:
    df = lake.spark.read.parquet(path)
    schemas.require_schema(df.schema, expected_schema)
    return df.select(*expected_schema.names)


def _build_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    topic_names = (args.raw_topic, args.transformed_topic) if args.kafka else ()
    topics = [KafkaTopic(spark, args.kafka, name) for name in topic_names]
    limit = BatchLimit(args.batch_bytes, args.batch_messages, args.batch_pages)
    return Lake(spark, args.lake, *topics, batch_limit=limit)


def _build_topic(lake: Lake, args: argparse.Namespace, name: str) -> Topic:
    return KafkaTopic(lake.spark, args.kafka, name) if args.kafka else lake.topic(name)


def _build_dead_letter_policy(
    lake: Lake, args: argparse.Namespace
) -> DeadLetterConfig | None:
    return (
        DeadLetterConfig(_build_topic(lake, args, args.park_in), args.move_on)
        if args.park_in
        else None
    )


def _build_feed(args: argparse.Namespace) -> Feed:
    return Feed(args.source, args.layout, args.precedence)


def _load_layout(path: str) -> Layout:
    return Layout(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parent_parser(*names: str, **kwargs) -> argparse.ArgumentParser:
    """Build a parent parser for subcommands, adding each argument with the same options."""
    parser = argparse.ArgumentParser(add_help=False)
    for name in names:
        parser.add_argument(name, **kwargs)
    return parser


def _build_parser() -> argparse.ArgumentParser:
    lake = _build_parent_parser("--lake", required=True, help="root folder of the lake")
    lake.add_argument("--kafka", metavar="SERVERS", help="keep both topics on Kafka")
    lake.add_argument("--raw-topic", default="notices.raw")
    lake.add_argument("--transformed-topic", default="notices.transformed")
    for unit, limit in BatchLimit()._asdict().items():
        lake.add_argument(
            f"--batch-{unit}", type=int, default=limit, help=f"most {unit} in a batch"
        )

    counts = _build_parent_parser(
        "--counts", action="store_true", help="print inserted and updated rows"
    )
    layout = _build_parent_parser(
        "--layout",
        type=_load_layout,
        default=PAGE_LAYOUT,
        help="JSON file of field paths",
    )
    feed = _build_parent_parser(
        "--source", metavar="TOPIC", help="a further topic of raw messages"
    )
    feed.add_argument(
        "--precedence", type=int, default=0, help="the higher wins at equal times"
    )
    dead_letter = _build_parent_parser(
        "--park-in", metavar="TOPIC", help="this stage's own dead-letter topic"
    )
    dead_letter.add_argument(
        "--move-on", action="store_true", help="skip a batch that is parked"
    )
    recovery = _build_parent_parser("stage", choices=("silver", "gold"))
    recovery.add_argument("topic", help="the stage's dead-letter topic")
    rules = _build_parent_parser("rule_set")
    rules.add_argument("--rules", required=True, help="Parquet of sector rules")
    publish = _build_parent_parser(
        "--publish", action="store_true", help="also pass the rows on to Gold"
    )

    date_flags = [f"--{name}" for name in PARAMETER_RANGES]
    day = _build_parent_parser(
        *date_flags, type=int, help="today in UTC unless all three are given"
    )
    pages = _build_parent_parser(
        "--pages", help="Parquet of landed pages; by default those of the lake"
    )
    records = _build_parent_parser(
        "--records", required=True, help="Parquet of landed nested records"
    )
    requests = _build_parent_parser(
        "--requests", required=True, help="Parquet of run requests"
    )
    subscriptions = _build_parent_parser(
        "--subscriptions", required=True, help="Parquet of saved searches"
    )
    database = _build_parent_parser(
        "--database", required=True, help="MongoDB database to write to"
    )
    output = _build_parent_parser(
        "--output", help="new folder for the result; without it, rows are shown"
    )
    query = _build_parent_parser(
        "name", choices=sorted(all_queries()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("--data-dir", required=True, help="folder of the input tables")

    parser = argparse.ArgumentParser(prog="tenderlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> None:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparsers.add_parser(name, parents=parents, **help_kwargs).set_defaults(
            run=handler
        )

    all_days = _build_parent_parser("--all-days", action="store_true")
    add_command("daily", _run_daily, lake, counts, day, pages, layout)
    add_command("catch-up", _run_catch_up, lake, counts, requests, pages, layout)
    add_command("bronze", _run_bronze, lake, counts, day, pages, layout, all_days)
    add_command("silver", _run_silver, lake, counts, feed, layout, dead_letter)
    add_command("gold", _run_gold, lake, counts, day, dead_letter)
    add_command("load", _load, lake, counts, records, publish)
    add_command(
        "backfill",
        _run_backfill,
        lake,
        records,
        _build_parent_parser(*date_flags, type=int, required=True),
    )
    add_command("rebuild-silver", _run_rebuild_silver, lake, layout)
    add_command("replay", _run_replay, lake, feed, layout)
    add_command("recover", _run_recover, lake, recovery, feed, layout)
    add_command("roll-out", _run_rollout, lake, rules)
    add_command(
        "watch",
        _run_monitor,
        lake,
        _build_parent_parser("consumer", choices=_CONSUMERS),
    )
    add_command("alert", _run_alerts, lake, subscriptions)
    add_command("compact", _run_compact, lake)
    add_command(
        "mirror",
        _run_mirror,
        lake,
        _build_parent_parser("table", choices=LAYER_NAMES),
        database,
    )
    add_command(
        "report",
        _run_report,
        lake,
        _build_parent_parser("table", choices=_GOLD_TABLES_BY_NAME),
        output,
    )
    add_command("query", _run_query, query, output)
    return parser
