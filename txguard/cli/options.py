"""Reusable CLI option sets, each followed by the function that reads its parsed arguments."""

import inspect
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from txguard.functions.instants import MINUTE
from txguard.plans.catalog import Plan, discover_plans
from txguard.settings import Rules, StreamTiming
from txguard.sources.jdbc import Database
from txguard.sources.ledgers import DatabaseLedgers, Ledgers, ParquetLedgers
from txguard.sources.topics import KafkaTopic, FileTopic, Topic

OptionSet = Callable[[ArgumentParser], object]


def option(flag: str, description: str, **kwargs: Any) -> OptionSet:
    """Define a single option, which is required unless it has a ``default`` or an ``action``."""
    if kwargs.get("default") is not None:
        description += " (default: %(default)s)"
    required = not {"default", "action"} & kwargs.keys()
    return lambda parser: parser.add_argument(
        flag, help=description, required=required, **kwargs
    )


def add_topic(parser: ArgumentParser, default_topic: str = KafkaTopic.name) -> None:
    transport_group = parser.add_mutually_exclusive_group(required=True)
    transport_group.add_argument(
        "--kafka", metavar="SERVERS", help="Kafka bootstrap servers"
    )
    transport_group.add_argument(
        "--messages", help="a message folder, in place of a topic"
    )
    parser.add_argument("--topic", default=default_topic, help="default: %(default)s")
    _add_properties_option(parser, "--kafka-options", "for Spark's Kafka connector")
    limit_group = parser.add_mutually_exclusive_group()
    limit_group.add_argument(
        "--max-messages", type=int, help="per batch; also sizes published files"
    )
    limit_group.add_argument(
        "--max-bytes", type=int, help="of a message folder's files per batch"
    )


def topic(args: Namespace, **kafka_defaults: str) -> Topic:
    """Build the topic. ``--kafka-options`` overrides the command-specific ``kafka_defaults``."""
    if not args.kafka:
        return FileTopic(args.messages, args.max_messages, args.max_bytes)
    if args.max_bytes:
        raise SystemExit("a Kafka batch can only be limited by --max-messages")
    return KafkaTopic(
        args.kafka, args.topic, kafka_defaults | args.kafka_options, args.max_messages
    )


def add_ledgers(parser: ArgumentParser) -> None:
    storage_group = parser.add_mutually_exclusive_group(required=True)
    storage_group.add_argument("--ledgers", help="folder of the Parquet ledgers")
    storage_group.add_argument("--jdbc-url", help="database that holds the ledgers")
    _add_properties_option(
        parser, "--jdbc-properties", "such as the login, kept off the command line"
    )


def add_database(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-url", required=True, help="database that holds the ledgers"
    )
    _add_properties_option(
        parser, "--jdbc-properties", "such as the login, kept off the command line"
    )


def database(args: Namespace) -> Database:
    return Database(args.jdbc_url, args.jdbc_properties)


def ledgers(spark: SparkSession, args: Namespace) -> Ledgers:
    if args.jdbc_url:
        return DatabaseLedgers(spark, database(args))
    return ParquetLedgers(spark, args.ledgers)


def open_existing_ledgers(spark: SparkSession, args: Namespace) -> Ledgers:
    """Open the ledgers, exiting if neither exists.

    For read-only commands, where a mistyped location would otherwise look like empty ledgers.
    """
    ledger_store = ledgers(spark, args)
    if not ledger_store.exists():
        raise SystemExit("found neither ledger, so nothing was changed")
    return ledger_store


def add_rules(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--high-value-threshold",
        type=float,
        default=Rules.high_value_threshold,
        metavar="AMOUNT",
        help="default: %(default)s",
    )
    _add_minutes_option(parser, "--travel-window", Rules.travel_window)


def rules(args: Namespace) -> Rules:
    return Rules(args.high_value_threshold, args.travel_window)


def add_timing(parser: ArgumentParser) -> None:
    _add_minutes_option(parser, "--watermark-delay", StreamTiming.watermark_delay)
    _add_minutes_option(parser, "--idle-timeout", StreamTiming.idle_timeout)
    description = (
        "quarantine messages dated more than this after their arrival; default: none"
    )
    parser.add_argument(
        "--max-clock-lead", type=_parse_minutes, metavar="MINUTES", help=description
    )


def timing(args: Namespace) -> StreamTiming:
    return StreamTiming(args.watermark_delay, args.idle_timeout, args.max_clock_lead)


def add_trigger(parser: ArgumentParser) -> None:
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", default="0 seconds", help="batch interval, such as '1 minute'"
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )


def trigger(args: Namespace) -> dict[str, Any]:
    return {"availableNow": True} if args.once else {"processingTime": args.every}


def add_plan(parser: ArgumentParser) -> None:
    plans = discover_plans()
    parser.add_argument(
        "plan", choices=plans, metavar="plan", help="one of the plans below"
    )
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a setting shown in brackets below: an ISO date or time, or a number of minutes",
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}{''.join(f' [{param_name}]' for param_name in _get_parameter_parsers(plan))}\n    {plan.__doc__}"
        for name, plan in plans.items()
    )


def plan(args: Namespace) -> Plan:
    selected_plan = discover_plans()[args.plan]
    parsers = _get_parameter_parsers(selected_plan)
    plan_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in parsers:
            raise SystemExit(f"{args.plan} has no setting {name!r}")
        plan_kwargs[name] = parsers[name](raw_value)
    return partial(selected_plan, **plan_kwargs)


def _get_parameter_parsers(plan_func: Plan) -> dict[str, Callable[[str], object]]:
    """Map each plan parameter that can be set from a string to its parser."""
    parsers_by_type = {
        datetime: datetime.fromisoformat,
        date: date.fromisoformat,
        timedelta: _parse_minutes,
    }
    return {
        name: parsers_by_type[parameter.annotation]
        for name, parameter in inspect.signature(plan_func).parameters.items()
        if parameter.annotation in parsers_by_type
    }


def _add_minutes_option(parser: ArgumentParser, flag: str, default: timedelta) -> None:
    description = f"default: {default / MINUTE:g}"
    parser.add_argument(
        flag, type=_parse_minutes, default=default, metavar="MINUTES", help=description
    )


def _add_properties_option(parser: ArgumentParser, flag: str, help_suffix: str) -> None:
    description = f"key=value lines {help_suffix}"
    parser.add_argument(
        flag, type=_read_properties, default={}, metavar="FILE", help=description
    )


def _parse_minutes(text: str) -> timedelta:
    return float(text) * MINUTE


def _read_properties(path: str) -> dict[str, str]:
    lines = (
        line.strip() for line in Path(path).read_text(encoding="utf-8").splitlines()
    )
    pairs = (line.partition("=") for line in lines if line and not line.startswith("#"))
    return {key.strip(): value.strip() for key, _, value in pairs}
