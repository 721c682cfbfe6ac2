import csv
import json
from pathlib import Path

import pytest

from tests.support import index_by_key, create_database_url, records
from txguard.cli import main
from txguard.plans.catalog import discover_plans
from txguard.sources.ledgers import ParquetLedgers
from txguard.sources.topics import FileTopic


@pytest.fixture
def run(spark, folder):
    """Return a CLI runner that replaces ``@`` in the command with the test's directory."""
    return lambda command: main(command.replace("@", folder).split(), spark)


def fraud_attempts(reports_dir):
    with open(
        f"{reports_dir}/fraud_by_merchant_category.csv", newline="", encoding="utf-8"
    ) as file:
        return sum(int(row["fraud_attempts"]) for row in csv.DictReader(file))


def test_generate_detect_report_and_forward(spark, folder, run):
    run("generate --count 500 --start 2026-05-10T10:00 --messages @/topic")
    run("detect --messages @/topic --ledgers @/live --checkpoint @/detector --once")
    run("report --ledgers @/live --reports @/reports")
    run(
        "forward-alerts --ledgers @/live --messages @/alerts --checkpoint @/forwarder --once"
    )
    run("backfill --messages @/topic --ledgers @/rebuilt")

    live_reasons, backfill_reasons = (
        index_by_key(
            ParquetLedgers(spark, f"{folder}/{name}").history(), "id", "fraud_reason"
        )
        for name in ("live", "rebuilt")
    )
    flagged_ids = {row_id for row_id, reason in live_reasons.items() if reason}
    forwarded_alerts = records(FileTopic(f"{folder}/alerts").read(spark))
    assert live_reasons == backfill_reasons and len(live_reasons) == 500
    assert fraud_attempts(f"{folder}/reports") == len(flagged_ids) > 20
    assert {json.loads(row["payload"])["id"] for row in forwarded_alerts} == flagged_ids


def test_generate_twice_repeats_payloads_with_new_ids(spark, folder, run):
    for _ in range(2):
        run("generate --count 50 --start 2026-05-10T10:00 --messages @/topic")
    payloads = index_by_key(
        FileTopic(f"{folder}/topic").read(spark), "message_id", "payload"
    )
    assert (len(payloads), len(set(payloads.values()))) == (100, 50)


def test_publish_and_run_all_against_database(spark, folder, run, awkward_dir):
    # Dummy credentials; the embedded database accepts any login.
    Path(folder, "login").write_text("# login\nuser = app\npassword = not=real\n")
    jdbc_args = f"--jdbc-url {create_database_url()} --jdbc-properties @/login"
    run(f"publish --table {awkward_dir}/wallet_txns.parquet --messages @/topic")
    run(
        f"run-all --messages @/topic {jdbc_args} --checkpoint @/job --reports @/reports"
    )
    run(f"query classify_transactions --data {awkward_dir} --output @/judged")
    flagged_df = spark.read.parquet(f"{folder}/judged").where("is_fraud")
    assert fraud_attempts(f"{folder}/reports") == flagged_df.count()


def test_drill_compact_reconcile_and_repair(spark, folder, run, capsys):
    run("drill --count 200 --output @/drill")
    run("compact --ledgers @/drill/ledgers --before 2100-01-01")
    assert "batch=" in capsys.readouterr().out
    run(
        "reconcile --messages @/drill/messages --ledgers @/drill/ledgers --reports @/days"
    )
    run("generate --count 5 --messages @/other")
    with pytest.raises(SystemExit, match="do not balance"):
        run("reconcile --messages @/other --ledgers @/drill/ledgers --reports @/days")
    run("backfill --messages @/other --ledgers @/rebuilt")
    run("repair --quarantine @/rebuilt/quarantine --output @/repaired")
    assert FileTopic(f"{folder}/repaired/released").read(spark).isEmpty()


def test_archive_export_and_retire(spark, folder, run, capsys):
    run(
        "generate --count 60 --start 2026-05-10T10:00 --messages @/topic --max-messages 40"
    )
    run(
        "archive --messages @/topic --max-messages 40 --archive @/raw --checkpoint @/drain --once"
    )
    run("backfill --messages @/raw --days 2000-01-01 2999-01-01 --ledgers @/rebuilt")
    assert ParquetLedgers(spark, f"{folder}/rebuilt").history().count() == 60

    run("detect --messages @/topic --ledgers @/live --checkpoint @/job --once")
    run("progress --checkpoint @/job")
    assert "applyInPandasWithState" in capsys.readouterr().out
    run("export-state --checkpoint @/job --output @/state")
    run("export-unbooked --ledgers @/live --checkpoint @/job --output @/unbooked")
    live_ledgers = ParquetLedgers(spark, f"{folder}/live")
    users_df = live_ledgers.history().select("user_id").distinct()
    assert spark.read.parquet(f"{folder}/state").count() == users_df.count()
    assert spark.read.parquet(f"{folder}/unbooked/late").isEmpty()
    with pytest.raises(SystemExit, match="no finished batch"):
        run("export-state --checkpoint @/typo --output @/nothing")

    alert_count = live_ledgers.read("fraud_alerts").count()
    run("retire --ledgers @/live --archive @/old --before 2999-01-01")
    run("report --ledgers @/live --reports @/reports")
    assert (
        live_ledgers.history().isEmpty()
        and fraud_attempts(f"{folder}/reports") == alert_count > 0
    )


def test_report_fails_without_writing_when_ledger_path_is_missing(run, folder):
    with pytest.raises(SystemExit, match="neither ledger"):
        run("report --ledgers @/typo --reports @/reports")
    assert not Path(folder, "reports").exists()


def test_help_describes_every_plan(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__ in help_text
        for name, plan in discover_plans().items()
    )
