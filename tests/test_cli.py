"""End-to-end CLI tests covering argument parsing, output tables and exit codes."""

from __future__ import annotations

import shlex
import subprocess
import sys
from pathlib import Path

import pytest

from changelake.cli import main as cli
from changelake.cli.arguments import build_topic_source
from changelake.cli.main import COMMANDS
from changelake.cli.reports import LOG_REPORTS, TOPIC_REPORTS
from changelake.plans import history_sql, loads_sql, streams_sql
from changelake.sources.exports import SCHEMAS
from changelake.streaming.current import live_orders
from tests.builders import change, make_message_rows
from tests.compare import assert_same_rows, rows, run_sql


@pytest.fixture
def run(spark, odd, warehouse, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test Spark session and expands ``{lake}`` and export-name placeholders."""
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    placeholders = {name: odd.path(name) for name in SCHEMAS} | {
        "lake": f"--warehouse {warehouse.location} --database {warehouse.database}",
        "data": odd.folder,
        "output": tmp_path / "output",
    }
    return lambda command: cli.main(shlex.split(command.format(**placeholders)))


def test_change_log_lifecycle(run, warehouse, capsys):
    for command in (
        "ingest --dump {order_topic} {lake} --quarantine --record-progress --compact-every 1",
        "end-to-end --dump {order_topic} {lake}",
        "replay-dead-letters --dump {dead_letters} {lake}",
        "repair --export {shop_orders} --taken-at 2025-11-01 {lake}",
        "remove-replays {lake} --into repaired_log",
        "erase-customers --dump {shop_topics} {lake}",
        "trim {lake} --now 2025-11-11",
        "delete {lake} --table order_log --where 'order_id = 1'",
        "nightly {lake}",
        "files {lake}",
        "stats {lake} --days 2025-11-01 2025-11-11",
        "checked-stats {lake}",
        "current-stats {lake}",
        "hourly --dump {order_topic} --commits {consumer_commits} {lake} --now 2025-11-11 --since 2025-11-01",
        "quality {lake}",
    ):
        assert run(command) == 0, command
    order_ids = rows(warehouse.open("order_log").read(), "order_id")
    assert order_ids and (1,) not in order_ids
    assert f"|total_records|{len(order_ids)}|false|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_replica_tables_are_initialized_and_updated(run, odd, warehouse):
    for command in (
        "copy-orders --export {shop_orders} {lake}",
        "merge-orders --dump {order_topic} {lake}",
        "copy-rows customers --export {shop_customers} {lake}",
        "merge-rows customers --dump {shop_topics} {lake}",
        "insert-customers --requests {customer_intake} {lake}",
        "load-orders --requests {order_intake} {lake}",
        "live-orders --dump {order_topic} {lake}",
    ):
        assert run(command) == 0, command
    assert_same_rows(
        warehouse.open("orders_copy").rows(),
        run_sql(loads_sql.MERGE_CHANGES_INTO_ORDERS, odd.folder),
    )
    assert_same_rows(
        live_orders(warehouse), run_sql(streams_sql.STREAM_UPSERT_ORDERS, odd.folder)
    )
    assert not warehouse.open("accepted_orders").is_empty()


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("route --dump {order_flat_topic} {shop_topics}", "order_items"),
        ("distinct-events --dump {order_topic}", "order_events"),
        ("live-revenue --dump {order_topic}", "live_revenue"),
        ("live-stats --dump {order_topic}", "live_order_stats"),
        ("live-counts --dump {order_topic}", "hourly_changes"),
        ("stuck-orders --dump {order_topic} --hours 0", "stuck_orders"),
        ("pair-items --dump {order_topic} {shop_topics}", "item_pairs_arrivals"),
        ("load-table --dump {order_flat_topic} --table Outlet", "outlet"),
        (
            "resume --dump {order_flat_topic} --group reader --output {output}",
            "bookmarks",
        ),
        (
            "snapshot --export {shop_orders} --taken-at 2025-11-01 --dump {order_topic}",
            "order_log",
        ),
        ("sort-out --dump {order_topic}", "quarantine"),
        (
            "customer-history --dump {shop_topics} --export {shop_customers}",
            "customer_history",
        ),
        ("trial-orders --export {shop_customers}", "trial_orders"),
    ],
    ids=lambda value: value.split()[0],
)
def test_command_populates_target_table(run, warehouse, line, table):
    assert run(line + " {lake}") == 0
    assert not warehouse.open(table).is_empty()


def test_reports_run_on_topics_and_streamed_log(run, spark, tmp_path):
    assert run("ingest --dump {order_topic} {lake}") == 0
    commands = [
        *[
            f"topic-report {name} --dump {{order_topic}} {{dead_letters}}"
            for name in TOPIC_REPORTS
        ],
        *[f"log-report {name} {{lake}}" for name in LOG_REPORTS],
        "silences --dump {order_topic}",
        "reconcile --export {shop_orders} {lake}",
        "reconcile --export {shop_orders} {lake} --rows",
    ]
    for index, command in enumerate(commands):
        assert run(f"{command} --output {tmp_path}/{index}") == 0, command
        assert not spark.read.parquet(f"{tmp_path}/{index}").isEmpty(), command


def test_lag_uses_offsets_committed_by_ingest(run, spark, inbox, tmp_path):
    inbox.deliver(make_message_rows([change(1), None], first_offset=5))
    assert run(f"ingest --dump {inbox.folder} {{lake}} --group lake_writer") == 0
    inbox.deliver(make_message_rows([change(2)] * 3, first_offset=7))
    assert run(f"lag --dump {inbox.folder} {{lake}} --output {tmp_path}/lag") == 0
    assert rows(
        spark.read.parquet(f"{tmp_path}/lag"), "committed_offset", "offset_lag"
    ) == [(7, 3)]


def test_results_are_printed_or_written(run, spark, odd, tmp_path, capsys):
    assert run("source-totals --export {shop_orders}") == 0
    assert run("archive --dump {order_flat_topic} {lake}") == 0
    assert run("export-folder --dump {order_flat_topic} --output {output}/flat") == 0
    assert run("query current_orders --data {data} --output {output}/current") == 0
    stdout = capsys.readouterr().out
    assert "total_revenue" in stdout
    assert stdout.count(f"messages_read={odd.table('order_flat_topic').count()},") == 2
    output_df = spark.read.parquet(str(tmp_path / "output" / "current"))
    assert_same_rows(output_df, run_sql(history_sql.CURRENT_ORDERS, odd.folder))


@pytest.mark.parametrize(
    "line",
    [
        "stats {lake}",
        "hourly --dump {order_topic} --commits {consumer_commits} {lake} --now 2030-01-01",
    ],
)
def test_command_fails_on_missing_table_or_stalled_cdc(run, line):
    assert run(line) == 1


@pytest.mark.parametrize(
    "line",
    [
        "archive --dump {order_topic} --topic orders {lake}",
        "remove-replays {lake} --into Order_Log",
        "ingest --dump {order_topic} {lake} --iceberg-catalog lake --compact-every 5",
    ],
)
def test_rejects_incompatible_options(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_loads_kafka_client_settings_from_file(tmp_path):
    # The broker address is a placeholder.
    (tmp_path / "client").write_text("# TLS only\nsecurity.protocol = SSL\n")
    command = f"archive --kafka broker.example.test:9093 --topic a --kafka-settings {tmp_path}/client --warehouse lake"
    assert build_topic_source(
        cli.build_parser().parse_args(command.split())
    ).client_options == {"security.protocol": "SSL"}


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert COMMANDS[name][0].__doc__.split()[0] in capsys.readouterr().out


def test_ingest_resumes_after_process_restart(spark, inbox, tmp_path):
    command = f"-m changelake ingest --dump {inbox.folder} --warehouse {tmp_path}/lake --conf spark.master=local[2]"
    command += f" --conf spark.sql.warehouse.dir={tmp_path}/catalog"
    for order_id in (1, 2):
        inbox.deliver(make_message_rows([change(order_id)], first_offset=order_id))
        subprocess.run(
            [sys.executable, *command.split()],
            cwd=Path(__file__).parents[1],
            check=True,
            timeout=300,
        )
    log_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{tmp_path}/lake/shop/order_log"
    )
    assert rows(log_df, "order_id", "batch_id") == [(1, 0), (2, 1)]
