"""Retention jobs: expire messages, trim history, deduplicate replays and erase deleted customers."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.operators.flat_rows import get_latest_changes
from changelake.operators.keyed import skew_aware_join, union_all
from changelake.operators.state import baseline_rows, is_before, deduplicate_replays
from changelake.schemas import CAPTURED_CUSTOMERS
from changelake.session import materialize
from changelake.storage.edits import DeleteResult, delete_where, retain_rows
from changelake.storage.iceberg import IcebergTable
from changelake.storage.maintenance import vacuum
from changelake.storage.table import Table

logger = logging.getLogger(__name__)

# Retention periods for data topics and the error topic.
DATA_RETENTION = timedelta(days=7)
ERROR_RETENTION = timedelta(days=30)


class IncompleteErasureError(RuntimeError):
    """Rows were deleted from a table, but may remain in files that this run is not allowed to remove."""


@dataclass(frozen=True)
class ErasureReport:
    """Counts of erased customers and the log rows removed with them."""

    customers: int
    rows_removed: int


def expire_messages(
    messages: Table, now: datetime, retention: timedelta
) -> DeleteResult:
    """Remove the stored messages that arrived more than ``retention`` before ``now``."""
    return delete_where(messages, F.col("msg_time") < now - retention)


def trim_change_log(log: Table, cutoff: datetime) -> DeleteResult:
    """Remove history before ``cutoff``, keeping the baseline rows needed to rebuild any state from then on."""
    with log.writing():
        log_df = log.stored()
        baseline_df = materialize(baseline_rows(log_df, cutoff))
        flagged_df = union_all(
            [log_df.withColumn("is_stored", F.lit(True)), baseline_df]
        )
        delete_count = F.count_if(is_before(cutoff) & F.col("is_stored")) - F.count_if(
            F.col("is_stored").isNull()
        )
        partition_counts = log.per_partition(
            flagged_df, F.count("is_stored"), delete_count
        )
        return retain_rows(
            log,
            union_all([log_df.where(~is_before(cutoff)), baseline_df]),
            partition_counts,
        )


def deduplicate_change_log(log: DataFrame, target: Table) -> DeleteResult:
    """Write ``log`` to ``target`` with replays deduplicated, recording each change's count in ``copies``."""
    rows_written = target.overwrite(deduplicate_replays(log.drop("copies")))
    result = DeleteResult(log.count() - rows_written, rows_written)
    logger.info(
        "%s: removed %d replayed rows, kept %d",
        target.name,
        result.removed,
        result.kept,
    )
    return result


def erase_deleted_customers(customer_messages: DataFrame, log: Table) -> ErasureReport:
    """Remove all log rows of deleted customers, including the full history of any order they ever owned.

    The rows are always deleted. If leftover files may still contain copies, the job then fails and lists them.
    """
    latest = get_latest_changes(customer_messages, CAPTURED_CUSTOMERS.only())
    erased = materialize(
        latest.where("is_delete").select("customer_id", F.lit(True).alias("is_erased"))
    )
    with log.writing():
        log_df = log.stored()
        matched_df = skew_aware_join(
            log_df.select("customer_id", "order_id"), erased, ["customer_id"]
        )
        orders = materialize(
            matched_df.select(
                "order_id", F.col("is_erased").alias("was_theirs")
            ).distinct()
        )
        flagged_df = skew_aware_join(
            skew_aware_join(log_df, erased, ["customer_id"], "left"),
            orders,
            ["order_id"],
            "left",
        )
        erasure_flag = F.coalesce("is_erased", "was_theirs")
        partition_counts = log.per_partition(
            flagged_df, F.count("*"), F.count(erasure_flag)
        )
        result = retain_rows(
            log,
            flagged_df.where(erasure_flag.isNull()).select(log_df.columns),
            partition_counts,
        )
        report = ErasureReport(erased.count(), result.removed)
        logger.info("%s: %s", log.name, report)
        _check_erasure_complete(log)
    return report


def _check_erasure_complete(log: Table) -> None:
    if isinstance(log, IcebergTable):
        logger.warning(
            "older snapshots hold the erased rows until you run: %s",
            "; ".join(log.cleanup_statements()),
        )
    elif leftover_paths := vacuum(log).left:
        raise IncompleteErasureError(
            f"stopped writes left copies of {log.name}; delete {', '.join(leftover_paths)}"
        )
