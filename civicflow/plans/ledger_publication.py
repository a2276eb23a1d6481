"""Publishing the violation ledger: the keyed upsert of the published table, the batched portal send and
the whole-table replacement under the declared publication schema."""

from __future__ import annotations

import json
import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from civicflow.functions.values import iso_text_seconds
from civicflow.plans import tickets
from civicflow.session import work_path
from civicflow.sinks import publish

# The ledger's declared publication schema: column, type, label, portal type.
LEDGER_FIELDS = [
    publish.Field("ticket_id", "bigint", "Ticket ID", "number"),
    publish.Field("ticket_number", "string", "Ticket Number", "text"),
    publish.Field("hearing_date", "string", "Hearing Date", "calendar_date"),
    publish.Field("judgment_amount", "decimal(18,2)", "Judgment Amount", "money"),
    publish.Field("payment_amount", "decimal(18,2)", "Payment Amount", "money"),
    publish.Field("balance_due", "decimal(18,2)", "Balance Due", "money"),
    publish.Field("payment_status", "string", "Payment Status", "text"),
]


def portal_payload(batch: pd.DataFrame, key: str = "ticket_id") -> str:
    """Serialize one batch as the portal's row list; a batch must not repeat a key."""
    if batch[key].duplicated().any():
        raise ValueError("a batch repeats a key")
    return batch.to_json(orient="records", date_format="iso", default_handler=str)


def validating_sender(batch: pd.DataFrame) -> None:
    """Stand-in endpoint: builds and checks the payload the portal would receive, without sending it."""
    rows = json.loads(portal_payload(batch))
    if len(rows) > publish.BATCH_ROWS:
        raise ValueError("batch too large")


def published_ledger(ledger: DataFrame) -> DataFrame:
    """The ledger conformed to its declared publication schema."""
    return publish.conform(ledger.withColumn("hearing_date", iso_text_seconds("hearing_date")), LEDGER_FIELDS,
                           row_id="ticket_id")


def violation_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger upserted on ticket_id into the published table (a fresh table here); returns its rows."""
    ledger = tickets.ticket_violation_ledger(spark, root)
    target = work_path(spark, "ledger_published", uuid.uuid4().hex)
    return publish.upsert_table(spark, target, ledger, ["ticket_id"])


def ledger_portal_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Send the ledger by key in batches of 20,000 rows, the target table holding what was taken; returns the batch report."""
    return publish.send_and_upsert(spark, work_path(spark, "ledger_portal", uuid.uuid4().hex),
                                   tickets.ticket_violation_ledger(spark, root), "ticket_id", validating_sender)


def published_view_replace(spark: SparkSession, root: str) -> DataFrame:
    """Conform the ledger to its declared schema and replace the published table in one commit."""
    table = published_ledger(tickets.ticket_violation_ledger(spark, root))
    return publish.replace_table(spark, work_path(spark, "ledger_view", uuid.uuid4().hex), table)
