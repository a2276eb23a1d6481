"""Blight tickets: hearing dates, payments, dispositions and the published violation ledger.

Every per-ticket figure is one aggregation of a child table keyed by ``ticket_id`` (partial aggregation
before the shuffle, so a ticket with very many payments costs one combined row per task), joined back to the
tickets by the same key. The ledger is one chain of projections over those joins, with each group of
simultaneous assignments in a single ``withColumns``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.catalog import read_table
from civicflow.functions.text import join_text, split_city_state_zip, standardize_org, clean_parcel_number
from civicflow.functions.values import MONEY, is_number, ntz

AS_OF = dt.datetime(2026, 7, 1)

# Hearing time codes and their clock labels.
HEARING_TIMES = {1: "9:00 AM", 2: "10:30 AM", 3: "1:30 PM", 4: "3:00 PM", 5: "6:00 PM"}
CLEANUP_SERVICE_TYPE = 6
PAYMENT_ACTION = 1
SETTLING_KIND = 2
UNDATED_KIND = 5


def hearing_date() -> Column:
    """The latest reschedule (null entries ignored), else the court date."""
    return F.coalesce(F.array_max("reschedule_dates"), F.col("court_date"))


def hearing_time() -> Column:
    """Clock label of the hearing time code; null for other codes."""
    label = F.lit(None).cast("string")
    for code in sorted(HEARING_TIMES, reverse=True):
        label = F.when(F.col("court_time") == float(code), F.lit(HEARING_TIMES[code])).otherwise(label)
    return label


def clean_up_cost() -> Column:
    """Sum of clean-up service costs of the ticket; null when there is none."""
    return F.expr(
        f"aggregate(filter(service_costs, s -> s.service_type = {CLEANUP_SERVICE_TYPE} AND s.cost IS NOT NULL), "
        f"cast(null as {MONEY}), (acc, s) -> cast(coalesce(acc, 0) + s.cost as {MONEY}))")


def hearing_dates(tickets: DataFrame) -> DataFrame:
    """``ticket_id, hearing_date, hearing_time, clean_up_cost`` per ticket."""
    return tickets.select("ticket_id", hearing_date().alias("hearing_date"), hearing_time().alias("hearing_time"),
                          clean_up_cost().alias("clean_up_cost"))


def payment_totals(payments: DataFrame) -> DataFrame:
    """Per ticket of the payments table: qualifying sum, settlement marker, last dated payment, count and the
    fees of one payment row (the lowest payment_id)."""
    qualifies = (F.col("action") == PAYMENT_ACTION) & (F.col("is_void") != 1)
    return payments.groupBy("ticket_id").agg(
        F.sum(F.when(qualifies, F.col("amount"))).cast(MONEY).alias("paid"),
        F.coalesce(F.max(F.col("kind") == SETTLING_KIND), F.lit(False)).alias("settled"),
        F.max(F.when(F.col("kind") != UNDATED_KIND, F.col("paid_at"))).alias("payment_date"),
        F.count(F.lit(1)).alias("payment_count"),
        F.min_by("admin_fee", "payment_id").alias("_admin_fee"),
        F.min_by("state_fee", "payment_id").alias("_state_fee"))


def payment_rollup(tickets: DataFrame, payments: DataFrame) -> DataFrame:
    """``ticket_id, paid, settled, payment_date, payment_count`` for every ticket; others' payments ignored."""
    totals = payment_totals(payments)
    return (tickets.select("ticket_id").join(totals, "ticket_id", "left")
            .select("ticket_id", "paid",
                    F.coalesce("settled", F.lit(False)).alias("settled"),
                    "payment_date",
                    F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count")))


def ruling_outcomes(rulings: DataFrame) -> DataFrame:
    """Per ticket: the newest ruling not set aside (an undated ruling counts as newest) and any collection flag."""
    eligible = F.col("set_aside").isNull() | (F.col("set_aside") != 1)
    newest = F.max(F.when(eligible, F.struct(
        F.col("entered_at").isNull().alias("undated"), "entered_at", "ruling_id",
        "set_aside", "responsibility", "disposition")))
    return rulings.groupBy("ticket_id").agg(
        newest.alias("_newest"),
        F.max(is_number("collection_flag")).alias("_collected"))


def disposition(tickets: DataFrame, rulings: DataFrame) -> DataFrame:
    """``ticket_id, disposition, collection_status``: ``PENDING`` when the newest eligible ruling has a
    set-aside value, else ``responsibility by disposition``."""
    outcomes = ruling_outcomes(rulings)
    n = F.col("_newest")
    text = (F.when(n.isNull(), F.lit(None))
            .when(is_number(n["set_aside"]), F.lit("PENDING"))
            .otherwise(join_text(" ", n["responsibility"], F.lit("by"), n["disposition"])))
    return (tickets.select("ticket_id").join(outcomes, "ticket_id", "left")
            .select("ticket_id", text.alias("disposition"),
                    F.when(F.col("_collected"), F.lit("In collections")).alias("collection_status")))


def violation_ledger(tickets: DataFrame, payments: DataFrame, rulings: DataFrame,
                     as_of: dt.datetime = AS_OF) -> DataFrame:
    """One ledger row per non-void ticket: fine, fees, judgment, payments, balance, disposition and status."""
    live = tickets.where(F.col("is_void") == 0)
    base = live.select("ticket_id", "ticket_number", "street_number", "street_name", "reschedule_dates", "court_date",
                       "court_time", "service_costs", "fine_amount", "new_fine_amount", "late_fee", "admin_fee",
                       "state_fee", "discount_amount")
    base = base.withColumns({"hearing_date": hearing_date(), "clean_up_cost": clean_up_cost()})
    totals = payment_totals(payments)
    rulings_by_ticket = ruling_outcomes(rulings)
    df = (base.join(totals, "ticket_id", "left")
              .join(rulings_by_ticket, "ticket_id", "left"))

    zero = F.lit(0).cast(MONEY)
    n = F.col("_newest")
    has_payments = F.coalesce(F.col("payment_count"), F.lit(0)) > 0
    df = df.withColumns({
        "fine": F.when(F.col("new_fine_amount") > 0, F.col("new_fine_amount")).otherwise(F.col("fine_amount")),
        "admin": F.when(has_payments, F.col("_admin_fee")).otherwise(F.col("admin_fee")),
        "state": F.when(has_payments, F.col("_state_fee")).otherwise(F.col("state_fee")),
        "settled": F.coalesce(F.col("settled"), F.lit(False)),
        "disposition": (F.when(n.isNull(), F.lit(None))
                        .when(is_number(n["set_aside"]), F.lit("PENDING"))
                        .otherwise(join_text(" ", n["responsibility"], F.lit("by"), n["disposition"]))),
    })
    df = df.withColumn("judgment", (F.coalesce("fine", zero) + F.coalesce("admin", zero) + F.coalesce("state", zero)
                                    + F.coalesce("late_fee", zero) + F.coalesce("clean_up_cost", zero)
                                    - F.coalesce("discount_amount", zero)).cast(MONEY))
    df = df.withColumn("paid", F.when(F.col("settled"), F.col("judgment")).otherwise(F.col("paid")).cast(MONEY))
    df = df.withColumn("balance", (F.col("judgment") - F.coalesce("paid", zero)).cast(MONEY))
    not_resp = F.coalesce(F.col("disposition").startswith("Not resp"), F.lit(False))
    df = df.withColumns({c: F.when(not_resp, zero).otherwise(F.col(c))
                         for c in ("paid", "judgment", "admin", "state", "balance")})
    nothing_due = F.coalesce(F.col("disposition").startswith("Not responsible")
                             | F.col("disposition").startswith("Responsible (Fine Waived)"), F.lit(False))
    status = (F.when(nothing_due, F.lit("NO PAYMENT DUE"))
              .when(F.col("paid") == 0, F.lit("NO PAYMENT APPLIED"))
              .when((F.col("paid") > 0) & (F.col("balance") > 0), F.lit("PARTIAL PAYMENT APPLIED"))
              .when(F.col("settled"), F.lit("PAID IN FULL")))
    df = df.withColumns({"payment_status": status,
                         "balance": F.when(nothing_due, zero).otherwise(F.col("balance"))})
    future = F.coalesce(F.col("hearing_date") > ntz(as_of), F.lit(False))
    df = df.withColumns({c: F.when(future, zero).otherwise(F.col(c)) for c in ("judgment", "balance")})
    return df.select(
        "ticket_id", "ticket_number", "hearing_date",
        F.col("fine").cast(MONEY).alias("fine_amount"),
        F.col("admin").cast(MONEY).alias("admin_fee"),
        F.col("state").cast(MONEY).alias("state_fee"),
        F.col("judgment").alias("judgment_amount"),
        F.col("paid").alias("payment_amount"),
        F.col("balance").alias("balance_due"),
        "payment_date", "disposition", "payment_status",
        F.when(F.col("_collected"), F.lit("In collections")).alias("collection_status"),
        join_text(" ", "street_number", "street_name").alias("violation_address"))


def mailing_split(tickets: DataFrame) -> DataFrame:
    """City, state and zip of each ticket's mailing line."""
    parts = split_city_state_zip("mailing_city_line")
    return tickets.select("ticket_id", parts["city"].alias("city"), parts["state"].alias("state"),
                          parts["zip"].alias("zip"))


def org_names(tickets: DataFrame) -> DataFrame:
    """Standardized organization names of business violators."""
    return (tickets.where(F.col("business_name").isNotNull())
            .select("ticket_id", "business_name", standardize_org("business_name").alias("org_name")))


def plausible_dates(tickets: DataFrame, low: dt.datetime = dt.datetime(2000, 1, 1),
                    high: dt.datetime = dt.datetime(2028, 1, 1), columns: tuple[str, ...] = ("issued_at", "court_date")
                    ) -> DataFrame:
    """Rows whose listed dates are each null or strictly between the bounds (the extract's sanity filter)."""
    lo, hi = ntz(low), ntz(high)
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c).isNull() | ((F.col(c) > lo) & (F.col(c) < hi)))
    return tickets.where(cond)


def parcel_match(tickets: DataFrame, parcels: DataFrame) -> DataFrame:
    """Each ticket's cleaned parcel number and how many parcel-roll rows carry it (0 when none)."""
    counts = (parcels.select(clean_parcel_number("parcel_no").alias("parcel_clean"))
              .where(F.col("parcel_clean").isNotNull())
              .groupBy("parcel_clean").agg(F.count(F.lit(1)).alias("match_count")))
    t = tickets.select("ticket_id", "parcel_no", clean_parcel_number("parcel_no").alias("parcel_clean"))
    return (t.join(counts, "parcel_clean", "left")
            .select("ticket_id", "parcel_no", "parcel_clean",
                    F.coalesce("match_count", F.lit(0)).cast("bigint").alias("match_count")))


# ---- queries over a folder of landed tables -------------------------------------------------------------

def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, "tickets"), read_table(spark, root, "ticket_payments"),
            read_table(spark, root, "ticket_rulings"))


def ticket_hearing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Hearing date, hearing time label and clean-up cost of each ticket."""
    return hearing_dates(read_table(spark, root, "tickets"))


def ticket_payment_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Qualifying payment sum, settlement marker and last payment date of each ticket."""
    tickets, payments, _ = _tables(spark, root)
    return payment_rollup(tickets, payments)


def ticket_disposition(spark: SparkSession, root: str) -> DataFrame:
    """Disposition text from the newest ruling not set aside, and collection status."""
    tickets, _, rulings = _tables(spark, root)
    return disposition(tickets, rulings)


def ticket_violation_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger as computed (see ``civicflow.plans.publish`` for the upsert into the published table)."""
    return violation_ledger(*_tables(spark, root))


def violator_mailing_split(spark: SparkSession, root: str) -> DataFrame:
    """The violator's mailing line split into city, state and zip."""
    return mailing_split(read_table(spark, root, "tickets"))


def violator_org_names(spark: SparkSession, root: str) -> DataFrame:
    """Standardized organization names of business violators."""
    return org_names(read_table(spark, root, "tickets"))


def ticket_plausible_dates(spark: SparkSession, root: str) -> DataFrame:
    """Tickets whose issue and court dates are null or plausible."""
    return plausible_dates(read_table(spark, root, "tickets")).select("ticket_id", "issued_at", "court_date")


def ticket_parcel_match(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned ticket parcel numbers and how many parcels carry each."""
    return parcel_match(read_table(spark, root, "tickets"), read_table(spark, root, "parcels"))
