"""Finance files: contracts, purchase agreements and escrow balances as typed tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.functions.text import decode_values, strip_ws
from civicflow.functions.values import parse_amount, round_whole, sentinel_to_null
from civicflow.operators import tables
from civicflow.operators.relational import union_tagged
from civicflow.plans.dispatch import AS_OF
from civicflow.session import work_path
from civicflow.sources.feeds import feed

TABLE = "finance_records"


def _text(col: str) -> Column:
    return sentinel_to_null(col, "NaN")


def _state(col: str) -> Column:
    """A state's two letters, also where its name is spelled out."""
    name = F.upper(F.trim(_text(col)))
    return decode_values(name, {"MICHIGAN": "MI", "OHIO": "OH", "ILLINOIS": "IL"}, name)


def supplier_name(col: str) -> Column:
    """A company's name for comparison: no white space around it, no trailing dots, no commas, upper case; null if nothing is left."""
    bare = F.regexp_replace(F.regexp_replace(strip_ws(_text(col)), r"\.+$", ""), ",", "")
    return F.nullif(F.upper(bare), F.lit(""))


#: Declared columns of the finance tables.
COLUMNS = {
    "contracts": "contract_no string, nigp_code string, supplier string, city string, state string, purpose string, amount decimal(28,2), "
                 "starts_on date, ends_on date, status string, document string",
    "purchase_agreements": "agreement_no string, agency string, supplier string, city string, state string, purpose string, "
                           "amount decimal(28,2), starts_on date, ends_on date, status string",
    "escrow_balances": "item_num long, master_account_num long, sub_account_num long, group_name string, balance_date date, "
                       "original_balance long, escrow_balance long",
}


def typed_records(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Every different row of each finance file with its columns typed and cleaned."""
    def amount(col: str) -> Column:
        return parse_amount(_text(col), "decimal(28,2)").alias("amount")
    def day(col: str, name: str) -> Column:
        return _text(col).try_cast("date").alias(name)
    contracts = feed(spark, root, TABLE, "supplier_contracts").distinct().select(
        "contract_no", F.coalesce(_text("nigp_code"), F.lit("No code")).alias("nigp_code"), supplier_name("company_name").alias("supplier"),
        _text("company_city").alias("city"), _state("company_state").alias("state"), F.upper(_text("purpose")).alias("purpose"),
        amount("contract_value"), day("effective_date", "starts_on"), day("expiration_date", "ends_on"), _text("status").alias("status"),
        F.coalesce(_text("document_url"), F.lit("No document")).alias("document"))
    agreements = feed(spark, root, TABLE, "purchase_agreements").distinct().select(
        "agreement_no", _text("agency").alias("agency"), supplier_name("supplier").alias("supplier"), _text("city").alias("city"),
        _state("state").alias("state"), F.upper(_text("description")).alias("purpose"), amount("agreement_limit"),
        day("start_date", "starts_on"), day("end_date", "ends_on"), _text("status").alias("status"))
    return {"contracts": contracts, "purchase_agreements": agreements, "escrow_balances": escrow_balances(spark, root)}


def write_records(records: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Create every finance table in ``folder`` with its declared columns, rows or no rows, and return them as read back."""
    return {name: tables.create_table(rows.sparkSession, f"{folder}/{name}", COLUMNS[name], rows) for name, rows in records.items()}


def finance_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Contracts, purchase agreements and escrow balances written as typed tables; returns all of their rows by kind."""
    return union_tagged(write_records(typed_records(spark, root), work_path(spark, "finance", uuid.uuid4().hex)), "kind")


def commitments(contracts: DataFrame, agreements: DataFrame, as_of: dt.date) -> DataFrame:
    """Running contracts and agreements of every supplier in either table, what they are worth and when the next one ends. Without
    a start nothing runs; without an end it runs on."""
    day = F.lit(as_of)
    rows = union_tagged({"contract": contracts.select("supplier", "amount", "starts_on", "ends_on"),
                         "agreement": agreements.select("supplier", "amount", "starts_on", "ends_on")}, "kind").where("supplier is not null")
    runs = F.coalesce((F.col("starts_on") <= day) & F.coalesce(F.col("ends_on") >= day, F.lit(True)), F.lit(False))
    def many(kind: str) -> Column:
        return F.count_if(F.col("runs") & (F.col("kind") == kind))
    def worth(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("runs") & (F.col("kind") == kind), F.col("amount"))), F.lit(0)).cast("decimal(28,2)")
    return rows.withColumn("runs", runs).groupBy("supplier").agg(
        many("contract").alias("contracts"), worth("contract").alias("contract_total"), many("agreement").alias("agreements"),
        worth("agreement").alias("agreement_total"), F.min(F.when(F.col("runs"), F.col("ends_on"))).alias("next_end"))


def supplier_commitments(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """What the city has committed to each supplier, from the finance tables that it writes first."""
    written = write_records(typed_records(spark, root), work_path(spark, "finance", uuid.uuid4().hex))
    return commitments(written["contracts"], written["purchase_agreements"], as_of.date())


def escrow_balances(spark: SparkSession, root: str) -> DataFrame:
    """Typed escrow balances in whole dollars, without rows that lack a master account."""
    rows = feed(spark, root, TABLE, "escrow_balances").where("master_account is not null and master_account != 'NaN'")
    def whole(col: str) -> Column:
        return round_whole(parse_amount(_text(col)))
    return rows.select(whole("item_no").alias("item_num"), whole("master_account").alias("master_account_num"),
                       whole("sub_account").alias("sub_account_num"), "group_name", _text("balance_date").try_cast("date").alias("balance_date"),
                       whole("original_balance").alias("original_balance"), whole("escrow_balance").alias("escrow_balance"))


def load_balances(spark: SparkSession, table: str, balances: DataFrame) -> DataFrame:
    """Appends the items that the balance table lacks, leaving its other files as they are; loading a file again, also after
    a stop, adds no row twice."""
    loaded = tables.read_batches(spark, table)
    tables.append_batch(spark, table, balances if loaded is None else tables.new_rows(loaded, balances, ["item_num"]))
    return tables.read_batches(spark, table)


def escrow_balance_load(spark: SparkSession, root: str) -> DataFrame:
    """The balance table after appending the landed escrow file to it."""
    return load_balances(spark, work_path(spark, "escrow", uuid.uuid4().hex), escrow_balances(spark, root))
