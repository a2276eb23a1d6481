"""What the departmental publications say about a few records, worked out by hand. All records are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from civicflow.plans import finance, food, land_bank, permits

NAN = float("nan")


def day(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture
def landed(spark, odd, tmp_path):
    """Writes ``(feed, record)`` pairs as a landed table of their own; fields that a record lacks are null."""
    def write(table: str, records: list[tuple[str, dict]]) -> str:
        schema = spark.read.parquet(f"{odd}/{table}.parquet").schema
        rows = [{"landed_id": i, feed: {f: record.get(f) for f in schema[feed].dataType.names}} for i, (feed, record) in enumerate(records)]
        spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema).write.parquet(f"{tmp_path}/{table}.parquet")
        return str(tmp_path)
    return write


def label(kind: str, code: str, text: str, days: int | None = None) -> tuple[str, dict]:
    return "code_labels", {"kind": kind, "code": code, "label": text, "days": days}


def test_property_sales(spark, landed):
    def place(i: int, **more) -> tuple[str, dict]:
        return "bank_properties", {"property_id": i, "address": f"{i} OAK ST", "latitude": 42.5, "longitude": -83.25, **more}
    root = landed("land_bank_records", [
        place(1, ownership="Bank Owned", status="For Sale", program="Side Lot"), place(2, ownership="Not Bank Owned", latitude=NAN),
        place(3, ownership="Bank Owned", address="9 Fake St"), place(4, address=None, status="For Sale"),
        ("bank_sales", {"sale_id": 10, "property_id": 1, "sale_type": "Auction", "sale_status": "For Sale On Site", "listed_at": day("2026-01-02")}),
        ("bank_sales", {"sale_id": 11, "property_id": 2, "sale_type": "Side Lot", "sale_status": "Closed", "closed_at": day("2025-03-04 05:06:07")}),
        ("bank_sales", {"sale_id": 12, "property_id": 2, "sale_type": "Gift", "sale_status": "Closed"}),
        ("bank_sales", {"sale_id": 13, "property_id": 4, "sale_type": "Auction", "sale_status": "Closed"}),
        ("bank_buyers", {"buyer_id": 1, "sale_id": 11, "buyer_status": "Selected", "purchaser_type": "Neighbor", "final_price": 100.0}),
        ("bank_buyers", {"buyer_id": 2, "sale_id": 11, "buyer_status": "Rejected", "final_price": 900.0}),
        ("bank_buyers", {"buyer_id": 3, "sale_id": 13, "buyer_status": "Selected", "final_price": NAN})])
    got = {(r["view"], r["property_id"]): r for r in land_bank.property_sales(spark, root).collect()}
    assert sorted(got) == [("for_sale", 1), ("owned", 1), ("sold", 2), ("sold", 4)]
    assert (got["for_sale", 1]["sale_id"], got["for_sale", 1]["listed_at"], got["owned", 1]["location"]) == (
        10, "2026-01-02T00:00:00", "location (42.50000,-83.25000)")
    sold = got["sold", 2]
    assert (sold["program"], sold["final_price"], sold["closed_at"], sold["purchaser_type"], sold["location"]) == (
        "Side Lot", 100.0, "2025-03-04T05:06:07", "Neighbor", None)
    assert got["sold", 4]["final_price"] is None


def test_demolition_status(spark, landed):
    def job(i: int, **more) -> tuple[str, dict]:
        return "demolitions", {"demolition_id": i, "price": 10.0, "contractor_name": "Ann Co", "status": "Demo Pipeline", **more}
    shared = {"demolition_id": 1, "public_url": "u1"}
    root = landed("land_bank_records", [
        job(1, knocked_down_at=day("2025-05-01")), job(2, knocked_down_at=day("2013-05-01")), job(3, knocked_down_at=day("2025-05-01"), price=0.0),
        job(4, planned_at=day("2026-07-01")), job(5, projected_at=day("2026-06-30")), job(6, planned_at=day("2026-08-01"), pulled_at=day("2026-01-01")),
        job(7, status="Demo Contracted"), job(8, knocked_down_at=day("2025-05-01"), contractor_name=""),
        ("abatement_surveys", {"survey_id": 1, "demolition_id": 1, "passed_at": day("2025-01-01"), "verifier_name": "Old"}),
        ("abatement_surveys", {"survey_id": 2, "demolition_id": 1, "passed_at": day("2025-02-01"), "verifier_name": "New"}),
        ("abatement_surveys", {"survey_id": 3, "demolition_id": 1, "verifier_name": "None yet"}),
        ("posted_documents", {**shared, "listed_at": day("2025-03-02")}), ("posted_documents", {**shared, "listed_at": day("2025-03-01")}),
        ("posted_documents", {**shared, "public_url": None, "listed_at": day("2024-01-01")})])
    got = {r["demolition_id"]: r for r in land_bank.demolition_status(spark, root).collect()}
    assert {i: r["stage"] for i, r in got.items()} == {1: "completed", 4: "upcoming", 5: "pipeline"}
    assert (got[1]["verifier_name"], got[1]["documents"], got[1]["first_document_at"]) == ("New", 1, "2025-03-01T00:00:00")
    assert got[4]["documents"] == 0


def test_permits_and_licenses(spark, landed, odd, tmp_path):
    for table in ("parcels", "street_segments"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{odd}/{table}.parquet")
    known = spark.read.parquet(f"{odd}/parcels.parquet").where("parcel_no is not null and shape is not null").first()["parcel_no"]
    permit = {"permit_no": "P1", "permit_applied": day("2026-01-02"), "site_address": " 1  NOWHERE  LN ", "parcel_no": known.replace(".", "").lower(),
              "plm_work": "NEW", "plm_use": "7", "plm_zoning": "B2", "floor_area": NAN, "amount_due": 5.0}
    root = landed("building_records", [
        label("permit_use", "7", "Shop"), label("permit_use", "8", "Bar"), label("contractor_license", "E", "Electrician"), label("business_license", "E", "Arcade"),
        ("trade_plumbing", permit), ("trade_plumbing", permit),
        ("trade_boiler", {"permit_no": "P2", "owner_first_name": "Bo", "owner_last_name": "Lee", "bpv_type_use": "99", "parcel_no": "x"}),
        ("contractors", {"registration_id": 1, "license_no": "L1", "person_id": 5, "role_type": "CON", "license_code": "E", "expires_at": day("2026-07-01")}),
        ("contractors", {"registration_id": 2, "license_no": "L2", "person_id": 5, "role_type": "CON", "expires_at": day("2026-06-30")}),
        ("contractor_names", {"person_id": 5, "updated_at": day("2025-01-01"), "last_name": " Old Co", "role_type": "CON", "is_primary": "Y"}),
        ("contractor_names", {"person_id": 5, "updated_at": day("2025-02-01"), "last_name": "New Co ", "role_type": "CON", "is_primary": "Y"}),
        ("contractor_names", {"person_id": 5, "updated_at": day("2025-03-01"), "last_name": "Side Co", "role_type": "CON", "is_primary": "N"}),
        ("business_licenses", {"license_no": "B1", "license_code": "E", "business_name": "Fun", "street_number": "5", "street_name": "OAK ST"})])
    got = {r["permit_no"]: r for r in permits.permit_register(spark, root).collect()}
    assert len(got) == 2 and permits.permit_register(spark, root).count() == 2
    one, two = got["P1"], got["P2"]
    assert (one["trade"], one["use"], one["parcel_no"], one["site_address"], one["floor_area"], one["issued_at"]) == (
        "plumbing", "Shop", known, "1 NOWHERE LN", None, "2026-01-02T00:00:00")
    assert one["location"].startswith("location (42.")
    assert (two["trade"], two["use"], two["parcel_no"], two["owner_name"], two["location"]) == ("boiler", None, None, "Bo Lee", None)
    held = {r["license_no"]: (r["register"], r["name"], r["license_type"], r["address"]) for r in permits.license_register(spark, root).collect()}
    assert held == {"L1": ("contractor", "New Co", "Electrician", None), "B1": ("business", "Fun", "Arcade", "5 OAK ST")}


def test_food_safety(spark, landed, odd, tmp_path):
    (tmp_path / "parcels.parquet").symlink_to(f"{odd}/parcels.parquet")
    def inspection(i: int, **more) -> tuple[str, dict]:
        return "inspections", {"inspection_id": i, "establishment_id": 1, "inspected_at": day("2026-05-31"), "type_key": "3.0", **more}
    def finding(i: int, inspection: int, **more) -> tuple[str, dict]:
        return "findings", {"finding_id": i, "inspection_key": f"{inspection}.0", "priority": "P", "critical": "true", "corrected": "false", **more}
    root = landed("food_records", [
        label("inspection_type", "3", "Routine"), label("inspection_type", "4", "Other"), label("establishment_status", "1", "ACTIVE NOW"), label("risk", "2", "High"),
        label("establishment_type", "9", "School"), label("violation", "77", "Wash hands", 10), label("food_item", "5", "Sink"),
        ("establishments", {"establishment_id": 1, "name": "Cafe", "address": "5. OAK ST..", "zip_code": "48201-0000", "license_no": "F1", "license_type": "SFE",
                            "type_key": "9.0", "status_key": "1.0", "risk_factor": "2-x", "review_days": 60, "last_inspected_at": day("2026-01-01")}),
        ("establishments", {"establishment_id": 2, "license_type": "SVN", "last_inspected_at": day("2026-01-01")}),
        ("establishment_licenses", {"license_no": "F1", "year": 2025, "licensed_at": day("2025-04-01")}),
        ("establishment_licenses", {"license_no": "F1", "year": 2024, "licensed_at": day("2025-06-01")}),
        inspection(1), inspection(2), inspection(3, type_key="4"), inspection(4, inspected_at=day("2026-06-30")), inspection(5, establishment_id=8),
        finding(1, 1, corrected="true", violation_key="77.0", area_key="5.0"), finding(2, 1, priority="C", critical="false"),
        finding(3, 2, corrected="true"), finding(4, 2, priority="F"),
        ("finding_items", {"finding_key": "1.0", "item_key": "5", "problem_key": "6"})])
    shown = {r["inspection_id"]: r for r in food.food_inspections(spark, root).collect()}
    assert {i: (r["in_compliance"], r["critical_count"], r["corrected_critical_count"], r["core_count"], r["noncritical_count"]) for i, r in shown.items()
            if i != 4} == {1: ("Yes", 1, 1, 1, 1), 2: ("No", 2, 1, 0, 0)}
    place, = food.food_establishments(spark, root).collect()
    assert (place["address"], place["zip_code"], place["license_type"], place["latest_license_date"], place["establishment_type"]) == (
        "5 OAK ST", "48201", "Fixed Establishment", "2025-04-01T00:00:00", "School")
    assert (place["establishment_status"], place["risk_category"], place["review_frequency_days"]) == ("Active Now", "High", 90)
    found = {r["finding_id"]: r for r in food.food_findings(spark, root).collect()}
    one = found[1]
    assert (one["violation_description"], one["days_to_correct"], one["item"], one["problem"], one["location"], one["corrected"], one["violation_type"]) == (
        "Wash hands", 10, "Sink", None, "Sink", "Yes", "Priority")
    assert (found[2]["corrected"], found[4]["corrected"]) == ("Not required", "No")


def test_unlicensed_businesses(spark, landed, odd, tmp_path):
    (tmp_path / "street_segments.parquet").symlink_to(f"{odd}/street_segments.parquet")
    def cafe(i: int, name: str | None, address: str, **more) -> tuple[str, dict]:
        return "establishments", {"establishment_id": i, "name": name, "address": address, "status_key": "1.0", **more}
    landed("food_records", [label("establishment_status", "1", "ACTIVE"), label("establishment_status", "2", "CLOSED"),
                            cafe(1, "Blue Cafe, Inc.", "0012 2ND. ST"), cafe(2, "Red Cafe", "12 2ND ST"), cafe(3, None, "12 2ND ST", owner_name="blew cafe inc"),
                            cafe(4, "Red Cafe", "13 2ND ST"), cafe(5, "Red Cafe", "13 NOSUCHSTREET"), cafe(6, "Red Cafe", "13 2ND ST", status_key="2")])
    root = landed("building_records", [("business_licenses", {"license_no": n, "business_name": b, "street_number": "12", "street_prefix": "E", "street_name": "2nd"})
                                       for n, b in (("A", "BLUE CAFE INC"), ("B", None), ("B", "Green"))])
    got = {r["establishment_id"]: (r["street"], r["house_number"], r["licenses_here"]) for r in food.unlicensed_businesses(spark, root).collect()}
    assert got == {2: ("2ND ST", 12, 2), 4: ("2ND ST", 13, 0)}


def test_finance_values(spark, landed):
    root = landed("finance_records", [
        ("supplier_contracts", {"contract_no": "C", "company_name": " Acme, Inc.. ", "company_state": "Michigan", "contract_value": "$1200.50", "nigp_code": "NaN",
                                "effective_date": "2026-01-02", "expiration_date": "NaN"}),
        ("purchase_agreements", {"agreement_no": "A", "supplier": "Bo", "state": "OH", "agreement_limit": "NaN", "start_date": "bad"}),
        ("escrow_balances", {"item_no": "1", "master_account": "1,002", "original_balance": "1,234.50", "escrow_balance": "7"}),
        ("escrow_balances", {"item_no": "2", "master_account": "NaN"})])
    got = {r["kind"]: r for r in finance.finance_cleanup(spark, root).collect()}
    c, a, e = got["contracts"], got["purchase_agreements"], got["escrow_balances"]
    assert (c["supplier"], c["state"], float(c["amount"]), c["nigp_code"], c["starts_on"], c["ends_on"]) == (
        "ACME INC", "MI", 1200.5, "No code", dt.date(2026, 1, 2), None)
    assert (a["supplier"], a["state"], a["amount"], a["starts_on"]) == ("BO", "OH", None, None)
    assert (e["item_num"], e["master_account_num"], e["original_balance"]) == (1, 1002, 1235)
