"""Command-line runner: ``python -m civicflow.run JOB --root LANDED [--out PATH] [--format parquet|csv]``.

Runs one publication job over a folder of landed tables (one ``<table>.parquet`` dataset each) and writes
its result, or prints a sample when no output is given. Persistent state goes under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse

from civicflow.plans import (cases, crime, directory, dispatch, geocoding, ledger_publication, parcels,
                             service_requests, tickets, vehicles)
from civicflow.session import build_session

JOBS = {
    "violation_ledger": ledger_publication.violation_ledger,
    "ledger_portal_upsert": ledger_publication.ledger_portal_upsert,
    "published_view_replace": ledger_publication.published_view_replace,
    "ticket_hearing_dates": tickets.ticket_hearing_dates,
    "ticket_payment_rollup": tickets.ticket_payment_rollup,
    "ticket_disposition": tickets.ticket_disposition,
    "ticket_parcel_match": tickets.ticket_parcel_match,
    "case_latest_action": cases.case_latest_action,
    "case_milestones": cases.case_milestones,
    "annual_inspection_outcomes": cases.annual_inspection_outcomes,
    "rental_compliance": cases.rental_compliance,
    "parcel_roll": parcels.parcel_roll,
    "parcel_points": parcels.parcel_points,
    "parcel_mart": parcels.parcel_mart,
    "parcel_timeline": parcels.parcel_timeline,
    "parcel_tiles": parcels.parcel_tiles,
    "address_geocode": parcels.address_geocode,
    "dispatch_call_publication": dispatch.dispatch_call_publication,
    "partner_call_extract": dispatch.partner_call_extract,
    "call_region_stamp": dispatch.call_region_stamp,
    "crime_incident_private": crime.crime_incident_private,
    "crime_incident_public": crime.crime_incident_public,
    "crime_incident_recent": crime.crime_incident_recent,
    "partner_incident_extract": crime.partner_incident_extract,
    "service_request_master": service_requests.service_request_master,
    "service_request_public": service_requests.service_request_public,
    "issue_map_features": service_requests.issue_map_features,
    "partner_vehicle_extract": vehicles.partner_vehicle_extract,
    "geocoded_directory": directory.geocoded_directory,
    "geocode_resolver_batches": geocoding.geocode_resolver_batches,
}


def main(argv: list[str] | None = None) -> None:
    """Run one job from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--root", required=True, help="folder of landed tables")
    parser.add_argument("--out", help="where to write the result; prints a sample when omitted")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; leave unset under spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    df = JOBS[args.job](spark, args.root)
    if args.out:
        writer = df.write.mode("overwrite")
        (writer.option("header", True).csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        df.show(20, truncate=False)


if __name__ == "__main__":
    main()
