"""Command line: ``python -m sluice list`` and ``python -m sluice run JOB --data DIR --out DIR``.

A job with its own outputs (text files, topics, Avro, state) writes them below
``--out``; any other job writes its result table to ``--out/<job>`` as Parquet.
Under spark-submit the session comes from the submit settings; ``--master``
is for local runs.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from sluice.plans import (deliveries, documents, entity_tables, locations, masterdata, messages, practitioners,
                          property_runs, registries, scores, sites)
from sluice.streaming import commands, enrich
from sluice.streaming import messages as message_streams
from sluice.streaming import scores as score_streams

# Jobs that write their own outputs: name -> function(spark, data_dir, out_dir).
RUNS = {
    "user_score": lambda s, d, o: scores.run_user_score(s, d, o),
    "team_score": lambda s, d, o: scores.run_team_score(s, d, o),
    "hourly_team_score": lambda s, d, o: scores.run_hourly_team_score(s, d, o),
    "reject_score_lines": lambda s, d, o: scores.run_reject_score_lines(s, d, f"{o}/rejects"),
    "word_count": lambda s, d, o: documents.run_word_count(s, d, f"{o}/words"),
    "names_ingestion": lambda s, d, o: deliveries.run_names_ingestion(s, d, f"{o}/names"),
    "attendance_by_employee": lambda s, d, o: deliveries.run_attendance_by_employee(s, d, f"{o}/attendance"),
    "site_snapshot_sync": lambda s, d, o: sites.run_site_snapshot_sync(s, d, f"{o}/store", table=f"{o}/sites"),
    "cdc_sync": lambda s, d, o: registries.run_cdc_sync(s, d, o) and None,
    "credential_routing": lambda s, d, o: masterdata.run_credential_routing(s, d, f"{o}/credentials"),
    "write_typed_table": lambda s, d, o: masterdata.run_write_typed_table(s, d, f"{o}/credentials_typed"),
    "json_to_records": lambda s, d, o: messages.run_json_to_records(s, d, f"{o}/readings_avro", f"{o}/bad_rows"),
    "entity_exports_typed": lambda s, d, o: entity_tables.run_entity_exports_typed(s, d, f"{o}/entities", f"{o}/rejected"),
    "extract_results_ndjson": lambda s, d, o: locations.run_extract_results_ndjson(s, d, f"{o}/locations_ndjson"),
    "rows_to_typed": lambda s, d, o: locations.run_rows_to_typed(s, d, f"{o}/locations", f"{o}/bad_rows"),
    "review_stats_stream": lambda s, d, o: message_streams.run_review_stats_stream(s, d, o),
    "windowed_word_count": lambda s, d, o: message_streams.run_windowed_word_count(s, d, o, text_path=f"{o}/windows"),
    "ingest_json_stream": lambda s, d, o: message_streams.run_ingest_json_stream(s, d, o),
    "relay_payloads": lambda s, d, o: message_streams.run_relay_payloads(s, d, o),
    "session_windows": lambda s, d, o: score_streams.run_session_windows(s, d, o),
    "leaderboard": lambda s, d, o: score_streams.run_leaderboard(s, d, o),
    "session_early_results": lambda s, d, o: score_streams.run_session_early_results(s, d, o),
    "enrich_and_fan_out": lambda s, d, o: enrich.run_enrich_and_fan_out(s, d, o),
    "refresh_on_message": lambda s, d, o: commands.run_refresh_on_message(s, d, o),
}

# Jobs that stamp what they write: name -> function(spark, data_dir, out_dir, run_id, run_time).
STAMPED_RUNS = {
    "load_property_deliveries": lambda s, d, o, i, t: deliveries.run_load_property_deliveries(s, d, o, i, t),
    "daily_property_load": lambda s, d, o, i, t: property_runs.run_daily_property_load(s, d, o, datetime.fromisoformat(t)),
    "publish_property_rows": lambda s, d, o, i, t: deliveries.run_publish_property_rows(
        s, d, f"{o}/topics/property", f"{o}/state/pull_state_json", i, t),
    "site_extract_delta": lambda s, d, o, i, t: sites.run_site_extract_delta(s, d, f"{o}/topics/sites", batch_id=i),
    "dq_split": lambda s, d, o, i, t: masterdata.run_dq_split(s, d, o, i, t),
    "error_events": lambda s, d, o, i, t: messages.run_error_events(s, d, f"{o}/error_events", i),
}

# Jobs whose result is a table: name -> function(spark, data_dir).
TABLES = {
    "user_score": scores.user_score, "team_score": scores.team_score,
    "hourly_team_score": scores.hourly_team_score, "reject_score_lines": scores.reject_score_lines,
    "line_stats": scores.line_stats, "copy_text_skip_header": scores.copy_text_skip_header,
    "distinct_lines": scores.distinct_lines, "session_windows_batch": scores.session_windows_batch,
    "score_file_quality": scores.score_file_quality,
    "cdc_upsert": sites.cdc_upsert, "compare_extracts_by_key": sites.compare_extracts_by_key,
    "unpivot_sites": sites.unpivot_sites, "sites_full_outer_join": sites.sites_full_outer_join,
    "sites_left_outer_join": sites.sites_left_outer_join, "sites_inner_join": sites.sites_inner_join,
    "distinct_site_per_key": sites.distinct_site_per_key,
    "site_history": sites.site_history, "current_properties": deliveries.current_properties,
    "validate_deliveries": deliveries.validate_deliveries, "delivery_audit_log": deliveries.delivery_audit_log,
    "delivery_file_summary": deliveries.delivery_file_summary,
    "count_names_by_gender": deliveries.count_names_by_gender, "advance_pull_state": deliveries.advance_pull_state,
    "location_entity": masterdata.location_entity, "organization_entity": masterdata.organization_entity,
    "code_dimension": masterdata.code_dimension, "ranked_codes": masterdata.ranked_codes,
    "board_certifications": masterdata.board_certifications, "merge_side_row": masterdata.merge_side_row,
    "limit_rows": masterdata.limit_rows, "education_history": practitioners.education_history,
    "alias_list": practitioners.alias_list, "practitioner_identifiers": practitioners.practitioner_identifiers,
    "practitioner_entity": practitioners.practitioner_entity,
    "review_stats": messages.review_stats, "review_stats_windowed": messages.review_stats_windowed,
    "prune_attributes": messages.prune_attributes,
    "debugging_word_count": documents.debugging_word_count,
    "location_extract_delta": locations.location_extract_delta,
    "daily_property_loads": property_runs.daily_property_loads,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", required=True, help="folder for the job's outputs")
    run.add_argument("--master", default=None, help="Spark master for local runs, e.g. local[8]")
    run.add_argument("--run-id", help="name of this run, for jobs that stamp their rows; repeat a stopped run under its name")
    run.add_argument("--run-time", help="time of this run in UTC, as 2024-04-01 00:00:00")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(set(RUNS) | set(STAMPED_RUNS) | set(TABLES)):
            print(name)
        return
    if args.job in STAMPED_RUNS and not (args.run_id and args.run_time):
        parser.error(f"{args.job} needs --run-id and --run-time")
    from sluice.session import build_session
    spark = build_session(args.master, app_name=f"sluice-{args.job}")
    out = args.out.rstrip("/")
    if args.job in RUNS or args.job in STAMPED_RUNS:
        result = (RUNS[args.job](spark, args.data, out) if args.job in RUNS else
                  STAMPED_RUNS[args.job](spark, args.data, out, args.run_id, args.run_time))
        if hasattr(result, "write"):
            result.write.mode("overwrite").parquet(f"{out}/{args.job}")
        elif hasattr(result, "current_path"):
            print(f"current snapshot: {result.current_path()}")
        elif result is not None:
            print(result)
    elif args.job in TABLES:
        TABLES[args.job](spark, args.data).write.mode("overwrite").parquet(f"{out}/{args.job}")
    else:
        parser.error(f"unknown job {args.job!r}; see `python -m sluice list`")


if __name__ == "__main__":
    main()
