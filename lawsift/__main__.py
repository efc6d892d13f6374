"""Command line: run a job or write a report.

    python -m lawsift suggestions --tables DIR --out DIR [--suggestion-type 4] [--run-date 2026-12-01] [--incremental]
    python -m lawsift assembly    --tables DIR --out DIR [--incremental]
    python -m lawsift enrichment  --tables DIR --out DIR [--language ru]
    python -m lawsift updates     --tables DIR --out DIR
    python -m lawsift report NAME --tables DIR --out DIR
    python -m lawsift stream-suggestions --inbox DIR --tables DIR --out DIR --checkpoint DIR [--catch-up]
    python -m lawsift stream-updates     --inbox DIR --out DIR --checkpoint DIR [--catch-up]
    python -m lawsift stream-history     --inbox DIR --out DIR --checkpoint DIR [--catch-up]
    python -m lawsift replay      --messages DIR --out DIR

The streams process Parquet files as they land in ``--inbox``; started again with the same
checkpoint they go on where they stopped. ``--catch-up`` ends them when no file is left.
Factoid messages may come from Kafka instead: ``--topic NAME --servers HOST:PORT`` in place of
``--inbox``. ``stream-history`` writes the table of versions when it has caught up. ``replay``
applies corrected messages, Parquet files with the columns of the topic, to what ``updates``
or ``stream-updates`` left in ``--out``.
``report`` writes any report of ``lawsift.plans`` (for example ``unmatched_headings``
or ``link_hub_fanout``) as Parquet. The session takes the cluster's usual Spark
settings (``spark-defaults.conf``, ``spark-submit --conf``); jobs write under ``--out``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from lawsift import schemas
from lawsift.plans import article_search, assembly, assembly_refresh, enrichment, factoid_history, refresh, suggestions, updates
from lawsift.streaming import factoid_history as history_stream, factoids as factoid_stream, suggestions as suggestion_stream

REPORT_MODULES = (suggestions, refresh, assembly, article_search, enrichment, updates)


def is_report(fn) -> bool:
    """A public plan function of ``(spark, tables_dir)`` returning a DataFrame."""
    if not inspect.isfunction(fn) or fn.__name__.startswith(("_", "run_")):
        return False
    if fn.__module__ not in {m.__name__ for m in REPORT_MODULES}:
        return False
    if inspect.signature(fn).return_annotation not in ("DataFrame", "'DataFrame'"):
        return False
    required = [
        p.name
        for p in inspect.signature(fn).parameters.values()
        if p.default is inspect.Parameter.empty
    ]
    return required == ["spark", "tables_dir"]


def find_report(name: str):
    """The report function called ``name`` in the plan modules."""
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if is_report(fn):
            return fn
    raise SystemExit(f"unknown report: {name}")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="lawsift", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("suggestions", "assembly", "enrichment", "updates"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
        p.add_argument("--out", required=True, help="folder the job writes its tables to")
        if name == "suggestions":
            p.add_argument("--suggestion-type", type=int, default=4)
            p.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
            p.add_argument("--incremental", action="store_true", help="add only suggestions that the table lacks")
        if name == "assembly":
            p.add_argument("--incremental", action="store_true", help="rebuild only articles that changes since the last such run reach")
        if name == "enrichment":
            p.add_argument("--language", default="ru")
    p = sub.add_parser("replay")
    p.add_argument("--messages", required=True, help="folder with corrected messages")
    p.add_argument("--out", required=True, help="folder that holds the tables of the update job")
    for name in ("stream-suggestions", "stream-updates", "stream-history"):
        p = sub.add_parser(name)
        source = p.add_mutually_exclusive_group(required=True)
        source.add_argument("--inbox", help="folder in which files with new rows land")
        if name == "stream-suggestions":
            p.add_argument("--tables", required=True, help="folder with the lookup tables")
        else:
            source.add_argument("--topic", help="Kafka topic to read instead of a folder")
            p.add_argument("--servers", help="Kafka bootstrap servers of the topic")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True, help="folder that keeps the stream's progress")
        p.add_argument("--trigger", default=factoid_stream.DEFAULT_TRIGGER, help="time between batches")
        p.add_argument("--catch-up", action="store_true", help="stop when all files have been processed")
    p = sub.add_parser("report")
    reports = sorted({n for m in REPORT_MODULES for n in dir(m) if is_report(getattr(m, n))})
    p.add_argument("name", choices=reports, metavar="NAME", help="one of: " + ", ".join(reports))
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)
    if getattr(args, "topic", None) and not args.servers:
        parser.error("--topic needs --servers")
    return args


def main(argv: list[str] | None = None, spark=None) -> str:
    """Run one command; returns a short description of what was written."""
    args = parse_args(argv)
    if spark is None:
        from lawsift.session import build_session

        spark = build_session(app_name=f"lawsift-{args.command}")
    if args.command == "suggestions":
        run = suggestions.run_suggestion_job(
            spark,
            args.tables,
            args.out,
            suggestion_type_id=args.suggestion_type,
            run_date=args.run_date,
            incremental=args.incremental,
        )
        return f"{run.count} suggestions in {run.suggestions_path}"
    if args.command == "assembly" and args.incremental:
        run = assembly_refresh.next_run(spark, args.out)
        assembly_refresh.refresh_articles(spark, assembly.tables(spark, args.tables), args.out, run)
        return f"articles of run {run} in {args.out}"
    if args.command == "assembly":
        run = assembly.run_assembly_job(spark, args.tables, args.out)
        return f"assembled articles and rejects in {run.outcome_path}"
    if args.command == "enrichment":
        return f"enriched documents in {enrichment.run_enrichment_job(spark, args.tables, args.out, args.language)}"
    if args.command == "updates":
        tables = updates.run_update_job(spark, args.tables, args.out)
        return f"factoid table in {tables.factoids}, rejects in {tables.rejects}"
    if args.command == "replay":
        tables = updates.update_tables(args.out)
        updates.replay_repaired(spark.read.schema(schemas.FACTOID_MESSAGES).parquet(args.messages), tables)
        return f"factoid table in {tables.factoids}, remaining rejects in {tables.rejects}"
    if args.command.startswith("stream-"):
        when = {"trigger_interval": args.trigger, "available_now": args.catch_up}
        if args.command == "stream-suggestions":
            docs = suggestion_stream.read_document_files(spark, args.inbox)
            query, out = suggestion_stream.start_suggestions(docs, args.tables, args.out, args.checkpoint, **when)
        else:
            if args.topic:
                messages = factoid_stream.read_message_topic(spark, args.servers, args.topic)
            else:
                messages = factoid_stream.read_message_files(spark, args.inbox)
            start = history_stream.start_history if args.command == "stream-history" else factoid_stream.start_updates
            query, out = start(messages, args.out, args.checkpoint, **when)
        query.awaitTermination()
        written = [*out, factoid_history.write_history(spark, args.out)] if args.command == "stream-history" else out
        return f"stream ended; tables in {', '.join(written)}"
    path = f"{args.out.rstrip('/')}/{args.name}"
    find_report(args.name)(spark, args.tables).write.mode("overwrite").parquet(path)
    return f"{args.name} in {path}"


if __name__ == "__main__":
    print(main(sys.argv[1:]))
