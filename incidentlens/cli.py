"""Command-line entry point, for ``spark-submit`` or ``python -m incidentlens.cli``.

Examples::

    # one study by name, its result written as one CSV file
    spark-submit --py-files incidentlens.zip incidentlens/cli.py run --source /data/export \\
        --study top_groups_in_country --country "Some Country" --k 3 --output /results/top

    # the same from the released CSV export (any encoding)
    python -m incidentlens.cli run --csv /data/export.csv --encoding ISO-8859-1 \\
        --study attacks_per_year --output /results/per_year

    # every gallery study into its own folder, plus a manifest
    python -m incidentlens.cli refresh --source /data/export --country C --city T \\
        --output /results/gallery

    # cleaned tables: validation split, de-duplication, release merge, place names
    python -m incidentlens.cli validate --source /data/export --output /tables/validated

``--source`` is a folder with ``attacks.parquet`` (and, for some jobs,
``countries.parquet`` and ``attack_updates.parquet``); ``--csv`` is the wide
delimited export, read by header name.
"""

from __future__ import annotations

import argparse
import json
import sys

from incidentlens.plans import gallery, jobs, studies
from incidentlens.schema import EXPORT_MAPPING
from incidentlens.session import build_session, stage
from incidentlens.sources.sink import csv_sink
from incidentlens.sources.export import (
    convert_export,
    csv_scan,
    load_attack_records,
    read_incidents,
)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="incidentlens", description=__doc__.splitlines()[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="command", required=True)

    def source_args(sp):
        src = sp.add_mutually_exclusive_group(required=True)
        src.add_argument("--source", help="folder holding attacks.parquet")
        src.add_argument("--csv", help="the delimited export file or folder")
        sp.add_argument("--encoding", default="UTF-8", help="text encoding of --csv")
        sp.add_argument("--mapping", default=None,
                        help="JSON object mapping canonical names to export headers")

    run = sub.add_parser("run", help="run one study by name and write its CSV")
    source_args(run)
    run.add_argument("--study", required=True, help="study name; 'list' prints them")
    run.add_argument("--country")
    run.add_argument("--city")
    run.add_argument("--k", type=int)
    run.add_argument("--output", required=True, help="output folder (must not exist)")
    run.add_argument("--overwrite", action="store_true")

    refresh = sub.add_parser("refresh", help="run every gallery study into its own folder")
    source_args(refresh)
    refresh.add_argument("--country", required=True)
    refresh.add_argument("--city", required=True)
    refresh.add_argument("--output", required=True, help="gallery root folder")

    for command, helptext in (
            ("validate", "split the export into clean and quarantine tables"),
            ("dedupe", "write one current record per eventid"),
            ("merge-release", "merge attack_updates.parquet into the export"),
            ("normalize", "add canonical country names and city keys to every record")):
        cmd = sub.add_parser(command, help=helptext)
        cmd.add_argument("--source", required=True,
                         help="folder with attacks.parquet, countries.parquet and, "
                              "for merge-release, attack_updates.parquet")
        cmd.add_argument("--output", required=True, help="output folder (must not exist)")

    stream = sub.add_parser("stream", help="keep a streaming job's table current")
    stream.add_argument("--job", required=True,
                        help="attacks_per_year_stream, victims_per_country_stream, "
                             "late_entries_per_year, first_seen_groups_stream, "
                             "live_surge_alerts or updates_stream_merge")
    stream.add_argument("--source", required=True, help="folder receiving the new files")
    stream.add_argument("--output", required=True, help="the job's table folder")
    stream.add_argument("--checkpoint", required=True,
                        help="the job's progress folder, on shared storage")
    stream.add_argument("--every", type=int, default=60, help="seconds between batches")
    stream.add_argument("--once", action="store_true",
                        help="process what has arrived, then stop")

    job = sub.add_parser("job", help="run any whole-folder job by name and write its result")
    job.add_argument("--name", required=True, help="a job of incidentlens.plans.jobs; "
                                                   "'--name list' prints them")
    job.add_argument("--source", required=True)
    job.add_argument("--output", required=True, help="output folder (must not exist)")
    job.add_argument("--format", choices=("csv", "parquet"), default="csv")
    job.add_argument("--country")
    job.add_argument("--city")
    job.add_argument("--k", type=int)

    convert = sub.add_parser("convert", help="convert the delimited export to Parquet once")
    convert.add_argument("--csv", required=True, help="the delimited export file or folder")
    convert.add_argument("--encoding", default="UTF-8")
    convert.add_argument("--partitions", type=int, default=None,
                         help="spread the write of one huge file over this many tasks")
    convert.add_argument("--output", required=True,
                         help="where to write, e.g. /data/export/attacks.parquet")

    sub.add_parser("list", help="print the study names")
    return p


def _incidents(spark, args):
    mapping = json.loads(args.mapping) if args.mapping else EXPORT_MAPPING
    if args.csv:
        return load_attack_records(csv_scan(spark, args.csv, encoding=args.encoding), mapping)
    if args.mapping:
        from incidentlens.sources.export import read_attacks

        return load_attack_records(read_attacks(spark, args.source), mapping)
    return read_incidents(spark, args.source)


# Jobs whose results grow with the records.
RECORD_JOBS = frozenset((
    "load_attack_records", "apply_release_updates", "dedupe_attack_records",
    "validate_attack_records", "related_incident_clusters", "normalize_place_names"))


def runnable_jobs() -> dict:
    """Jobs of ``incidentlens.plans.jobs`` taking ``(spark, source_dir, ...)``
    and returning a DataFrame, by name."""
    import inspect

    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = inspect.signature(fn).parameters
        names = list(params)
        others = [p for p in names[2:] if params[p].default is inspect.Parameter.empty]
        if names[:2] == ["spark", "source_dir"] and set(others) <= {"country", "city"}:
            found[name] = fn
    return found


def _run_job(spark, args) -> int:
    import inspect

    available = runnable_jobs()
    if args.name == "list" or args.name not in available:
        if args.name != "list":
            print(f"unknown job {args.name!r}", file=sys.stderr)
        print("\n".join(sorted(available)), file=sys.stderr if args.name != "list" else None)
        return 0 if args.name == "list" else 2
    fn = available[args.name]
    params = inspect.signature(fn).parameters
    given = {k: getattr(args, k) for k in ("country", "city", "k")
             if k in params and getattr(args, k) is not None}
    missing = [k for k in ("country", "city") if k in params
               and params[k].default is inspect.Parameter.empty and k not in given]
    if missing:
        print(f"job {args.name!r} needs --{missing[0]}", file=sys.stderr)
        return 2
    result = fn(spark, args.source, **given)
    if args.format == "parquet":
        result.write.mode("errorifexists").parquet(args.output)
    else:
        # Whole records may be many; studies have one row per key and fit one file.
        csv_sink(result, args.output, single_file=args.name not in RECORD_JOBS)
    return 0


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "list":
        print("\n".join(studies.STUDIES))
        return 0
    if args.command == "run":
        try:
            studies.check_study_name(args.study)
            for required in ("country", "city"):
                if (required in studies.STUDY_PARAMS.get(args.study, ())
                        and getattr(args, required) is None):
                    raise ValueError(f"study {args.study!r} needs --{required}")
        except ValueError as exc:
            print(exc, file=sys.stderr)
            return 2
    spark = build_session(master=args.master)
    if args.command == "stream":
        from incidentlens.streaming import alerts
        from incidentlens.streaming import jobs as streams

        if args.job == "live_surge_alerts":
            if args.once:
                alerts.live_surge_alerts(spark, args.source, args.output, args.checkpoint).show(
                    20, truncate=False)
            else:
                alerts.start_surge_alerts(spark, args.source, args.output, args.checkpoint,
                                          every_seconds=args.every).awaitTermination()
            return 0
        if args.once:
            job = getattr(streams, args.job, None)
            if args.job not in [*streams.STREAM_STUDIES, "updates_stream_merge"] or job is None:
                print(f"unknown stream job {args.job!r}", file=sys.stderr)
                return 2
            job(spark, args.source, args.output, args.checkpoint).show(20, truncate=False)
            return 0
        streams.start_stream_study(spark, args.job, args.source, args.output,
                                   args.checkpoint, every_seconds=args.every).awaitTermination()
        return 0
    if args.command == "job":
        return _run_job(spark, args)
    if args.command == "convert":
        convert_export(spark, args.csv, args.output, encoding=args.encoding,
                       partitions=args.partitions)
        return 0
    table_jobs = {"validate": jobs.validate_export, "dedupe": jobs.dedupe_export,
                  "merge-release": jobs.merge_release, "normalize": jobs.normalize_export}
    if args.command in table_jobs:
        summary = table_jobs[args.command](spark, args.source, args.output)
        summary.show(20, truncate=False)
        return 0
    incidents = _incidents(spark, args)
    if args.command == "run":
        gallery.run_named_study(incidents, args.study, output=args.output,
                                overwrite=args.overwrite, country=args.country,
                                city=args.city, k=args.k)
        return 0
    # Parse the export once: the canonical columns are staged as Parquet on
    # the shared checkpoint folder and every study reads that narrow copy.
    staged, _ = stage(incidents, "incidents")
    manifest = gallery.refresh_all_studies(spark, staged, args.output,
                                           country=args.country, city=args.city)
    manifest.show(len(studies.STUDIES), truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
