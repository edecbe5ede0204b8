"""Command-line batch jobs.

    python -m dropzone risk-areas      --input <death_export parquet> --output <folder>
    python -m dropzone vantage-angles  --input <death_export parquet> --output <folder>
    python -m dropzone vsf-export      --input <shard.csv> [--input <shard.csv> ...] --output <folder> [--single-file]
    python -m dropzone vsf-histogram   --input <match_player_stats parquet> --output <folder>
    python -m dropzone vsf-count       --input <vsf-export folder> --output <folder>
    python -m dropzone enrich-deaths   --input <data folder> --output <folder.csv>
    python -m dropzone train-placement --input <stats parquet> --output <model folder>
    python -m dropzone score-placement --input <stats parquet> --model <model folder> --output <folder>
    python -m dropzone train-styles    --input <stats parquet> --output <model folder>
    python -m dropzone clean-stats     --input <data folder> --output <folder>
    python -m dropzone parse-export    --input <death_export parquet> --output <folder>
    python -m dropzone weapon-rules    --input <deaths.csv> [--input ...] --output <folder>
    python -m dropzone ingest-feed     --input <kill_log batch parquet> --output <event table> --batch-id <id>
    python -m dropzone report <name>   --input <data folder> --output <folder>
    python -m dropzone live <name>     --input <landing folder> --output <live table> --checkpoint <folder>
                                       [--maps <arena_maps parquet>] [--trigger "1 minute"] [--files-per-trigger 32]

Every job fails rather than overwrite an existing output folder (the event
table is the exception: it is merged into).  ``report`` writes any report of
the library as Parquet.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    """Run one job; returns the process exit status."""
    parser = argparse.ArgumentParser(prog="dropzone")
    parser.add_argument("job")
    parser.add_argument("name", nargs="?")
    parser.add_argument("--input", action="append", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--batch-id")
    parser.add_argument("--model")
    parser.add_argument("--master")
    parser.add_argument("--checkpoint")
    parser.add_argument("--maps")
    parser.add_argument("--trigger", help="processing-time trigger; default: process what has landed, then stop")
    parser.add_argument("--files-per-trigger", type=int, help="landed files that a live job reads at most in one trigger")
    args = parser.parse_args(argv)

    from dropzone.session import build_session

    spark = build_session(f"dropzone-{args.job}", args.master)
    src = args.input[0]
    if args.job == "risk-areas":
        from dropzone.plans.export_reports import run_risk_area_job
        run_risk_area_job(spark, src, args.output)
    elif args.job == "vantage-angles":
        from dropzone.plans.export_reports import run_vantage_job
        run_vantage_job(spark, src, args.output)
    elif args.job == "vsf-export":
        from dropzone.plans.stats_reports import run_vsf_export_job
        run_vsf_export_job(spark, args.input, args.output, single_file=args.single_file)
    elif args.job == "vsf-histogram":
        from dropzone.plans.stats_reports import run_vsf_histogram_job
        run_vsf_histogram_job(spark, src, args.output)
    elif args.job == "vsf-count":
        from dropzone.plans.stats_reports import run_vsf_count_job
        run_vsf_count_job(spark, src, args.output)
    elif args.job == "enrich-deaths":
        from dropzone.plans.map_reports import run_death_enrichment_job
        run_death_enrichment_job(spark, src, args.output)
    elif args.job == "train-placement":
        from dropzone.plans.model_reports import train_placement_model
        train_placement_model(spark.read.parquet(src), args.output)
    elif args.job == "train-styles":
        from dropzone.plans.model_reports import train_play_styles
        train_play_styles(spark.read.parquet(src)).save(args.output)
    elif args.job == "score-placement":
        from dropzone.plans.model_reports import score_placements
        if not args.model:
            parser.error("score-placement needs --model")
        score_placements(spark.read.parquet(src), args.model).write.mode("errorifexists").parquet(args.output)
    elif args.job == "clean-stats":
        from dropzone.plans.stats_reports import run_clean_stats_job
        run_clean_stats_job(spark, src, args.output)
    elif args.job == "parse-export":
        from dropzone.plans.export_reports import run_export_parse_job
        run_export_parse_job(spark, src, args.output)
    elif args.job == "weapon-rules":
        from dropzone.plans.pattern_reports import run_weapon_rules_job
        run_weapon_rules_job(spark, args.input, args.output)
    elif args.job == "ingest-feed":
        from dropzone.sources.feed import merge_batch
        if not args.batch_id:
            parser.error("ingest-feed needs --batch-id")
        merge_batch(spark, args.output, spark.read.parquet(src), args.batch_id)
    elif args.job == "report":
        from dropzone.plans import catalog
        if args.name not in catalog.REPORTS:
            parser.error(f"unknown report {args.name!r}; one of {sorted(catalog.REPORTS)}")
        catalog.REPORTS[args.name](spark, src).write.mode("errorifexists").parquet(args.output)
    elif args.job == "live":
        _run_live(spark, parser, args)
    else:
        parser.error(f"unknown job {args.job!r}")
    return 0


def _run_live(spark, parser, args) -> None:
    """Start a live report over files landing in ``--input`` and wait for it."""
    from dropzone.streaming import live

    if not args.checkpoint:
        parser.error("live jobs need --checkpoint")
    src = args.input[0]
    limit = args.files_per_trigger or live.FILES_PER_TRIGGER
    timing = {"available_now": args.trigger is None, "processing_time": args.trigger}
    if args.name == "export_risk_areas":
        schema = "file_name string, line_no long, line string"
        stream = live.landed_files(spark, src, schema, limit)
        query = live.start(live.export_area_counts(stream), args.output, args.checkpoint, **timing)
    else:
        feed_schema = ("event_id long, match_id string, map string, time double, killed_by string, "
                       "killer_name string, killer_placement int, killer_position_x double, "
                       "killer_position_y double, victim_name string, victim_placement int, "
                       "victim_position_x double, victim_position_y double, event_time timestamp, "
                       "ingested_at timestamp")
        stream = live.landed_files(spark, src, feed_schema, limit)
        if args.name == "match_leaderboard":
            query = live.start_leaderboard(stream, args.output, args.checkpoint, **timing)
        else:
            builders = {
                "deaths_per_minute": live.deaths_per_minute,
                "deaths_watermarked": live.deaths_watermarked,
                "weapon_counts_hourly": live.weapon_counts_hourly,
            }
            if args.name == "area_death_counts":
                if not args.maps:
                    parser.error("area_death_counts needs --maps")
                result = live.area_death_counts(stream, spark.read.parquet(args.maps))
            elif args.name in builders:
                result = builders[args.name](stream)
            else:
                parser.error(f"unknown live report {args.name!r}")
            query = live.start(result, args.output, args.checkpoint, **timing)
    query.awaitTermination()


if __name__ == "__main__":
    sys.exit(main())
