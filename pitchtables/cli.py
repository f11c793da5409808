"""Command line: ``python -m pitchtables.cli <job> ...``.

Jobs take input and output locations; run them with ``spark-submit`` on a
cluster (the session comes from the submit configuration) or directly for a
local run.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from pitchtables.plans import runs
from pitchtables.plans.league import BASE_URL, SEASON
from pitchtables.plans.presets import MATCH, own_preset
from pitchtables.session import ARROW_BATCH_ROWS


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitchtables")
    sub = parser.add_subparsers(dest="job", required=True)

    teams = sub.add_parser("teams", help="every manifest team's table from its stored page")
    teams.add_argument("--pages", required=True)
    teams.add_argument("--manifest", required=True, help="manifest CSV or Parquet")
    teams.add_argument("--out", required=True)
    teams.add_argument("--preset", choices=("match", "player"), default="match")
    teams.add_argument("--max-teams", type=int, default=None)

    standings = sub.add_parser("standings", help="every competition's standings")
    standings.add_argument("--pages", required=True)
    standings.add_argument("--competitions", required=True)
    standings.add_argument("--out", required=True)

    build = sub.add_parser("build-manifest", help="the manifest rebuilt from league pages")
    build.add_argument("--pages", required=True)
    build.add_argument("--competitions", required=True)
    build.add_argument("--out", required=True)

    season = sub.add_parser("season", help="league pages -> manifest -> match logs")
    season.add_argument("--pages", required=True)
    season.add_argument("--competitions", required=True)
    season.add_argument("--out", required=True)

    season.add_argument("--table-id", help="id of the wanted table, instead of the match log")
    season.add_argument("--keywords", nargs="+", default=[], help="header texts that tell the wanted table")

    export = sub.add_parser("export-standings", help="typed standings as one CSV folder")
    export.add_argument("--pages", required=True)
    export.add_argument("--competitions", required=True)
    export.add_argument("--out", required=True)
    export.add_argument("--missing-text", default="nan", help="written where a text is missing")

    for job in (build, season):
        job.add_argument("--base-url", default=BASE_URL, help="address that club pages begin with")
        job.add_argument("--season", default=SEASON, help="season in club page addresses")

    load_manifest = sub.add_parser("load-manifest", help="check and quarantine manifest lines")
    load_manifest.add_argument("--manifest", required=True)
    load_manifest.add_argument("--out", required=True)

    load_injuries = sub.add_parser("load-injuries", help="type the injury log")
    load_injuries.add_argument("--injuries", required=True)
    load_injuries.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"pitchtables-{args.job}")
             .config("spark.sql.execution.arrow.maxRecordsPerBatch", str(ARROW_BATCH_ROWS))
             .config("spark.sql.adaptive.enabled", "true")
             .getOrCreate())
    if args.job == "teams":
        result = runs.run_team_tables(spark, args.pages, args.manifest, args.out, args.preset,
                                      args.max_teams)
    elif args.job == "standings":
        result = runs.run_league_standings(spark, args.pages, args.competitions, args.out)
    elif args.job == "build-manifest":
        runs.run_build_manifest(spark, args.pages, args.competitions, args.out, args.base_url, args.season)
        result = {"written": args.out}
    elif args.job == "season":
        result = runs.run_season(spark, args.pages, args.competitions, args.out, base=args.base_url,
                                 season=args.season,
                                 preset=own_preset(args.table_id, args.keywords) if args.table_id else MATCH)
    elif args.job == "export-standings":
        result = runs.run_export_standings(spark, args.pages, args.competitions, args.out, args.missing_text)
    elif args.job == "load-manifest":
        result = runs.run_manifest_load(spark, args.manifest, args.out)
    else:
        result = runs.run_injury_load(spark, args.injuries, args.out)
    print(json.dumps(result, default=str))
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
