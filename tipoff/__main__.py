"""Run a tipoff job from the command line.

    python -m tipoff standings --tables <dir> --out <dir> [--season 2027] [--conference 10]
    python -m tipoff scoreboard --tables <dir> --out <dir> [--group 10]
    python -m tipoff refresh-boards --landing <glob> --out <dir> --checkpoint <dir>
    python -m tipoff refresh-standings --landing <glob> --out <dir> --checkpoint <dir>

On a cluster, give this file to spark-submit as the application, with the
package shipped by ``--py-files``, and the same arguments.

The batch jobs store their results below ``--out``; the refresh jobs take
in the files landed since their previous run and stop.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tipoff")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("standings", help="store each sport's conference standings")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--season", type=int, default=2027)
    p.add_argument("--conference", type=int, default=10)
    p = sub.add_parser("scoreboard", help="store each sport's current board of one group")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--group", type=int, default=10)
    for name in ("refresh-boards", "refresh-standings"):
        p = sub.add_parser(name, help="take in newly landed files")
        p.add_argument("--landing", required=True)
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tipoff-{args.job}").getOrCreate()
    from tipoff.plans import jobs
    from tipoff.session import table_path
    from tipoff.sources.feed import read_feed
    from tipoff.sources.schedule import read_schedule

    if args.job == "standings":
        schedule = read_schedule(spark, table_path(args.tables, "game_schedule"))
        jobs.run_standings_job(spark, schedule, args.out, args.season, args.conference)
        jobs.row_counts(spark, args.out, "records").show()
    elif args.job == "scoreboard":
        feed = read_feed(spark, table_path(args.tables, "scoreboard_feed"))
        jobs.run_scoreboard_job(spark, feed, args.out, args.group)
        jobs.row_counts(spark, args.out, "scoreboard").show()
    elif args.job == "refresh-boards":
        from tipoff.streaming import feed_streams as fs
        fs.refresh_boards(fs.read_feed_stream(spark, args.landing), args.out, args.checkpoint)
    else:
        from tipoff.streaming import schedule_streams as ss
        ss.refresh_standings(ss.read_schedule_stream(spark, args.landing), args.out, args.checkpoint)
    return 0


if __name__ == "__main__":
    sys.exit(main())
