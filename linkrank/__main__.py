"""Command line for the main jobs.

    python -m linkrank rank    --links <page_links> --out <ranks>
    python -m linkrank rank    --links <page_links> --out <ranks> --ranged 32 --batch-size 1000
    python -m linkrank resume  --links <page_links> --out <ranks> --state <folder>
    python -m linkrank load    --specs <gen_specs> --out <page_links>
    python -m linkrank profile --links <page_links>

On a cluster, submit this file with the package shipped alongside, e.g.
``spark-submit --py-files linkrank.zip linkrank/__main__.py rank ...``.

Every job prints a short JSON report; the data itself stays in the tables.
The session's ``spark.checkpoint.dir`` must name storage all executors share.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from linkrank.functions import DAMPING, ITERATIONS


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="linkrank", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    rank = sub.add_parser("rank", help="rank every page and replace the ranks table")
    rank.add_argument("--links", required=True)
    rank.add_argument("--out", required=True)
    rank.add_argument("--iterations", type=int, default=ITERATIONS)
    rank.add_argument("--damping", type=float, default=DAMPING)
    rank.add_argument("--ranged", type=int, default=0, help="read in this many key ranges")
    rank.add_argument("--batch-size", type=int, default=1000)

    resume = sub.add_parser("resume", help="restartable ranking with per-round state")
    resume.add_argument("--links", required=True)
    resume.add_argument("--out", required=True)
    resume.add_argument("--state", required=True)
    resume.add_argument("--iterations", type=int, default=ITERATIONS)
    resume.add_argument("--damping", type=float, default=DAMPING)
    resume.add_argument("--stop-after", type=int, default=None)

    load = sub.add_parser("load", help="generate link graphs and replace the link table")
    load.add_argument("--specs", required=True)
    load.add_argument("--out", required=True)

    profile = sub.add_parser("profile", help="one-row health profile of a link table")
    profile.add_argument("--links", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"linkrank-{args.command}").getOrCreate()
    from linkrank import operators as ops
    from linkrank import sources as src
    from linkrank.plans import jobs

    if args.command == "rank":
        if args.ranged:
            report = jobs.distributed_ranking_job(
                spark, args.links, args.out, args.iterations, args.damping,
                num_slices=args.ranged, batch_size=args.batch_size,
            )
        else:
            report = jobs.ranking_job(spark, args.links, args.out, args.iterations, args.damping)
        out = {
            "pages": report.num_pages,
            "rows_written": report.written.rows_written,
            "top": [[r["page_id"], r["rank"]] for r in report.top],
            "trace": report.trace,
        }
    elif args.command == "resume":
        report = jobs.ranking_job_restart(
            spark, args.links, args.out, args.state, args.iterations, args.damping,
            stop_after_round=args.stop_after,
        )
        out = {"finished": report is not None}
        if report is not None:
            out.update(pages=report.num_pages, top=[[r["page_id"], r["rank"]] for r in report.top])
    elif args.command == "load":
        report = jobs.load_links_job(spark, args.specs, args.out)
        out = {
            "rows_written": report.written.rows_written,
            "rejected_specs": report.num_rejected,
            "preview": [list(r) for r in report.preview],
        }
    else:
        row = ops.edge_quality_profile(src.read_edges(spark, args.links)).first()
        out = row.asDict()
    json.dump(out, sys.stdout)
    sys.stdout.write("\n")
    return 0


if __name__ == "__main__":
    sys.exit(main())
