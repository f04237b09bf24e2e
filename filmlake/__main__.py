"""Command-line runner for the catalogue jobs.

    python -m filmlake build  DUMPS OUT          # the four derived tables + stage audit
    python -m filmlake feed   DUMPS OUT          # apply pending rating-feed files incrementally
    python -m filmlake export DUMPS OUT          # overview, network, heatmap and recommendation CSVs

On a cluster, ship the package (``--py-files filmlake.zip``) and run this file
with ``spark-submit``; the session's ``spark.checkpoint.dir`` must point at a
shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from filmlake.plans import build, collaboration, heatmap, incremental, overview, reports


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="filmlake", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["build", "feed", "export"])
    parser.add_argument("dumps", help="folder holding the dumps (and rating feed files)")
    parser.add_argument("out", help="folder for derived tables and exports")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"filmlake-{args.command}").getOrCreate()
    if args.command == "build":
        build.prep_refresh(spark, args.dumps, args.out).orderBy("stage").show(truncate=False)
    elif args.command == "feed":
        job = incremental.IncrementalCatalogue(spark, args.dumps, args.out)
        job.run()
        incremental.published_agg(job.agg_state()).show(20, truncate=False)
    else:
        overview.overview_outputs(spark, args.dumps, out_dir=args.out)
        collaboration.collaboration_report(spark, args.dumps, out_dir=args.out)
        heatmap.export_heatmap(spark, args.dumps, out_dir=args.out)
        reports.recommendations_export(spark, args.dumps, out_dir=args.out)
        print(f"exports written under {args.out}/exports")


if __name__ == "__main__":
    main()
