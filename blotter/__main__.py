"""Command line: run one job, or a stream, over a folder of input tables.

    python -m blotter list
    python -m blotter run JOB TABLES_DIR OUT_DIR [--mode overwrite]
    python -m blotter import COMPLAINTS_CSV TABLES_DIR
    python -m blotter stream {yearly_by_offense,cell_sex_map,map_tables,route_report} TABLES_DIR CHECKPOINT_DIR OUT_DIR

``import`` turns a raw complaint export into the table that the jobs read.
Use ``spark-submit`` to run on a cluster; the session takes its settings
(master, memory, ``spark.checkpoint.dir``) from there.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from blotter.plans.jobs import JOBS, run_job
from blotter.sources.csv import import_complaints
from blotter.sources.tables import table_path
from blotter.streaming import jobs as stream_jobs
from blotter.streaming import maps


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="blotter")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables_dir")
    run.add_argument("out_dir")
    run.add_argument("--mode", default="errorifexists")
    load = sub.add_parser("import")
    load.add_argument("complaints_csv")
    load.add_argument("tables_dir")
    stream = sub.add_parser("stream")
    stream.add_argument("job", choices=["yearly_by_offense", "cell_sex_map", "map_tables", "route_report"])
    stream.add_argument("tables_dir")
    stream.add_argument("checkpoint_dir")
    stream.add_argument("out_dir")
    stream.add_argument("--max-files-per-batch", type=int, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    spark = SparkSession.builder.appName(f"blotter-{getattr(args, 'job', args.command)}").getOrCreate()
    if args.command == "import":
        import_complaints(spark, args.complaints_csv).write.parquet(table_path(args.tables_dir, "complaints"))
    elif args.command == "run":
        print(run_job(spark, args.job, args.tables_dir, args.out_dir, args.mode))
    elif args.job == "yearly_by_offense":
        stream_jobs.run_yearly_by_offense_stream(spark, args.tables_dir, args.checkpoint_dir, args.out_dir,
                                                 args.max_files_per_batch)
    elif args.job in ("cell_sex_map", "map_tables"):
        run = maps.run_cell_sex_map_stream if args.job == "cell_sex_map" else maps.run_map_tables_stream
        run(spark, args.tables_dir, args.checkpoint_dir, args.out_dir, args.max_files_per_batch)
    else:
        cells = stream_jobs.cells_for_routes(spark, args.tables_dir)
        stream_jobs.run_route_report_stream(spark, args.tables_dir, cells, args.checkpoint_dir, args.out_dir,
                                            args.max_files_per_batch)


if __name__ == "__main__":
    main()
