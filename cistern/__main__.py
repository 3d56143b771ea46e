"""Run the ETL from landed data to marts and reports."""

import argparse
import logging
import sys
from collections.abc import Sequence

from cistern.plans import etl
from cistern.plans.etl_steps import SourceConfig
from cistern.session import build_session
from cistern.sources.warehouse import Warehouse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cistern", description=__doc__)
    add = parser.add_argument
    add("--input", required=True, help="folder of the landed tables")
    add("--output", required=True, help="folder of the warehouse")
    add(
        "--stage", nargs="+", choices=etl.STAGES, default=["full"], help="default: full"
    )
    add(
        "--dataset",
        nargs="+",
        choices=etl.DATASETS,
        default=etl.DATASETS,
        help="default: all",
    )
    for dataset in etl.DATASETS:
        add(
            f"--{dataset}",
            metavar="PATH",
            help="a folder of landed files, or a .parquet table",
        )
    add("--with-geojson", action="store_true", help="load the GeoJSON registers too")
    add(
        "--incremental-vehicles",
        action="store_true",
        help="load only new vehicle files",
    )
    add("--master", help="Spark master; by default that of spark-submit")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected steps and print their results. Return exit code 1 if any step failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        sources = SourceConfig(
            args.input,
            args.wells,
            args.vehicles,
            args.indicators,
            args.with_geojson,
            args.incremental_vehicles,
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(level=logging.WARNING)
    warehouse = Warehouse(build_session(args.master), args.output)
    layers = [layer for stage in args.stage for layer in etl.STAGES[stage]]
    run = etl.run_layers(sources, warehouse, layers, args.dataset)
    for step in run.steps:
        detail = step.error or " ".join(
            f"{name}={count}" for name, count in step.counts.items()
        )
        print(
            f"{step.layer:<12}{step.dataset:<11}{step.status:<8}{step.seconds:7.1f}s  {detail}"
        )
    print(f"status: {run.status}")
    return 0 if run.status == etl.OK else 1


if __name__ == "__main__":
    sys.exit(main())
