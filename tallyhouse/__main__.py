"""Command-line entry point: `python -m tallyhouse --source DIR --out DIR [stage ...]`."""

from __future__ import annotations

import argparse
import csv
import logging
import os
import sys
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import SparkSession

from tallyhouse.plans.platform import STAGES, choose_stages, run
from tallyhouse.plans.quality.gate import PublicationBlocked
from tallyhouse.plans.tables import Period
from tallyhouse.plans.views import run_sql
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import (
    SHORT_RUN_SETTINGS,
    SINGLE_MACHINE_SETTINGS,
    build_session,
)


def _create_session(args: argparse.Namespace) -> SparkSession:
    if not args.local:
        return build_session()
    resource_conf = {
        "spark.driver.memory": args.local,
        "spark.sql.shuffle.partitions": str(os.cpu_count()),
    }
    return build_session(
        "local[*]",
        SINGLE_MACHINE_SETTINGS
        | resource_conf
        | (SHORT_RUN_SETTINGS if args.short else {}),
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline and return the exit code, which is 1 if the quality gate blocks publication."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse",
        description="Build the banking warehouse from delivered files.",
    )
    parser.add_argument(
        "stages",
        nargs="*",
        metavar="stage",
        help=f"any of {', '.join(STAGES)}; by default all",
    )
    parser.add_argument(
        "--source",
        help="folder of delivered files, laid out as <source>/<table>/<file>",
    )
    parser.add_argument("--out", required=True, help="folder of the warehouse")
    parser.add_argument(
        "--questions",
        help="folder of further questions, as SQL files with header lines",
    )
    parser.add_argument(
        "--sql",
        metavar="QUERY",
        help="run no stage, but print a query on the stored tables as CSV",
    )
    parser.add_argument(
        "--no-models", action="store_true", help="skip the training of the models"
    )
    parser.add_argument(
        "--years",
        nargs=2,
        type=int,
        default=(),
        metavar=("FIRST", "LAST"),
        help="the period covered",
    )
    parser.add_argument(
        "--local",
        metavar="MEMORY",
        help="run on this machine's cores with this much memory, as in 8g",
    )
    parser.add_argument(
        "--short",
        action="store_true",
        help="with --local, tune the JVM for a run of a few minutes",
    )
    args = parser.parse_args(argv)
    if args.sql:
        result_df = run_sql(Warehouse(_create_session(args), args.out), args.sql)
        csv.writer(sys.stdout, lineterminator="\n").writerows(
            chain([result_df.columns], result_df.toLocalIterator())
        )
        return 0
    try:
        stages = choose_stages(
            args.stages or STAGES, args.source, models=not args.no_models
        )
        period = Period(*args.years)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("tallyhouse")
    logger.setLevel(logging.INFO)
    try:
        run(
            _create_session(args),
            args.source,
            args.out,
            stages,
            period=period,
            question_dir=args.questions,
        )
    except PublicationBlocked as exc:
        logger.error("%s", exc)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
