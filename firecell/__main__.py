"""Run the summary job from the command line: read a stream, write day-partitioned summaries.

With ``--serve`` the summaries are also registered as a catalog table, exported and served as a snapshot.
"""

from __future__ import annotations

import argparse

from firecell.session import build_session
from firecell.sources.stream import read_stream
from firecell.streaming.snapshot_job import run_snapshot_stream
from firecell.streaming.summary_job import run_summary_stream


def main(arguments: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m firecell", description=__doc__)
    parser.add_argument("output", help="folder of the summary table; quarantine and counts go beside it")
    parser.add_argument("--format", default="kafka", help="streaming source format")
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="source option, repeatable")
    parser.add_argument("--path", help="folder of a file source")
    parser.add_argument("--schema", help="columns of a file source, as SQL types")
    parser.add_argument("--checkpoint", required=True, help="folder for progress, kept between runs")
    parser.add_argument("--serve", metavar="TABLE", help="also serve the summaries: under this name in the catalog, "
                        "as exports and as a snapshot; all output then goes to folders under OUTPUT")
    parser.add_argument("--once", action="store_true", help="stop when everything there has been read")
    given = parser.parse_args(arguments)
    spark = build_session()
    records = read_stream(spark, given.format, dict(o.split("=", 1) for o in given.option), given.path, given.schema)
    output = given.output.rstrip("/")
    trigger = {"availableNow": True} if given.once else None
    if given.serve:
        query = run_snapshot_stream(records, output, given.checkpoint, given.serve, trigger)
    else:
        query = run_summary_stream(records, output, given.checkpoint, output + "-quarantine", output + "-counts", trigger)
    query.awaitTermination()


if __name__ == "__main__":
    main()
