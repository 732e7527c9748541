"""Command line: run one whole job from an input folder to an output folder.

    spark-submit --py-files tradewind.zip tradewind/__main__.py <job> <input> <output> [options]
    python -m tradewind top_country <input> <output>

Jobs: top_country, top_commodity_in_country, transactions_per_year,
top_commodity, top_commodity_in_year, top_commodity_in_country_year,
heaviest_commodity, heaviest_commodity_per_year, all_reports.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradewind.plans import jobs
from tradewind.schema import DEFAULT_COUNTRY, DEFAULT_YEAR
from tradewind.session import build_session

JOBS = {
    "top_country": jobs.top_country_job,
    "top_commodity_in_country": jobs.top_commodity_in_country_job,
    "transactions_per_year": jobs.transactions_per_year_job,
    "top_commodity": jobs.top_commodity_job,
    "top_commodity_in_year": jobs.top_commodity_in_year_job,
    "top_commodity_in_country_year": jobs.top_commodity_in_country_year_job,
    "heaviest_commodity": jobs.heaviest_commodity_job,
    "heaviest_commodity_per_year": jobs.heaviest_commodity_per_year_job,
    "all_reports": jobs.all_reports_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradewind", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("input", help="folder of landed text files")
    parser.add_argument("output", help="report folder; must not exist")
    parser.add_argument("--country", default=DEFAULT_COUNTRY)
    parser.add_argument("--year", default=DEFAULT_YEAR)
    parser.add_argument("--on-bad", choices=["error", "null"], default="error",
                        help="what a bad weight does in weight reports")
    parser.add_argument("--header-line", default=None,
                        help="exact text of header lines to drop from every file")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"tradewind-{args.job}")
    job = JOBS[args.job]
    accepted = inspect.signature(job).parameters
    options = {
        "country": args.country,
        "year": args.year,
        "on_bad": args.on_bad,
        "header_line": args.header_line,
    }
    result = job(spark, args.input, args.output, **{k: v for k, v in options.items() if k in accepted})
    for row in result.collect():
        print("\t".join("" if v is None else str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
