"""Command-line interface for corpus reports: ``python -m paystrata.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from paystrata.llm import queries
from paystrata.session import build_session

REPORTS = {
    name: report
    for name, report in inspect.getmembers(queries, inspect.isfunction)
    if report.__module__ == queries.__name__
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a report on a corpus directory and write the result to a new Parquet directory."""
    parser = argparse.ArgumentParser(prog="paystrata.llm", description=main.__doc__)
    parser.add_argument("report", choices=REPORTS)
    parser.add_argument("corpus")
    parser.add_argument("output")
    options = parser.parse_args(arguments)
    REPORTS[options.report](build_session(), options.corpus).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
