"""Command line: ``python -m tablekeep count-countries <folder>`` prints '<n> pays'."""

from __future__ import annotations

import sys

from tablekeep.plans.world import count_countries
from tablekeep.session import build_session


def main(argv: list[str]) -> int:
    """Run one command; returns the process exit status."""
    if len(argv) != 2 or argv[0] != "count-countries":
        print("usage: python -m tablekeep count-countries <folder>", file=sys.stderr)
        return 2
    spark = build_session()
    try:
        row = count_countries(spark, argv[1]).first()
        print(row.label)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
