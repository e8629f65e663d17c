"""A page fetcher over local CSV text, standing in for the remote service in tests (made-up records)."""

from __future__ import annotations

import csv
import io

HEADER = ["id", "address", "n"]
RECORDS = [[str(i), f"{i} Main St, Apt {i % 7}", str(i % 5)] for i in range(1, 26)]


def fetch(url: str, params: dict[str, str], token: str | None) -> str:
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    if params.get("$select") == "count(*) AS n":
        writer.writerows([["n"], [len(RECORDS)]])
        return out.getvalue()
    offset, limit = int(params["$offset"]), int(params["$limit"])
    # The service caps its pages below what a client may ask for.
    limit = min(limit, 4)
    writer.writerow(HEADER)
    writer.writerows(RECORDS[offset: offset + limit])
    return out.getvalue()
