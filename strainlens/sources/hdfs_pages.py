"""Paginated HDFS directory listing via the WebHDFS REST API. Arrow can only return the full listing at once."""

import json
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote, urlencode

from strainlens.sources.key_ranges import Entry
from strainlens.sources.s3_pages import Fetch


def list_hdfs_entries(
    addresses: Iterable[str], folder: str, user: str, fetch: Fetch
) -> Iterator[Entry] | None:
    """List a directory using the first NameNode that serves its first page, or return None if none does.

    Standby NameNodes and those that require Kerberos reject the request. Errors on later pages propagate, so
    the task is retried instead of finishing with a partial listing.
    """
    for address in addresses:
        pages = _pages(
            f"http://{address}/webhdfs/v1{quote(folder or '/')}", user, fetch
        )
        try:
            return chain(next(pages), chain.from_iterable(pages))
        except OSError:
            continue
    return None


def _pages(url: str, user: str, fetch: Fetch) -> Iterator[Iterator[Entry]]:
    query = {"op": "LISTSTATUS_BATCH", "user.name": user}
    while True:
        page = json.loads(fetch(f"{url}?{urlencode(query, quote_via=quote)}", {}))[
            "DirectoryListing"
        ]
        statuses = page["partialListing"]["FileStatuses"]["FileStatus"]
        yield map(_parse_file_status, statuses)
        if not page["remainingEntries"]:
            return
        query["startAfter"] = statuses[-1]["pathSuffix"]


def _parse_file_status(status: dict) -> Entry:
    if not status["pathSuffix"]:
        raise NotADirectoryError("A file was given where a folder is to be listed")
    name = status["pathSuffix"] + "/" * (status["type"] == "DIRECTORY")
    return Entry(
        name,
        status["length"],
        datetime.fromtimestamp(status["modificationTime"] / 1000, UTC),
    )
