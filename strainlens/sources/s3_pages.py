"""Paginated S3 prefix listing, starting from any key. Arrow can only return the full listing at once."""

import hashlib
import hmac
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import quote, unquote_plus, urlencode, urlsplit
from urllib.request import Request, urlopen
from xml.etree import ElementTree

from strainlens.sources.key_ranges import Entry

Fetch = Callable[[str, Mapping[str, str]], bytes]

_PAUSES_SECONDS, _TIMEOUT_SECONDS = (1, 4, 16), 60
_EMPTY_PAYLOAD_HASH = hashlib.sha256(b"").hexdigest()


def fetch_over_http(url: str, headers: Mapping[str, str]) -> bytes:
    """Send a GET request and return the response body, retrying 5xx errors with exponential backoff."""
    for retry_delay in (*_PAUSES_SECONDS, None):
        try:
            with urlopen(
                Request(url, headers=dict(headers)), timeout=_TIMEOUT_SECONDS
            ) as response:
                return response.read()
        except HTTPError as error:
            if error.code < 500 or retry_delay is None:
                raise
            time.sleep(retry_delay)


@dataclass(frozen=True)
class S3Bucket:
    """An S3 bucket and the credentials to list it. Uses path-style addressing, including on custom endpoints."""

    name: str
    fetch: Fetch
    access_key: str
    secret_key: str = field(repr=False)
    session_token: str | None = field(default=None, repr=False)
    region: str = "us-east-1"
    endpoint_override: str | None = None

    def pages(self, prefix: str, start_after: str) -> Iterator[list[Entry]]:
        """Yield sorted pages of the entries under ``prefix`` that follow ``start_after``, one request per page."""
        query = {
            "list-type": "2",
            "delimiter": "/",
            "encoding-type": "url",
            "prefix": prefix,
        }
        cursor = {"start-after": prefix + start_after} if start_after else {}
        while True:
            url = f"{self._address()}?{urlencode(sorted((query | cursor).items()), quote_via=quote)}"
            page = ElementTree.fromstring(
                self.fetch(url, self.signed_headers(url, datetime.now(UTC)))
            )
            yield sorted(_parse_entries(page, prefix))
            if not (token := page.findtext("{*}NextContinuationToken")):
                return
            cursor = {"continuation-token": token}

    def signed_headers(self, url: str, now: datetime) -> dict[str, str]:
        """Return AWS Signature Version 4 headers for a GET request. The query string must be sorted and encoded."""
        parsed_url = urlsplit(url)
        timestamp = f"{now:%Y%m%dT%H%M%SZ}"
        headers = {
            "host": parsed_url.netloc,
            "x-amz-content-sha256": _EMPTY_PAYLOAD_HASH,
            "x-amz-date": timestamp,
        }
        if self.session_token:
            headers["x-amz-security-token"] = self.session_token
        canonical_headers = (f"{name}:{value}" for name, value in headers.items())
        header_names = ";".join(headers)
        canonical_request = "\n".join(
            [
                "GET",
                parsed_url.path,
                parsed_url.query,
                *canonical_headers,
                "",
                header_names,
                _EMPTY_PAYLOAD_HASH,
            ]
        )
        scope = f"{timestamp[:8]}/{self.region}/s3/aws4_request"
        string_to_sign = f"AWS4-HMAC-SHA256\n{timestamp}\n{scope}\n{hashlib.sha256(canonical_request.encode()).hexdigest()}"
        signature = f"AWS4{self.secret_key}".encode()
        for message in (*scope.split("/"), string_to_sign):
            signature = hmac.digest(signature, message.encode(), "sha256")
        auth_params = f"Credential={self.access_key}/{scope},SignedHeaders={header_names},Signature={signature.hex()}"
        return headers | {"authorization": f"AWS4-HMAC-SHA256 {auth_params}"}

    def _address(self) -> str:
        endpoint = (self.endpoint_override or f"s3.{self.region}.amazonaws.com").rstrip(
            "/"
        )
        return f"{endpoint if '://' in endpoint else f'https://{endpoint}'}/{self.name}"


def _parse_entries(page: ElementTree.Element, prefix: str) -> Iterator[Entry]:
    for item in page.iterfind("{*}Contents"):
        key = unquote_plus(item.findtext("{*}Key"))
        modified_at = item.findtext("{*}LastModified")
        yield Entry(
            key.removeprefix(prefix),
            int(item.findtext("{*}Size")),
            datetime.fromisoformat(modified_at),
        )
    for item in page.iterfind("{*}CommonPrefixes/{*}Prefix"):
        yield Entry(unquote_plus(item.text).removeprefix(prefix))
