"""Music catalog and weather API clients for use with ``fetch_by_key``.

The caller supplies URLs and credentials. Error messages are persisted in the response logs, so they never include
the URL, which may contain an API key.
"""

import base64
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import quote, urlencode

from keywharf.shipping import register_module_by_value

register_module_by_value(__name__)

# Request limits: results per search, albums per page and geocoding candidates per city.
SEARCH_LIMIT = 2
PAGE_SIZE = 50
GEOCODE_LIMIT = 5


class ServiceError(Exception):
    """A call failed. The message is ``HTTP <status>``, ``timeout`` or ``connection failed``."""

    def __init__(
        self, message: str, status: int | None = None, retry_after: float = 0.0
    ):
        super().__init__(message)
        self.status = status
        self.retry_after = retry_after

    @property
    def is_temporary(self) -> bool:
        """Whether the error is transient, so a retry may succeed."""
        return self.status is None or self.status == 429 or self.status >= 500


@dataclass(frozen=True)
class HttpClient:
    """An HTTP client that retries rate-limited requests and transient failures with exponential backoff."""

    attempts: int = 3
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 30.0
    open_url: Callable = urllib.request.urlopen

    def text(
        self,
        url: str,
        headers: Mapping[str, str] | None = None,
        form: Mapping[str, str] | None = None,
    ) -> str:
        """Send a GET request, or a POST if ``form`` is given, and return the response body."""
        request = urllib.request.Request(
            url, urlencode(form).encode() if form else None
        )
        for name, value in (headers or {}).items():
            # Credentials must not follow a redirect to another host.
            request.add_unredirected_header(name, value)
        for attempt in range(self.attempts - 1):
            try:
                return self._once(request)
            except ServiceError as exc:
                if not exc.is_temporary:
                    raise
                time.sleep(max(exc.retry_after, self.first_pause_seconds * 2**attempt))
        return self._once(request)

    def _once(self, request: urllib.request.Request) -> str:
        try:
            with self.open_url(request, timeout=self.timeout_seconds) as response:
                return response.read().decode(errors="replace")
        except urllib.error.HTTPError as exc:
            retry_after = exc.headers.get("Retry-After", "")
            raise ServiceError(
                f"HTTP {exc.code}",
                exc.code,
                float(retry_after) if retry_after.isdecimal() else 0.0,
            ) from None
        except OSError as exc:
            timed_out = isinstance(getattr(exc, "reason", exc), TimeoutError)
            raise ServiceError(
                "timeout" if timed_out else "connection failed"
            ) from None


@dataclass
class MusicService:
    """A music catalog client using OAuth 2 client credentials. Each task fetches a token and refreshes it on expiry.

    Album requests are filtered by ``album_groups`` and ``market``. By default, all groups and markets are included.
    """

    base_url: str
    token_url: str
    client_id: str = field(repr=False)
    client_secret: str = field(repr=False)
    http: HttpClient = HttpClient()
    album_groups: Sequence[str] = ()
    market: str | None = None
    _token: str | None = field(default=None, init=False, repr=False)

    def search(self, term: str, item_type: str) -> str:
        """Fetch the top results for a search term."""
        return self._get("search", q=term, type=item_type, limit=SEARCH_LIMIT)

    def album_page(self, artist_id: str, offset: int = 0) -> str:
        """Fetch one page of an artist's albums."""
        filters = {"include_groups": ",".join(self.album_groups), "market": self.market}
        params = {name: value for name, value in filters.items() if value}
        return self._get(
            f"artists/{quote(artist_id, safe='')}/albums",
            offset=offset,
            limit=PAGE_SIZE,
            **params,
        )

    def _get(self, path: str, **params: object) -> str:
        url = f"{self.base_url}/{path}?{urlencode(params)}"
        if self._token:
            try:
                return self.http.text(url, {"Authorization": f"Bearer {self._token}"})
            except ServiceError as exc:
                if exc.status != 401:
                    raise
        self._token = self._new_token()
        return self.http.text(url, {"Authorization": f"Bearer {self._token}"})

    def _new_token(self) -> str:
        credentials = base64.b64encode(
            f"{self.client_id}:{self.client_secret}".encode()
        ).decode()
        headers = {"Authorization": f"Basic {credentials}"}
        form = {"grant_type": "client_credentials"}
        return json.loads(self.http.text(self.token_url, headers, form))["access_token"]


@dataclass(frozen=True)
class WeatherService:
    """A client for geocoding and current weather endpoints that share one API key."""

    geocode_url: str
    weather_url: str
    api_key: str = field(repr=False)
    http: HttpClient = HttpClient()

    def geocode(self, lookup_key: str) -> str:
        """Fetch the top geocoding candidates for ``"city, country"``."""
        return self._get(self.geocode_url, q=lookup_key, limit=GEOCODE_LIMIT)

    def observe(self, lat: float, lon: float) -> str:
        """Fetch the current weather at the given coordinates, in metric units."""
        return self._get(self.weather_url, lat=lat, lon=lon, units="metric")

    def _get(self, url: str, **params: object) -> str:
        return self.http.text(f"{url}?{urlencode({**params, 'appid': self.api_key})}")
