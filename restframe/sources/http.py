"""An HTTP connection, used as `Live(HttpConnection)`. Requires the `requests` package."""

import socket
from collections.abc import Callable, Mapping
from urllib.parse import urldefrag

from restframe.protocol import FORM_TYPE, MAX_GET_URI_LENGTH
from restframe.sources.transport import Connection, Reply, Request

try:
    import requests
except ImportError:
    requests = None


class HttpConnection(Connection):
    """Sends requests through a single session with connection pooling.

    `get_auth_headers` returns the authentication headers. It is called on the executor when the
    connection opens and again after a 401. Bind it with `functools.partial`.
    """

    def __init__(
        self,
        get_auth_headers: Callable[[], Mapping[str, str]] = dict,
        timeout_s: float = 60.0,
    ):
        if requests is None:
            raise ImportError(
                "HttpConnection needs the requests package on every executor"
            )
        self.session = requests.Session()
        self._authorize = get_auth_headers
        self._timeout_s = timeout_s
        self.refresh()

    def refresh(self) -> None:
        self.session.headers.update(self._authorize())

    def send(self, request: Request) -> Reply:
        verb, uri, headers, body, *_ = to_wire_form(request)
        try:
            # Follow redirects only for GET: in an upload, 308 means "Resume Incomplete", not a redirect.
            response = self.session.request(
                verb,
                uri,
                headers=headers,
                data=body,
                timeout=self._timeout_s,
                allow_redirects=verb == "GET",
            )
        except requests.RequestException as error:
            return Reply(None, fault=_classify_fault(error))
        response_headers = {
            name.lower(): value for name, value in response.headers.items()
        }
        if "content-encoding" in response_headers:
            response_headers["content-length"] = str(len(response.content))
        return Reply(
            response.status_code, response_headers, response.content, response.reason
        )

    def close(self) -> None:
        self.session.close()


def to_wire_form(request: Request) -> Request:
    """Convert a GET that exceeds the URI length limit to a form-encoded POST with a method override header."""
    if request.verb != "GET" or len(request.uri) <= MAX_GET_URI_LENGTH:
        return request
    base_uri, _, query = urldefrag(request.uri).url.partition("?")
    headers = {
        **request.headers,
        "x-http-method-override": "GET",
        "content-type": FORM_TYPE,
    }
    return request._replace(
        verb="POST", uri=base_uri, headers=headers, body=query.encode()
    )


def _classify_fault(error: BaseException) -> str:
    exceptions = requests.exceptions
    cause = error
    while cause is not None and not isinstance(cause, socket.gaierror):
        cause = cause.__cause__ or cause.__context__
    if cause is not None:
        return "unknown_host"
    if isinstance(error, exceptions.SSLError):
        return "tls"
    if isinstance(error, exceptions.Timeout):
        return "timeout"
    if isinstance(error, (exceptions.ConnectionError, exceptions.ChunkedEncodingError)):
        return "connection"
    return type(error).__name__
