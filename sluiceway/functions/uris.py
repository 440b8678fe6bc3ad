"""URI parsing without validation or percent-decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluiceway.functions.text import empty_to_null

# RFC 3986, appendix B, capturing scheme, authority, path and query.
URI_PATTERN = r"\A(?:([^:/?#]+):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
PORT_PATTERN = r":([0-9]{1,5})\z"


def parse_uri(uri: Column) -> dict[str, Column]:
    """Extract the scheme, host, port, path and query. Missing or empty components are null.

    Unlike ``parse_url``, this accepts any string, including paths with spaces.
    """
    scheme, authority, path, query = (
        F.regexp_extract(uri, URI_PATTERN, group) for group in (1, 2, 3, 4)
    )
    host = F.substring_index(F.regexp_replace(authority, PORT_PATTERN, ""), "@", -1)
    return {
        "scheme": empty_to_null(scheme),
        "host": empty_to_null(host),
        "port": empty_to_null(F.regexp_extract(authority, PORT_PATTERN, 1)).cast("int"),
        "path": empty_to_null(path),
        "query": empty_to_null(query),
    }
