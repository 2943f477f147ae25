"""Column expressions for parsing and canonicalizing URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Captures scheme, host, port, path and query. User information and the fragment are not captured.
_URL_PATTERN = r"(?s)^[\s<]*([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:>\s]*)(?::0*(\d*))?([^?#]*)\??([^#]*)"
_SCHEME, _HOST, _PORT, _PATH, _QUERY = range(1, 6)

# Query parameters that identify the traffic source and do not affect the content served.
TRACKING_PARAMETERS = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host, or null if the URL has none."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, _HOST)), F.lit(""))


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it lacks a scheme or host.

    The scheme and host are lowercased. Default ports, user information, fragments, dot segments, unnecessary
    percent-encoding and tracking parameters are removed, and the remaining query parameters are sorted.
    """
    normalized = _normalize_percent_encoding(F.regexp_replace(url, r"[\s>]+$", ""))
    return F.transform(F.array(normalized), _canonicalize)[0]


def _canonicalize(url: Column) -> Column:
    scheme, port, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group)
        for group in (_SCHEME, _PORT, _PATH, _QUERY)
    )
    is_default_port = (port == "") | F.concat_ws(":", F.lower(scheme), port).isin(
        "http:80", "https:443"
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda pair: (pair != "") & ~pair.rlike(TRACKING_PARAMETERS),
    )
    return F.concat(
        F.lower(scheme),
        F.lit("://"),
        F.regexp_replace(extract_host(url), r"\.$", ""),
        F.when(is_default_port, "").otherwise(F.concat(F.lit(":"), port)),
        F.when(path == "", "/")
        .when(path.contains("/."), _remove_dot_segments(path))
        .otherwise(path),
        F.regexp_replace(
            F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
        ),
    )


def _normalize_percent_encoding(url: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_escape(part: Column) -> Column:
        hex_digits = F.substring(part, 2, 2)
        rest = F.substr(part, F.lit(4))
        character = F.char(F.conv(hex_digits, 16, 10).cast("int"))
        escape = F.when(character.rlike(r"[A-Za-z0-9._~-]"), character).otherwise(
            F.upper(F.substring(part, 1, 3))
        )
        return F.when(part.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, rest)).otherwise(
            part
        )

    return F.array_join(F.transform(F.split(url, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(acc, "/[^/]*$", "")
        child_path = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    return F.aggregate(segments, F.lit(""), apply_segment)
