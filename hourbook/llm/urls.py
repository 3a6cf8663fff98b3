"""SURT-style URL sort keys. The host is reversed so a site and its subdomains sort together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourbook.llm.columns import let, null_to_empty

# Matches any string, capturing the host, port, path and query.
_URL_PATTERN = (
    r"(?s)\A(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#]*?)\.?"
    r"(?::(?:80|443|)|(:\d+))?(?:/([^?#]*))?(?:\?([^#]*))?(?:#.*)?\z"
)
_LAST_CHARACTER = "\U0010ffff"


def url_key(url: Column | str) -> Column:
    """The key of `https://www.Example.com:443/A?y=1&x=2#top` is `com,example)/a?x=2&y=1`.

    Case, scheme, user, "www", default ports, the order of parameters and the fragment do not count.
    Spaces and control characters become `%20`. A null or empty URL has the key `)/`.
    """

    def build_key(parts: Column) -> Column:
        host = F.array_join(F.reverse(F.split(parts[0], r"\.")), ",")
        query = F.array_join(F.sort_array(F.split(parts[3], "&")), "&")
        separator = F.when(parts[3] != "", "?").otherwise("")
        return F.concat(host, parts[1], F.lit(")/"), parts[2], separator, query)

    normalized_url = F.regexp_replace(
        F.lower(F.trim(null_to_empty(url))), r"[\x00-\x20]", "%20"
    )
    return let(
        F.split(F.regexp_replace(normalized_url, _URL_PATTERN, "$1 $2 $3 $4"), " "),
        build_key,
    )


def key_ranges(url: Column | str, match: str) -> Column:
    """Return the key ranges for a URL lookup, as an array of half-open [`low`, `high`) ranges.

    `match` is "exact", "prefix" (starts with the URL), "host", or "domain" (includes subdomains).
    """

    def build_range(low: Column, suffix: str = _LAST_CHARACTER) -> Column:
        return F.struct(low.alias("low"), F.concat(low, F.lit(suffix)).alias("high"))

    def build_host_ranges(key: Column, separators: str) -> Column:
        host = F.regexp_extract(key, "^[^):]*", 0)
        return F.array(
            *(build_range(F.concat(host, F.lit(separator))) for separator in separators)
        )

    range_builders = {
        # Keys never contain a space or any character that sorts before it.
        "exact": lambda key: F.array(build_range(key, " ")),
        "prefix": lambda key: F.array(build_range(key)),
        "host": lambda key: build_host_ranges(key, "):"),
        "domain": lambda key: build_host_ranges(key, "):,"),
    }
    if match not in range_builders:
        raise ValueError(f"match must be one of {', '.join(range_builders)}")
    return let(url_key(url), range_builders[match])
