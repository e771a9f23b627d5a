"""Parse and normalize URL components per RFC 3986, so that equivalent URLs compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    transform,
    try_reflect,
    try_url_decode,
    upper,
    url_encode,
    when,
)

# Captures host, path and query. Scheme, user, port and fragment are ignored.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)(?:\?([^#\s]*))?"
_NOT_ASCII = r"[^\x00-\x7F]"
_PERCENT_ESCAPE = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which never need escaping.
_UNRESERVED_ESCAPE = "(?i)^%(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def labels(url: Column) -> Column:
    """Return the lowercase host labels, converting internationalized labels to ASCII (Punycode) where possible."""
    host = regexp_extract(url, _URL_PATTERN, 1)
    ascii_host = try_reflect(
        lit("java.net.IDN"), lit("toASCII"), coalesce(try_url_decode(host), host)
    )
    normalized_host = coalesce(when(host.rlike(f"%|{_NOT_ASCII}"), ascii_host), host)
    return array_remove(split(lower(normalized_host), r"\."), "")


def segments(url: Column) -> Column:
    """Return the path segments, dropping empty and ``.`` segments and resolving ``..`` to the parent."""

    def resolve_segment(path: Column, segment: Column) -> Column:
        parent = F.slice(path, 1, greatest(size(path) - 1, lit(0)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", path)
            .otherwise(concat(path, array(segment)))
        )

    unresolved = array_remove(
        split(_normalize_percent_encoding(regexp_extract(url, _URL_PATTERN, 2)), "/"),
        "",
    )
    resolved = aggregate(unresolved, array().cast("array<string>"), resolve_segment)
    return when(url.rlike(r"/(?:\.|%2[Ee])"), resolved).otherwise(unresolved)


def parameters(url: Column) -> Column:
    """Return the sorted, deduplicated ``name=value`` query parameters."""
    query_params = split(
        _normalize_percent_encoding(regexp_extract(url, _URL_PATTERN, 3)), "&"
    )
    return sort_array(array_except(query_params, array(lit(""))))


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode unreserved characters, uppercase the remaining escapes and percent-encode non-ASCII characters."""

    def normalize_token(token: Column) -> Column:
        return (
            when(token.rlike(_UNRESERVED_ESCAPE), try_url_decode(token))
            .when(token.startswith("%"), upper(token))
            .when(token.rlike(_NOT_ASCII), url_encode(token))
            .otherwise(token)
        )

    tokens = regexp_extract_all(
        text, lit(rf"{_PERCENT_ESCAPE}|%|{_NOT_ASCII}+|[\x00-\x7F&&[^%]]+"), 0
    )
    return when(
        text.rlike(f"%|{_NOT_ASCII}"),
        array_join(transform(tokens, normalize_token), ""),
    ).otherwise(text)
