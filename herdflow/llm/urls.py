"""Column expressions for URL parsing. Null URLs and URLs without ``://`` yield empty strings."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Common multi-label public suffixes. Callers can pass the full Public Suffix List.
PUBLIC_SUFFIXES = frozenset(
    """ac.jp ac.uk blogspot.com co.in co.jp co.kr co.nz co.uk co.za com.ar com.au com.br com.cn
    com.mx com.tr com.tw github.io gov.uk net.au org.au org.uk""".split()
)


def host(url: Column) -> Column:
    """Extract the authority (after the first ``://``, up to ``/``, ``?`` or ``#``).

    Only A-Z are lowercased.
    """
    authority = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(authority, ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def host_name(url: Column) -> Column:
    """Extract the hostname, stripping any user info, port and trailing dot."""
    return regexp_replace(substring_index(host(url), "@", -1), r"\.?(:\d*)?\z", "")


def domain_and_suffix(
    hostname: Column, suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a hostname's registered domain and public suffix. An IP address is its own domain."""
    n_labels = lit(1)
    for count in sorted({suffix.count(".") + 1 for suffix in suffixes}):
        is_public_suffix = substring_index(hostname, ".", -count).isin(
            *sorted(suffixes)
        )
        n_labels = when(is_public_suffix, count).otherwise(n_labels)

    def get_last_labels(count: Column) -> Column:
        return call_function("substring_index", hostname, lit("."), -count)

    is_ip_address = hostname.rlike(r"\A(\[|[\d.]+\z)")
    return (
        when(is_ip_address, hostname).otherwise(get_last_labels(n_labels + 1)),
        when(is_ip_address, "").otherwise(get_last_labels(n_labels)),
    )
