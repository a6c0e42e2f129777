"""Column expressions for parsing URLs and extracting canonical and meta refresh links."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"

# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = (
    r"(?<=[?&])(utm_\w+|gclid|fbclid|msclkid|mc_[ce]id|ref)=[^&]*&?"
)

_CANONICAL_LINK_PATTERN = (
    r"""(?i)<link\s(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*\bhref\s*=\s*["']?"""
)
_META_REFRESH_PATTERN = r"""(?i)<meta\s(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?"""
_TARGET_URL_PATTERN = r"""([^"'\s<>]+)"""
_COMMENT_OR_SCRIPT_PATTERN = r"(?is)<!--.*?(-->|\z)|<script\b.*?(</script|\z)"


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path between the host and `?` or `#`; empty if there is no host."""
    return _extract_url_part(url, 2)


def normalise_url(url: Column) -> Column:
    """Normalise a URL following common server redirect conventions; null if it has no host.

    Forces HTTPS and strips `www.` or `m.`, the default port, index file, trailing slash, tracking
    parameters and fragment.
    """
    host = regexp_replace(extract_host(url), r"^(www|m)\.(?=.*\.)|:(80|443)\z", "")
    path = regexp_replace(extract_path(url), r"/(index\.(html?|php))?\z", "")
    query = regexp_replace(
        regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return when(
        _extract_url_part(url, 1) != "", concat(lit("https://"), host, path, query)
    )


def extract_redirect_targets(url: Column, html: Column) -> Column:
    """Return a page's canonical link and meta refresh targets as absolute URLs."""

    def extract_links(markup: Column) -> Column:
        matches = (
            regexp_extract(markup, tag + _TARGET_URL_PATTERN, 1)
            for tag in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
        return array_remove(array(*matches), "")

    links = transform(
        array(regexp_replace(html, _COMMENT_OR_SCRIPT_PATTERN, "")), extract_links
    )[0]
    unescaped = transform(links, lambda link: regexp_replace(link, "&amp;", "&"))
    resolved = transform(unescaped, lambda link: _resolve_link(url, link))
    return coalesce(array_compact(resolved), array())


def _extract_url_part(url: Column, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def _resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve `link` to an absolute URL.

    Returns null for fragment-only and non-HTTP links, and for relative links if `base_url` has
    no host.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    scheme = regexp_extract(base_url, r"^([^:]*:)//", 1)
    link_path, suffix = (
        regexp_extract(link, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = regexp_replace(extract_path(base_url), r"/[^/]*\z", "")
    path = (
        when(link_path == "", extract_path(base_url))
        .when(link_path.startswith("/"), link_path)
        .otherwise(aggregate(split(link_path, "/"), base_dir, apply_segment))
    )
    return (
        when(link.rlike(r"^(?i)https?://"), link)
        .when(link.rlike(r"^([A-Za-z][\w+.-]*:|#)") | (scheme == ""), None)
        .when(link.startswith("//"), concat(scheme, link))
        .otherwise(
            concat(scheme, lit("//"), _extract_url_part(base_url, 1), path, suffix)
        )
    )
