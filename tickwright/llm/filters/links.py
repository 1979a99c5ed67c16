"""URL parsing and normalisation, and extraction of canonical links and meta refresh redirects, in pure Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tracking query parameters, which don't affect which page is served.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(\?[^#]*)?"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Match comments and scripts without capturing them, so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']*)"""


def host(url: Column) -> Column:
    """Extract the host (after the first `://`, up to a `/`, `?` or `#`) with A to Z lowercased. Empty if absent."""
    return F.translate(_extract_url_part(url, 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """Extract the path (after the host, up to a `?` or `#`). Empty if the URL has no `://`."""
    return _extract_url_part(url, 2)


def address(url: Column) -> Column:
    """Normalise a URL, removing its scheme, fragment and tracking parameters. Null if it has no host."""
    query = F.regexp_replace(
        _extract_url_part(url, 3),
        rf"(?<=[?&])(?:{'|'.join(TRACKING_PARAMETERS)})=[^&]*&?",
        "",
    )
    parts = (
        host(url),
        F.coalesce(F.nullif(path(url), F.lit("")), F.lit("/")),
        F.regexp_replace(query, r"[?&]\z", ""),
    )
    return F.when(_extract_url_part(url, 1) != "", F.concat(F.lit("://"), *parts))


def extract_alias_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and absolute `target` of every canonical link and meta refresh redirect in `html`."""
    tags = F.array_remove(
        F.regexp_extract_all(
            F.col("html").cast("string"), F.lit(_LINK_OR_META_PATTERN)
        ),
        "",
    )
    page_tags = pages.select(F.col("url").cast("string"), F.explode(tags).alias("tag"))
    is_canonical = F.col("tag").rlike("(?i)^link") & _extract_attribute("rel").rlike(
        r"(?i)(^|\s)canonical(\s|$)"
    )
    is_refresh = F.col("tag").rlike("(?i)^meta") & (
        F.lower(F.trim(_extract_attribute("http-equiv"))) == "refresh"
    )
    raw_reference = F.when(is_canonical, _extract_attribute("href"))
    raw_reference = raw_reference.when(
        is_refresh,
        F.regexp_extract(_extract_attribute("content"), _REFRESH_TARGET_PATTERN, 1),
    )
    reference = F.replace(
        F.btrim(raw_reference, F.lit(" \t\r\n")), F.lit("&amp;"), F.lit("&")
    )
    references = page_tags.select("url", reference.alias("reference")).where(
        F.col("reference") != ""
    )
    return references.select(
        "url", resolve_url(F.col("url"), F.col("reference")).alias("target")
    )


def resolve_url(base: Column, reference: Column) -> Column:
    """Resolve `reference` against the `base` URL to produce an absolute URL."""
    scheme = F.substring_index(base, "://", 1)
    ref_path, ref_suffix = (
        F.regexp_extract(reference, r"(?s)^([^?#]*)(.*)", group) for group in (1, 2)
    )
    base_dir = F.coalesce(
        F.nullif(F.regexp_extract(path(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/")
    )
    full_path = (
        F.when(
            ref_path == "",
            F.concat(
                path(base),
                F.when(ref_suffix.startswith("?"), "").otherwise(
                    _extract_url_part(base, 3)
                ),
            ),
        )
        .when(ref_path.startswith("/"), _remove_dot_segments(ref_path))
        .otherwise(_remove_dot_segments(F.concat(base_dir, ref_path)))
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(scheme, F.lit(":"), reference))
        .otherwise(
            F.concat(
                scheme, F.lit("://"), _extract_url_part(base, 1), full_path, ref_suffix
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(
        F.coalesce(url.cast("string"), F.lit("")), _URL_PARTS_PATTERN, group
    )


def _extract_attribute(name: str) -> Column:
    value = F.regexp_extract(
        "tag", rf"""(?is)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S*)""", 1
    )
    return F.regexp_replace(value, r"""(?s)^(["'])(.*)\1\z""", "$2")


def _remove_dot_segments(absolute_path: Column) -> Column:
    """Resolve the `.` and `..` segments of a path."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_extract(acc, r"(?s)^(.*)/", 1)
        return (
            F.when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    padded_path = F.regexp_replace(absolute_path, r"(/\.\.?)\z", "$1/")
    return F.aggregate(
        F.split(F.substr(padded_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
