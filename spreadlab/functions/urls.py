"""URL forms.  Posts and articles were normalised by different rules when they
were stored, so both forms are kept: joins must use the form of the side they
compare with.  All are JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading scheme and "www." removed once each, in this order.
PREFIX = r"^(?:http://)?(?:https://)?(?:www\.)?"
# Host of a URL: optional scheme and "www.", then dot-separated labels of
# Unicode letters, digits, "_" and "-" (the last label without "-").
HOST = r"^(?:https?://)?(?:www\.)?((?:[\p{L}\p{N}_-]+\.)+[\p{L}\p{N}_]+)"
# Host plus path, as used by minimal_url.
MINIMAL = r"^(?:https?://)?(?:www\.)?((?:[\p{L}\p{N}_-]+\.)+[\p{L}\p{N}_]+.*)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def post_url(col: Column | str) -> Column:
    """Post form: NULL for NULL or empty input; strip http://, https://, www.
    (each once, in that order) and every trailing '/'.  Case, port, query and
    fragment stay."""
    u = F.nullif(_c(col), F.lit(""))
    return F.rtrim(F.regexp_replace(u, F.lit(PREFIX), F.lit("")), F.lit("/"))


def article_url(col: Column | str) -> Column:
    """Article form: the same prefixes, then '/./' becomes '/', then '/', ':'
    and space are stripped from both ends."""
    u = F.regexp_replace(_c(col), F.lit(PREFIX), F.lit(""))
    u = F.replace(u, F.lit("/./"), F.lit("/"))
    return F.btrim(u, F.lit("/: "))


def with_scheme(col: Column | str) -> Column:
    """The URL itself when it starts with 'http', else 'https://' + URL."""
    u = _c(col)
    return F.when(u.startswith("http"), u).otherwise(F.concat(F.lit("https://"), u))


def domain(col: Column | str) -> Column:
    """Host without scheme, 'www.' or port; NULL when there is none."""
    return F.nullif(F.regexp_extract(_c(col), HOST, 1), F.lit(""))


def minimal_url(col: Column | str) -> Column:
    """URL without scheme or 'www.'; NULL when it has no host."""
    return F.nullif(F.regexp_extract(_c(col), MINIMAL, 1), F.lit(""))


def has_extension(col: Column | str) -> Column:
    """True when the last six characters hold a dot (file links, but also
    '.html' pages and bare domains)."""
    return F.right(_c(col), F.lit(6)).contains(".")


def without_query(col: Column | str) -> Column:
    """Text before the first '?'."""
    return F.substring_index(_c(col), "?", 1)


def url_hash(col: Column | str) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes."""
    return F.md5(_c(col))


def strip_id_prefix(col: Column | str, prefix: str) -> Column:
    """The id without its type prefix (e.g. 't3_'); NULL when the prefix is absent."""
    c = _c(col)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30))


def permalink_thread_id(col: Column | str) -> Column:
    """Thread id in a permalink '/r/<subreddit>/comments/<id>/...'; anchored after
    the subreddit so names ending in 'comments' are not mistaken for it."""
    return F.nullif(F.regexp_extract(_c(col), r"^/r/[^/]+/comments/([^/]+)", 1), F.lit(""))
