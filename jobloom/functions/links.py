"""Extract links from search result pages, and board slugs from those links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    split_part,
    substr,
    transform,
    when,
)

_RESULT_START = r'<article\s(?:[^>]*?\s)?data-testid="result"[^>]*+>'
_RESULT_END = "</article>"
_HREF = r'<a\s(?:[^>]*?\s)?href="([^"]*+)"'


def result_hrefs(html: Column | str) -> Column:
    """Return an array of each result block's first href, with null for blocks without a link."""
    fragments = split(coalesce(html, lit("")), _RESULT_END)
    closed_fragments = F.slice(fragments, 1, size(fragments) - 1)
    blocks = transform(
        closed_fragments,
        lambda fragment: regexp_extract(fragment, f"(?s){_RESULT_START}.*", 0),
    )
    return transform(
        array_remove(blocks, ""),
        lambda block: get(regexp_extract_all(block, lit(_HREF), 1), 0),
    )


def extract_board_slug(href: Column, prefix: Column) -> Column:
    """Return the path segment that follows a platform's URL prefix, or null if there is none.

    The prefix is matched as plain text, so a longer host also matches and any query string stays
    in the slug.
    """
    slug = split_part(substr(href, length(prefix) + 1), lit("/"), lit(2))
    return when(href.startswith(prefix) & (slug != ""), slug)
