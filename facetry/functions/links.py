"""Build links from cell values: URL templates, delimited lists and ``label|url`` pairs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from facetry.frames import record

URL_PLACEHOLDER = "{}"
LABEL_SEPARATOR = "|"


def fill_url(template: Column, cell: Column) -> Column:
    """Replace every template placeholder with the literal cell value, without URL encoding."""
    return F.replace(template, F.lit(URL_PLACEHOLDER), cell)


def split_literally(text: Column, delimiter: Column) -> Column:
    """Split ``text`` on ``delimiter``, treating it as a literal string rather than a regex."""
    pattern = F.regexp_replace(delimiter, r"\p{Punct}", r"\\$0")
    return F.when(delimiter != "", F.split(text, pattern)).when(
        text.isNotNull(), F.array(text)
    )


def array_links(template: Column, cell: Column, delimiter: Column) -> Column:
    """Build one ``(piece_no, link_text, href)`` struct per non-empty piece of a delimited cell.

    Pieces are numbered before empty ones are dropped, so ``piece_no`` is the original position.
    """
    links = F.transform(
        split_literally(cell, delimiter),
        lambda piece, index: record(
            piece_no=index + 1, link_text=piece, href=fill_url(template, piece)
        ),
    )
    return F.filter(links, lambda link: link["link_text"] != "")


def labelled_link(cell: Column) -> Column:
    """Split a ``label|url`` cell on the first pipe into ``(link_text, href, is_complete)``."""
    parts = F.split(cell, re.escape(LABEL_SEPARATOR), 2)
    link_text, href = F.get(parts, 0), F.get(parts, 1)
    is_complete = F.coalesce((link_text != "") & (href != ""), F.lit(False))
    return F.when(
        cell.isNotNull(),
        record(link_text=link_text, href=href, is_complete=is_complete),
    )
