"""Extract text from a DataFrame of web pages in a single pass, without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame

from starshelf.llm.batches import to_utf8_bytes, with_computed_columns
from starshelf.llm.pages.layout import render_text
from starshelf.llm.pages.tree import parse_html


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's visible content, including navigation, rendered as plain text.

    Excludes comments, scripts, styles, the title, templates, fallback content, the body of a collapsed
    ``details``, and elements hidden by an attribute, an inline style, or a tag, class or id rule in the page's
    embedded style sheets. Null HTML yields an empty string, and malformed markup never raises an error.
    """

    def extract_batch(html: pa.Array) -> list[list[str]]:
        return [
            [
                extract_visible_text(page.decode(errors="replace"))
                for page in html.to_pylist()
            ]
        ]

    return with_computed_columns(
        pages_df, [to_utf8_bytes(html_column)], "text string", lambda: extract_batch
    )


def extract_visible_text(page: str) -> str:
    """Return the visible text of a single HTML page."""
    return render_text(
        parse_html(
            page.removeprefix("﻿")
            .replace("\r\n", "\n")
            .replace("\r", "\n")
            .replace("\0", "")
        )
    )
