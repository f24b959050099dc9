"""Extract the visible text of web pages, laid out as a text browser would render it."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from kithlex.llm.html.layout import render
from kithlex.llm.html.tree import parse
from kithlex.llm.tasks import make_sliced_udf

_PAGE_TYPE = pa.struct([("title", pa.string()), ("text", pa.string())])


def extract(html: Column) -> Column:
    """Return a struct of a page's `title` and all its visible `text`. No shuffle is required.

    Block elements start new lines, paragraphs are separated by blank lines, list items get markers
    and table cells are padded into columns. Malformed markup is repaired, never rejected. A null or
    empty page yields empty text, and a missing title yields null. Pages are never truncated,
    regardless of length or nesting depth. Rows are processed independently, so duplicate rows give
    identical results.
    """
    return_type = "struct<title: string, text: string>"
    return make_sliced_udf(_extract_pages, return_type)(
        F.make_valid_utf8(html.cast("string"))
    )


def _extract_pages(pages: pa.Array) -> pa.Array:
    trees = (parse(page or "") for page in pages.to_pylist())
    return pa.array([(title, render(root)) for title, root in trees], _PAGE_TYPE)
