"""Spark wrapper around the page reader: one Arrow-batched UDF per job.

``page_reader(...)`` returns a Column function that turns an ``html`` column
into a ``page`` struct:

``tables``   array<struct<comment_pos, table_pos, table_id, header, rows, before>>
             visible tables first (``comment_pos`` NULL), then the tables of
             each comment in comment order; ``header`` holds one array per
             column with its text at each header level, and ``before`` is the
             number of comments in front of the table.
``comments`` array<string>, one for each comment in document order: its body, or
             for jobs that only locate tables, the ids in it that they look for.
``cells``    array<struct<comment_pos, stat, tag, in_table, table_id, anchors, table_pos,
             row_pos>> for the ``data-stat`` cells a job asked for, in document order,
             with the table row that holds them.
``error``    the reader's error message, NULL when the page was read.

A NULL ``html`` gives a NULL ``page``.  Jobs ask only for what they use:
``comment_markers`` skips commented tables that cannot be the target, and
``stats`` names the ``data-stat`` cells to report.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from pitchtables.functions import html_reader
from pitchtables.functions.html_reader import DEFAULT_CELL_STATS

# Executors need not have this package installed: the reader and this wrapper
# travel with the UDF itself.
cloudpickle.register_pickle_by_value(html_reader)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TABLE_TYPE = T.StructType([
    T.StructField("comment_pos", T.IntegerType()),
    T.StructField("table_pos", T.IntegerType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("header", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("before", T.IntegerType()),
])

ANCHOR_TYPE = T.StructType([
    T.StructField("href", T.StringType()),
    T.StructField("text", T.StringType()),
])

CELL_TYPE = T.StructType([
    T.StructField("comment_pos", T.IntegerType()),
    T.StructField("stat", T.StringType()),
    T.StructField("tag", T.StringType()),
    T.StructField("in_table", T.BooleanType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("anchors", T.ArrayType(ANCHOR_TYPE)),
    T.StructField("table_pos", T.IntegerType()),
    T.StructField("row_pos", T.IntegerType()),
])

PAGE_TYPE = T.StructType([
    T.StructField("tables", T.ArrayType(TABLE_TYPE)),
    T.StructField("comments", T.ArrayType(T.StringType())),
    T.StructField("cells", T.ArrayType(CELL_TYPE)),
    T.StructField("error", T.StringType()),
])

#: Pages whose tables a task holds at a time. Spark hands over thousands at once, and what is read
#: from a page takes many times its size.
PAGES_HELD = 16


def _found_ids(comment, markers):
    """The places where a comment has one of the markers, each up to its closing quote."""
    found = []
    for marker in markers:
        at = comment.find(marker)
        while at >= 0:
            end = at + len(marker)
            if not marker.endswith('"'):
                end = comment.find('"', end) + 1 or len(comment)
            found.append(comment[at:end])
            at = comment.find(marker, end)
    return " ".join(found)


def _read_one(html, stats, markers, want_tables, want_cells, comment_first=False,
              visible=True):
    if html is None:
        return None, None, None, None
    try:
        tables, comments, cells = html_reader.read_page(
            html, stats=stats, comment_markers=markers, tables=want_tables,
            comment_first=comment_first and not want_cells, visible=visible)
    except Exception as exc:  # a page that cannot be read becomes an error value
        return [], [], [], f"{type(exc).__name__}: {exc}"
    table_out = [
        {"comment_pos": c, "table_pos": p, "table_id": i, "header": h, "rows": r, "before": b}
        for c, p, i, h, r, b in tables] if want_tables else []
    cell_out = [
        {"comment_pos": pos, "stat": c.stat, "tag": c.tag, "in_table": c.in_table, "table_id": c.table_id,
         "anchors": [{"href": h, "text": x} for h, x in c.anchors], "table_pos": c.table_pos, "row_pos": c.row_pos}
        for pos, c in cells] if want_cells else []
    if want_tables or want_cells:   # bodies are for jobs that ask for nothing else
        comments = [_found_ids(c, markers or ()) for c in comments]
    return table_out, comments, cell_out, None


def _read_in_groups(batches, read):
    """Results of ``read`` for the pages of all batches, as ``PAGE_TYPE`` arrays of a few pages each."""
    kind = to_arrow_type(PAGE_TYPE)
    for html in batches:
        for i in range(0, len(html), PAGES_HELD):
            yield pa.array([dict(zip(PAGE_TYPE.names, read(h.as_py()))) for h in html.slice(i, PAGES_HELD)], kind)


def page_reader(stats=DEFAULT_CELL_STATS, comment_markers=None, want_tables=True,
                want_cells=True, comment_first=False, visible=True):
    """Build the Column function that reads an html column into ``PAGE_TYPE``.

    ``comment_first`` (for locating by an exact comment id) skips the visible
    page when a marked comment yields a table, which then wins anyway;
    ``visible=False`` never reads the visible page.
    """
    stats = tuple(stats)
    markers = None if comment_markers is None else tuple(comment_markers)

    @F.arrow_udf(PAGE_TYPE)
    def read_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _read_in_groups(batches, lambda html: _read_one(
            html, stats, markers, want_tables, want_cells, comment_first, visible))

    # The read is a pure function of the page, but it is declared
    # non-deterministic so that the optimizer treats it as a barrier: filters
    # inferred above it (an explode's "array not empty", a join's "not null")
    # are never pushed below it, which would run the reader a second time.
    reader = read_pages.asNondeterministic()

    def apply(html: Column) -> Column:
        return reader(html)

    return apply
