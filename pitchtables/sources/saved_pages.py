"""Folders of saved HTML files as stored pages.

A page's file lies at ``<folder>/url-<address>/<page_id>.html``. The address is percent-encoded; a
long one goes on in subfolders ``more-...``, so that it fits any file system. :func:`page_path`
gives the path for a page.
"""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest piece of an address in one folder name.
PIECE = 240
#: Most pieces of an address.
DEPTH = 10

_PLACE = r"/url-([^/]*(?:/more-[^/]*)*)/([0-9]+)\.html$"


def page_path(page_id: int, url: str) -> str:
    """Where a page's file lies below the folder."""
    text = quote(url, safe="")
    if len(text) > PIECE * DEPTH:
        raise ValueError(f"address of page {page_id} has {len(text)} encoded characters, more than {PIECE * DEPTH}")
    pieces = [text[i:i + PIECE] for i in range(0, len(text), PIECE)]
    return "url-" + "/more-".join(pieces) + f"/{page_id}.html"


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each file in ``folder`` and below: the columns of the fetch log.

    ``page_id`` and ``url`` come from the path alone. ``html`` is the file's text as it is, also an
    empty one. When a page was fetched isn't known, so ``fetched_at`` is NULL; ``status`` is 200. Files
    at other places are left out, and a folder without any page is an error.

    Tasks share out the listing of folders, and small files are read many at a time. Spark's reader leaves out
    empty files but lists them, so they are added as the listed files that it gives no row for.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.html")
             .load(f"{folder.rstrip('/')}/url-*"))
    place = F.regexp_extract("path", _PLACE, 0).alias("place")
    listed = spark.createDataFrame([(unquote(path),) for path in files.inputFiles()], "path string").select(place)
    empty = listed.join(files.select(place), "place", "left_anti").select("place", F.lit(b"").alias("content"))
    address = F.replace(F.regexp_extract("place", _PLACE, 1), F.lit("/more-"), F.lit(""))
    return files.select(place, "content").union(empty).where(F.col("place") != "").select(
        F.regexp_extract("place", _PLACE, 2).cast("bigint").alias("page_id"), F.url_decode(address).alias("url"),
        F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(200).alias("status"),
        F.decode("content", "UTF-8").alias("html"))
