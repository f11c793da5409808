"""A folder of saved files (made up here) serves the page jobs as a fetch log."""

import os
from pitchtables.sources.saved_pages import DEPTH, read_saved_pages


def test_files_are_found_however_deep_they_lie(spark, tmp_path):
    for page_id, depth in enumerate((0, 1, DEPTH, DEPTH + 3)):
        folder = tmp_path.joinpath("url-a", *["more-b"] * depth)
        os.makedirs(folder, exist_ok=True)
        (folder / f"{page_id}.html").write_text("x")
        (folder / f"{page_id}.txt").write_text("no page")
    found = read_saved_pages(spark, str(tmp_path))
    assert {r.page_id: r.url for r in found.collect()} == {0: "a", 1: "ab", 2: "a" + "b" * DEPTH, 3: "a" + "b" * (DEPTH + 3)}
