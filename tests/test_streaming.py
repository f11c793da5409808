"""Streaming jobs fed in several files, stopped and restarted, against batch results."""

import os

import pyarrow.parquet as pq
import pytest

from pitchtables.plans import dataset as ds
from pitchtables.sources.store import INJURY_SCHEMA, WEB_PAGES_SCHEMA


def split_files(src_path, out_dir, parts, order_desc=False, key="page_id"):
    """Write a table as several Parquet files; later files may hold older rows."""
    table = pq.read_table(src_path).sort_by([(key, "descending" if order_desc else "ascending")])
    os.makedirs(out_dir, exist_ok=True)
    step = max(1, -(-table.num_rows // parts))
    names = []
    for i in range(0, table.num_rows, step):
        name = os.path.join(out_dir, f"part-{i // step:04d}.parquet")
        pq.write_table(table.slice(i, step), name)
        names.append(name)
    return names


def stage(files, into, upto):
    os.makedirs(into, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(into, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_ends_equal_to_a_fresh_run(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    other = os.path.join(data_root, "odd")
    root = os.path.join(scratch, "merged")
    ds.merge_all_matches(spark, other, root)
    ds.merge_all_matches(spark, small, root)
    again = ds.merge_all_matches(spark, small, root)      # a repeated run changes nothing
    fresh = ds.all_matches(spark, small)
    assert rows(again.drop("extra")) == rows(fresh.drop("extra"))
    assert again.count() == fresh.count()
