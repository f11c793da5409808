import pyarrow as pa

from pitchtables.functions import pages


def test_a_large_batch_is_read_a_few_pages_at_a_time():
    read = []

    def one(html):
        read.append(html)
        return [], [], [], html

    found = pages._read_in_groups(iter([pa.array([str(i) for i in range(100)]), pa.array(["last"])]), one)
    first = next(found)
    assert len(first) == len(read) == pages.PAGES_HELD
    errors = [r["error"] for part in (first, *found) for r in part.to_pylist()]
    assert errors == read == [*map(str, range(100)), "last"]
