"""Hand-written markup cases for the page reader (plain Python, no Spark)."""

from pitchtables.functions.html_reader import read_page

# all markup below is made up for the cases it covers, broken markup included


def tables(html, **kw):
    return [t[:5] for t in read_page(html, **kw)[0]]


def cells(html, **kw):
    """The asked-for cells as (comment, stat, tag, table, row, links)."""
    return [(pos, c.stat, c.tag, c.table_pos, c.row_pos, c.anchors) for pos, c in read_page(html, **kw)[2]]


def test_spans_short_rows_and_footer_last():
    html = """<table><thead><tr><th>A</th><th colspan="2">B</th></tr></thead>
    <tfoot><tr><td>tot</td><td>9</td><td>9</td></tr></tfoot>
    <tbody><tr><td rowspan="2">x</td><td>1</td><td>2</td></tr><tr><td>3</td></tr></tbody></table>"""
    (_, pos, _, header, rows), = tables(html)
    assert pos == 0
    assert header == [["A"], ["B"], ["B"]]
    assert rows == [["x", "1", "2"], ["x", "3", None], ["tot", "9", "9"]]


def test_header_from_leading_th_rows_or_numbered():
    with_th = "<table><tr><th>a</th><th>b</th></tr><tr><td>1</td><td>2</td></tr></table>"
    without = "<table><tr><td>1</td><td>2</td></tr></table>"
    assert tables(with_th)[0][3] == [["a"], ["b"]]
    assert tables(without)[0][3] == [[], []]
    assert tables(without)[0][4] == [["1", "2"]]


def test_unclosed_cells_breaks_entities_and_hidden_text():
    html = ("<table><tr><th>n<th>v<tr><td>A&amp;B&nbsp;<td>1<br>2"
            "<span style='display: none'>secret</span><tr><td>c<td>d</table>")
    (_, _, _, header, rows), = tables(html)
    assert header == [["n"], ["v"]]
    assert rows == [["A&B", "1 2"], ["c", "d"]]


def test_hidden_tables_and_tables_without_text_are_skipped():
    html = ("<div style='display:none'><table><tr><td>hid</td></tr></table></div>"
            "<table><tr><td> </td></tr></table><table><tr><td>shown</td></tr></table>")
    found = tables(html)
    assert len(found) == 1 and found[0][4] == [["shown"]] and found[0][1] == 0


def test_nested_table_keeps_its_rows_and_bad_span_counts_one():
    html = ("<table><tr><td colspan='x'>o1</td><td><table><tr><td>in</td></tr></table></td></tr>"
            "<tr><td>o2</td><td>o3</td></tr></table>")
    outer, inner = tables(html)
    assert [len(r) for r in outer[4]] == [2, 2]
    assert outer[4][1] == ["o2", "o3"]
    assert inner[4] == [["in"]]


def test_comment_markers_in_script_are_text_and_open_comment_runs_to_end():
    html = ('<script>var a = "<!-- no -->";</script><p>x</p><!-- one --><!-- open <table>')
    comments = read_page(html)[1]
    assert comments == [" one ", " open <table>"]


def test_commented_tables_carry_comment_position():
    html = ("<table><tr><th>Key</th></tr><tr><td>v</td></tr></table>"
            "<!-- ad --><!-- <table id=\"matchlogs_for\"><tr><th>Date</th></tr>"
            "<tr><td>d</td></tr></table> -->")
    found = tables(html)
    assert [(t[0], t[1], t[2]) for t in found] == [(None, 0, None), (1, 0, "matchlogs_for")]


def test_tag_cut_off_by_end_of_page_is_dropped():
    html = "<table><tr><th>a</th></tr><tr><td>12</td><td data-st"
    (_, _, _, _, rows), = tables(html)
    assert rows == [["12"]]


def test_cells_report_first_anchor_text_fragments():
    html = ('<table><tr><td data-stat="team"><a href="/en/squads/0123abcd/x"> New '
            '<b>Town</b> </a><a href="/en/squads/ffffffff/y">Other</a></td></tr></table>')
    assert cells(html) == [(None, "team", "td", 0, 0,
                            [("/en/squads/0123abcd/x", "NewTown"), ("/en/squads/ffffffff/y", "Other")])]


def test_blank_header_rows_are_ignored():
    html = ("<table><thead><tr><th></th><th> </th></tr></thead>"
            "<tbody><tr><td>1</td><td>2</td></tr></tbody></table>")
    (_, _, _, header, rows), = tables(html)
    assert header == [[], []] and rows == [["1", "2"]]


def test_lone_angle_bracket_at_the_end_is_a_cut_off_tag():
    for tail in ("<", "</"):
        (_, _, _, _, rows), = tables("<table><tr><th>a</th></tr><tr><td>1079" + tail)
        assert rows == [["1079"]]
    (_, _, _, _, rows), = tables("<table><tr><th>a</th></tr><tr><td>1 < 2</td></tr></table>")
    assert rows == [["1 < 2"]]


def test_fast_comment_scan_agrees_with_full_read():
    docs = ['<p title="a<!--b">x</p><!--c-->', "a < b <!--c-->", '<script>"<!--"</script><!--d-->',
            "<style>a</style  ><!--e-->", "<SCRIPT>x<!--y--></SCRIPT><!--z-->", "<!-- open"]
    for doc in docs:
        assert read_page(doc, stats=(), tables=False)[1] == read_page(doc)[1]


def test_comment_first_returns_the_marked_comment_only():
    doc = ('<table><tr><th>Date</th></tr><tr><td>v</td></tr></table>'
           '<!-- x --><!-- <table id="matchlogs_for"><tr><th>Date</th></tr><tr><td>c</td></tr></table> -->')
    tables_, comments, _ = read_page(doc, stats=(), comment_markers=('id="matchlogs_for"',),
                                     comment_first=True)
    assert [(t[0], t[1], t[2]) for t in tables_] == [(1, 0, "matchlogs_for")]
    assert comments == read_page(doc)[1]


def test_unclosed_caption_ends_at_the_first_row():
    (_, _, _, header, rows), = tables("<table><caption>Scores<tr><th>a</th></tr><tr><td>1</td></tr></table>")
    assert header == [["a"]] and rows == [["1"]]


def test_hidden_element_ends_with_its_cell():
    html = ("<table><tr><td>a<span style='display:none'>x<td>b</td></tr>"
            "<tr><td>c<table style='display:none'><tr><td>y</table></td><td>d</table>")
    assert tables(html)[0][4] == [["a", "b"], ["c", "d"]]


def test_apostrophe_in_an_unquoted_value():
    html = "<table><tr><td title=Anne's>a</td><td title='>'>b</td></tr><tr><td>c<td>d</table>"
    assert tables(html)[0][4] == [["a", "b"], ["c", "d"]]


def test_hidden_link_keeps_its_text():
    html = ("<table><tr><td data-stat='team'><div style='display:none'>"
            "<a href='/squads/0a1b2c3d/'>Made Up Town</a></div></td></tr></table>")
    assert "Made Up Town" in str(cells(html))


def test_nested_cells_come_in_document_order_with_all_their_links():
    html = ("<table><tr><td data-stat='team'>x<table><tr><td><a href='1'>a</a></td>"
            "<td data-stat='team'><a href='2'>b</a></td></tr></table></td></tr></table>")
    assert cells(html) == [(None, "team", "td", 0, 0, [("1", "a"), ("2", "b")]), (None, "team", "td", 1, 0, [("2", "b")])]


def test_cells_know_their_row():
    row = "<tr{}><td data-stat='player'><a href='{}'>n</a></td></tr>"
    html = ("<!-- a --><table><thead><tr><th data-stat='player'>Player</th></tr></thead><tfoot>" + row.format("", 9)
            + "</tfoot>" + row.format("", 1) + row.format(" style='display:none'", 2) + row.format("", 3) + "</table>")
    commented = "<!--<table></table>" + html.replace("<!-- a -->", "") + "-->"
    for doc, comment in ((html, None), (commented, 0)):
        assert [(c[0], c[3], c[4], [a[0] for a in c[5]]) for c in cells(doc)] == [
            (comment, None, None, []), (comment, 0, 2, ["9"]), (comment, 0, 0, ["1"]), (comment, None, None, ["2"]),
            (comment, 0, 1, ["3"])]
    assert [t[5] for t in read_page(html + commented)[0]] == [1, 1]


def test_comments_end_at_their_closing_mark_only():
    for doc, bodies in (("<!-- a --!> b -->c", [" a --!> b "]), ("<!--> a --><!---->", ["> a ", ""]), ("<!--a--", ["a--"])):
        assert read_page(doc)[1] == read_page(doc, stats=(), tables=False)[1] == bodies


def test_endless_spans_are_refused():
    import pytest

    with pytest.raises(ValueError, match="spans cover 3000000 cells"):
        read_page("<table><tr><td colspan=3000000>a</td></tr></table>")


def test_comment_marker_inside_an_attribute():
    from pitchtables.functions.html_reader import _comment_bodies

    assert _comment_bodies('<p title="a>b<!--c-->">x < y<!--d--><script>"<!--e-->"</script><b a=\'1\'><!--f') == ["d", "f"]
