"""Per-page HTML reader: the one piece of Python that runs inside Spark tasks.

Spark has no HTML parser (``xpath`` rejects ordinary, unclosed HTML), so each
page is tokenised here in a single regex-driven pass and reduced to plain
facts: the tables with their header levels and cell texts, the comment
bodies, and the ``data-stat`` cells with their anchors.  Every rule that
picks, cleans, joins or aggregates those facts is a Spark expression in the
operators package; this module only reads markup.

Table reading follows the usual browser/pandas conventions:

* tables in document order; ``<script>``/``<style>`` content is text, never
  markup; tables inside an element with inline ``display:none`` are skipped,
  as are tables without any text;
* the header is the ``<thead>`` rows, else the leading rows made only of
  ``<th>``; wholly blank header rows are dropped;
* ``<tfoot>`` rows follow the body; ``colspan``/``rowspan`` copy the text
  into every covered cell (a non-numeric span counts as 1); short rows are
  padded with ``None``; a table whose spans cover more than ``MAX_CELLS`` cells
  makes its page unreadable, before anything is laid out;
* cell text is all descendant text with entities decoded, ``<br>`` as a line
  break, each run of white space made one space, and trimmed;
* ``td``/``tr``/sections close implicitly; an unterminated table ends at the
  end of the page; a nested table keeps its own rows; a tag cut off by the
  end of the page is dropped.

Comments end at the next ``-->`` and are returned in document order; a comment
left open runs to the end of the page.  Comments that hold markup are read again with the same rules,
and their tables and cells carry the comment's position.
"""

from __future__ import annotations

import re
from html import unescape

# Cells that one table may cover with its spans.
MAX_CELLS = 2_000_000

# data-stat values whose cells are reported with their anchors.
DEFAULT_CELL_STATS = ("team", "opponent", "player")

# What stands in a tag behind its name; a quote opens a value only right after "=".
_INSIDE = r"(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|(?![\"'])))*+"
_TAG = re.compile(r"<(/?)([A-Za-z][^\t\n\f\r />]*+)(" + _INSIDE + ")>")
_ATTR = re.compile(
    r"([^\t\n\f\r /=>][^\t\n\f\r /=>]*)"
    r"(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\t\n\f\r >]+)))?")
_RAW_END = {t: re.compile(r"</%s[\t\n\f\r />]" % t, re.I) for t in ("script", "style")}
_SECTIONS = frozenset(("thead", "tbody", "tfoot"))
_RAW_START = re.compile(r"<(script|style)[\t\n\f\r />]", re.I)
# Text and whole tags up to the next comment, script or style.
_PLAIN = re.compile(r"(?:[^<]++|<(?!!--|/?[A-Za-z])|<(?!(?:script|style)[\t\n\f\r />])/?[A-Za-z]" + _INSIDE + ">)*+", re.I)
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
_WANTS_ATTRS = frozenset(("table", "td", "th", "a"))
_CLOSES_CAPTION = frozenset(("tr", "td", "th", "thead", "tbody", "tfoot", "col", "colgroup"))


def _attrs(raw: str) -> dict:
    out = {}
    for m in _ATTR.finditer(raw):
        name = m.group(1).lower()
        if name in out:
            continue
        value = m.group(2)
        if value is None:
            value = m.group(3)
        if value is None:
            value = m.group(4) or ""
        out[name] = unescape(value) if "&" in value else value
    return out


def _span(value) -> int:
    try:
        n = int(str(value).strip())
    except (TypeError, ValueError):
        return 1
    return n if n >= 1 else 1


def _hidden(attrs: dict) -> bool:
    style = attrs.get("style")
    return bool(style) and "display:none" in style.replace(" ", "")


class Cell:
    """A ``data-stat`` cell that a job asked for, with the links in it and its place in a table.

    ``table_pos`` and ``row_pos`` name the row that the cell starts in, among the tables and rows
    that are returned; they are None for header cells and where no tables are read.
    """

    __slots__ = ("stat", "tag", "in_table", "table_id", "anchors", "table_pos", "row_pos")

    def __init__(self, stat, tag, in_table, table_id):
        self.stat, self.tag, self.in_table, self.table_id = stat, tag, in_table, table_id
        self.anchors = []
        self.table_pos = self.row_pos = None


# A cell is [text parts, colspan, rowspan, is_th, hidden, Cell or None, hidden elements around it];
# a row is [section, hidden, cells, its Cells].
class _Table:
    __slots__ = ("seq", "table_id", "hidden", "section", "row", "cell", "rows",
                 "in_caption", "pseudo", "around", "before")

    def __init__(self, seq, table_id, hidden, pseudo=False, around=0, before=0):
        self.seq = seq
        self.table_id = table_id
        self.hidden = hidden
        self.pseudo = pseudo
        self.section = None
        self.row = None
        self.cell = None
        self.rows = []
        self.in_caption = False
        self.around = around    # hidden elements open where the table starts
        self.before = before    # comments in front of the table


def _expand(rows):
    """Lay out one section's rows on a grid, copying spanned text."""
    out = []
    carried = {}  # column -> [text, rows still to fill]

    def take(line, col):
        text, left = carried[col]
        line.append(text)
        if left > 1:
            carried[col][1] = left - 1
        else:
            del carried[col]

    for cells in rows:
        line = []
        col = 0
        for text, colspan, rowspan in cells:
            while col in carried:
                take(line, col)
                col += 1
            for _ in range(colspan):
                line.append(text)
                if rowspan > 1:
                    carried[col] = [text, rowspan - 1]
                col += 1
        while carried and max(carried) >= col:
            if col in carried:
                take(line, col)
            else:
                line.append(None)
            col += 1
        out.append(line)
    while carried:
        line = []
        for col in range(max(carried) + 1):
            if col in carried:
                take(line, col)
            else:
                line.append(None)
        out.append(line)
    return out


def _finish_table(table):
    """Turn a closed table into (header columns, rows, Cells), or None when skipped."""
    covered = sum(cs * rs for row in table.rows for _, cs, rs in row[2])
    if covered > MAX_CELLS:
        raise ValueError(f"spans cover {covered} cells of one table")
    head, body, foot = [], [], []
    for section, hidden, cells, all_th, own in table.rows:
        if hidden:
            continue
        if section == "thead":
            head.append((cells, all_th, own))
        elif section == "tfoot":
            foot.append((cells, all_th, own))
        else:
            body.append((cells, all_th, own))
    if not head:
        while body and body[0][1]:
            head.append(body.pop(0))
    header = _expand([c for c, _, _ in head])
    rows = _expand([c for c, _, _ in body])
    placed = []
    for start, part in ((0, body), (len(rows), foot)):
        for i, (_, _, own) in enumerate(part, start):
            for cell in own:
                cell.row_pos = i
                placed.append(cell)
    rows += _expand([c for c, _, _ in foot])
    header = [r for r in header if any(r)]
    width = max((len(r) for r in header + rows), default=0)
    if width == 0 or not any(any(r) for r in header + rows):
        return None
    header = [r + [None] * (width - len(r)) for r in header]
    rows = [r + [None] * (width - len(r)) for r in rows]
    columns = [[r[j] for r in header] for j in range(width)]
    return columns, rows, placed


class _Reader:
    def __init__(self, stats, keep_tables=True):
        self.stats = stats
        self.keep_tables = keep_tables
        self.comments = []
        self.tables = []        # (seq, comments before, table_id, columns, rows, Cells)
        self.cells = []         # Cells in document order
        self.stack = [_Table(-1, None, False, pseudo=True)]
        self.seq = 0
        self.hidden = []        # [tag, nesting] of open display:none elements
        self.anchor = None      # [href, [text nodes], tag number of last text, Cells around it]
        self.tagno = 0

    # --- structure ------------------------------------------------------
    def close_anchor(self):
        if self.anchor is not None:
            href, nodes, _, around = self.anchor
            link = (href, "".join(n.strip() for n in nodes))
            for cell in around:
                cell.anchors.append(link)
            self.anchor = None

    def close_cell(self, table):
        cell = table.cell
        if cell is None:
            return
        if table is self.stack[-1]:
            self.close_anchor()
        table.cell = None
        del self.hidden[cell[6]:]   # hidden elements end with the cell they were opened in
        if self.keep_tables and not cell[4] and table.row is not None and not table.pseudo:
            text = " ".join("".join(cell[0]).split()) if cell[0] else ""
            table.row[2].append((text, cell[1], cell[2], cell[3]))

    def close_row(self, table):
        self.close_cell(table)
        row = table.row
        if row is not None:
            table.row = None
            if not table.pseudo:
                cells = row[2]
                all_th = all(c[3] for c in cells)
                table.rows.append(
                    (row[0], row[1], [(t, cs, rs) for t, cs, rs, _ in cells], all_th, row[3]))

    def close_table(self):
        table = self.stack.pop()
        self.close_row(table)
        del self.hidden[table.around:]
        if not table.hidden and self.keep_tables:
            done = _finish_table(table)
            if done is not None:
                self.tables.append((table.seq, table.before, table.table_id) + done)

    def placed_tables(self, comment_pos=None):
        """Tables in document order, as read_page returns them; their Cells learn their place."""
        out = []
        for pos, (_, before, table_id, columns, rows, own) in enumerate(sorted(self.tables, key=lambda t: t[0])):
            for cell in own:
                cell.table_pos = pos
            out.append((comment_pos, pos, table_id, columns, rows, before if comment_pos is None else comment_pos))
        return out

    # --- events -----------------------------------------------------------
    def start(self, tag, raw):
        self.tagno += 1
        attrs = _attrs(raw) if raw and (tag in _WANTS_ATTRS or "display" in raw) else {}
        hidden = _hidden(attrs) if attrs else False
        table = self.stack[-1]
        if table.in_caption and tag in _CLOSES_CAPTION:
            table.in_caption = False   # a row, cell or section closes an open caption
        if tag == "td" or tag == "th":
            self.close_cell(table)
            if table.row is None:
                table.row = [table.section, False, [], []]
            stat = attrs.get("data-stat")
            asked = None
            if stat in self.stats:
                asked = Cell(stat, tag, not table.pseudo, table.table_id)
                self.cells.append(asked)
                table.row[3].append(asked)
            colspan = attrs.get("colspan")
            rowspan = attrs.get("rowspan")
            table.cell = [
                [], 1 if colspan is None else _span(colspan),
                1 if rowspan is None else _span(rowspan), tag == "th",
                hidden, asked, len(self.hidden)]
        elif tag == "tr":
            self.close_row(table)
            table.row = [table.section, hidden, [], []]
        elif tag == "table":
            self.close_anchor()
            covered = hidden or bool(self.hidden) or any(
                t.hidden for t in self.stack if not t.pseudo)
            self.stack.append(_Table(self.seq, attrs.get("id"), covered, around=len(self.hidden),
                                     before=len(self.comments)))
            self.seq += 1
        elif tag in _SECTIONS:
            self.close_row(table)
            table.section = tag
        elif tag == "caption":
            self.close_row(table)
            table.in_caption = True
        elif tag == "br":
            self.text("\n", anchor=False)
        else:
            if tag == "a":
                self.close_anchor()
                around = [t.cell[5] for t in self.stack if t.cell is not None and t.cell[5] is not None]
                if around:
                    self.anchor = [attrs.get("href"), [], -1, around]
            if hidden and tag not in _VOID:
                self.hidden.append([tag, 1])
            elif self.hidden and self.hidden[-1][0] == tag:
                self.hidden[-1][1] += 1

    def end(self, tag):
        self.tagno += 1
        table = self.stack[-1]
        if table.in_caption and tag in _CLOSES_CAPTION:
            table.in_caption = False   # a row, cell or section closes an open caption
        if tag == "td" or tag == "th":
            self.close_cell(table)
        elif tag == "tr":
            self.close_row(table)
        elif tag == "table":
            if len(self.stack) > 1:
                self.close_table()
        elif tag in _SECTIONS:
            self.close_row(table)
            table.section = None
        elif tag == "caption":
            table.in_caption = False
        elif tag == "a":
            self.close_anchor()
        if self.hidden and self.hidden[-1][0] == tag:
            self.hidden[-1][1] -= 1
            if self.hidden[-1][1] == 0:
                self.hidden.pop()

    def text(self, data, anchor=True):
        if not self.hidden:
            for table in reversed(self.stack):
                if table.cell is not None and not table.in_caption:
                    table.cell[0].append(data)
                if table.hidden:
                    break   # nothing of a hidden table shows in the cell around it
        if anchor and self.anchor is not None:
            nodes = self.anchor[1]
            if nodes and self.anchor[2] == self.tagno:
                nodes[-1] += data
            else:
                nodes.append(data)
            self.anchor[2] = self.tagno

    # --- tokenizer --------------------------------------------------------
    def feed(self, doc: str):
        n = len(doc)
        pos = 0
        find = doc.find
        startswith = doc.startswith
        tag_match = _TAG.match
        while pos < n:
            lt = find("<", pos)
            if lt < 0:
                chunk = doc[pos:]
                self.text(unescape(chunk) if "&" in chunk else chunk)
                break
            if lt > pos:
                chunk = doc[pos:lt]
                self.text(unescape(chunk) if "&" in chunk else chunk)
            if startswith("<!--", lt):
                end = find("-->", lt + 4)
                body_end, pos = (end, end + 3) if end >= 0 else (n, n)
                self.comments.append(doc[lt + 4:body_end])
                continue
            m = tag_match(doc, lt)
            if m is not None:
                pos = m.end()
                name = m.group(2).lower()
                if m.group(1):
                    self.end(name)
                    continue
                self.start(name, m.group(3).strip())
                if name in _RAW_END:
                    close = _RAW_END[name].search(doc, pos)
                    if close is None:
                        break
                    gt = find(">", close.end() - 1)
                    pos = n if gt < 0 else gt + 1
                    self.end(name)
                continue
            nxt = doc[lt + 1:lt + 2]
            after = doc[lt + 2:lt + 3]
            if not nxt or nxt.isalpha() or (nxt == "/" and (not after or after.isalpha())):
                break   # a tag cut off by the end of the page
            if nxt in ("!", "?", "/"):
                gt = find(">", lt)
                pos = n if gt < 0 else gt + 1
                continue
            self.text("<")
            pos = lt + 1

    def finish(self):
        while len(self.stack) > 1:
            self.close_table()
        self.close_row(self.stack[0])


def _comment_bodies(doc: str) -> list[str]:
    """Comment bodies in document order, skipping script and style content."""
    out = []
    pos = 0
    n = len(doc)
    while True:
        lt = _PLAIN.match(doc, pos).end()
        raw = _RAW_START.match(doc, lt)
        if raw:
            close = _RAW_END[raw.group(1).lower()].search(doc, raw.end() - 1)
            if close is None:
                return out
            gt = doc.find(">", close.end() - 1)
            pos = n if gt < 0 else gt + 1
            continue
        if not doc.startswith("<!--", lt):
            return out   # the end, or a tag cut off by it
        end = doc.find("-->", lt + 4)
        body_end, pos = (end, end + 3) if end >= 0 else (n, n)
        out.append(doc[lt + 4:body_end])


def _marked_comment_tables(html: str, markers):
    """Tables of the first comment holding a marker and a table, with all comments.

    Returns None when no such comment exists.
    """
    comments = _comment_bodies(html)
    for cpos, text in enumerate(comments):
        if "<" not in text or not any(m in text for m in markers):
            continue
        inner = _Reader(frozenset(), True)
        inner.feed(text)
        inner.finish()
        if inner.tables:
            return inner.placed_tables(cpos), comments
    return None


def read_page(html: str, stats=DEFAULT_CELL_STATS, read_comments=True, comment_markers=None,
              tables=True, comment_first=False, visible=True):
    """Read one page.

    Returns ``(tables, comments, cells)``: ``tables`` is a list of
    ``(comment_pos, table_pos, table_id, header_columns, rows, before)``, visible
    tables first and then each comment's tables, where ``before`` is the number of
    comments in front of the table; ``comments`` lists comment bodies; ``cells``
    is a list of ``(comment_pos, Cell)`` in the order in which cells open. A link
    belongs to every asked-for cell around it, also from inside a nested table.

    ``comment_markers`` limits re-reading to comments containing one of the
    given substrings (all comments holding markup when ``None``); a job that
    only needs one commented table then skips the others' cells entirely.
    ``tables=False`` reads only comments and cells.

    ``comment_first`` serves jobs that locate a table by an exact comment id,
    where a commented table always wins over visible ones: when a comment
    holding one of ``comment_markers`` yields a table, only that comment's
    tables are returned (with every comment) and the visible page is not
    read; otherwise the page is read in full.  ``visible=False`` (with
    ``comment_first``) never reads the visible page: only the marked
    comment's tables can come back.
    """
    if comment_first and comment_markers and tables:
        found = _marked_comment_tables(html, comment_markers)
        if found is not None:
            return found[0], found[1], []
        if not visible:
            return [], _comment_bodies(html), []
    if not tables and not stats:
        return [], _comment_bodies(html), []   # only the comments are wanted
    stats = frozenset(stats)
    keep_tables = tables
    page = _Reader(stats, keep_tables)
    page.feed(html)
    page.finish()
    tables = page.placed_tables()
    cells = [(None, c) for c in page.cells]
    if read_comments:
        for cpos, text in enumerate(page.comments):
            if "<" not in text:
                continue
            low = text.lower()
            if "<table" not in low and "data-stat" not in low:
                continue
            if comment_markers is not None and not any(m in text for m in comment_markers):
                continue
            inner = _Reader(stats, keep_tables)
            inner.feed(text)
            inner.finish()
            tables += inner.placed_tables(cpos)
            cells += [(cpos, c) for c in inner.cells]
    return tables, page.comments, cells
