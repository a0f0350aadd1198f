"""A small DOM built with the standard library's html.parser.

Used by the tests as an independent way to read pages, to check the
regular-expression extraction against a real parser.
"""

from __future__ import annotations

from html.parser import HTMLParser

_VOID = {"br", "img", "input", "meta", "link", "hr", "source", "area", "base", "col", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def iter(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.iter()

    def text(self):
        out = []
        for c in self.children:
            out.append(c.text() if isinstance(c, Node) else c)
        return "".join(out)

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def find(self, tag=None, cls=None, pred=None):
        for n in self.iter():
            if (tag is None or n.tag == tag) and (cls is None or cls in n.classes()) and (pred is None or pred(n)):
                return n
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root
        self.skip = 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
            return
        n = Node(tag, attrs, self.cur)
        self.cur.children.append(n)
        if tag not in _VOID:
            self.cur = n

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip -= 1
            return
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if not self.skip:
            self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


_WS = "".join(chr(c) for c in [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def strip(s: str | None) -> str | None:
    return None if s is None else s.strip(_WS)


def review_items(html: str):
    root = parse(html)
    out = []
    for pos, li in enumerate(n for n in root.iter() if n.tag == "li" and "id" in n.attrs):
        def field(tag, cls):
            e = li.find(tag, cls)
            return None if e is None else strip(e.text())
        out.append((pos, li.attrs["id"], field("p", "desc_txt"), field("div", "ratings"), field("span", "txt_date")))
    return out


def search_results(html: str, origin: str):
    root = parse(html)
    ul = root.find("ul", "list_searchresult")
    if ul is None:
        return []
    out = []
    for pos, li in enumerate(n for n in ul.iter() if n.tag == "li"):
        anchor = None
        for holder in (n for n in li.iter() if "tit_item" in n.classes()):
            anchor = holder.find("a", "link_tit")
            if anchor is not None:
                break
        if anchor is None:
            out.append((pos, "No movie title", None))
        else:
            href = anchor.attrs.get("href")
            out.append((pos, strip(anchor.text()), None if href is None else origin + href))
    return out


def detail_facts(html: str, labels):
    root = parse(html)
    h3 = root.find("h3", "tit_movie")
    span = None if h3 is None else h3.find("span", "txt_tit")
    title = None if span is None else strip(span.text())
    nodes = list(root.iter())
    values = []
    for label in labels:
        value = None
        for i, n in enumerate(nodes):
            if n.tag == "dt" and n.text() == label:
                dd = next((m for m in nodes[i + 1:] if m.tag == "dd"), None)
                value = None if dd is None else strip(dd.text())
                break
        values.append(value)
    return title, values
