"""A tiny DOM over the standard library's HTML parser, for checking parsers.

It is an independent second reading of the page markup: element offsets,
text content and class / attribute lookups.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "input", "hr", "source", "area", "base", "col", "embed", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent, start):
        self.tag, self.attrs, self.parent, self.start = tag, dict(attrs), parent, start
        self.children, self.end = [], None

    @property
    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        out = []
        for c in self.children:
            out.append(c if isinstance(c, str) else c.text())
        return "".join(out)

    def find_all(self, tag=None, cls=None, **attrs):
        res = []
        for c in self.children:
            if isinstance(c, str):
                continue
            if (tag is None or c.tag == tag) and (cls is None or cls in c.classes) and all(
                    c.attrs.get(k.replace("_", "-")) == v for k, v in attrs.items()):
                res.append(c)
            res.extend(c.find_all(tag, cls, **attrs))
        return res

    def find(self, tag=None, cls=None, **attrs):
        r = self.find_all(tag, cls, **attrs)
        return r[0] if r else None

    def elements(self):
        return [c for c in self.children if not isinstance(c, str)]


class _Builder(HTMLParser):
    def __init__(self, src):
        super().__init__(convert_charrefs=True)
        self.src = src
        self.lines = [0]
        for line in src.splitlines(keepends=True):
            self.lines.append(self.lines[-1] + len(line))
        self.root = Node("#root", [], None, 0)
        self.cur = self.root

    def _off(self):
        line, col = self.getpos()
        return self.lines[line - 1] + col

    def handle_starttag(self, tag, attrs):
        n = Node(tag, attrs, self.cur, self._off())
        self.cur.children.append(n)
        if tag in VOID:
            n.end = self._off() + len(self.get_starttag_text())
        else:
            self.cur = n

    def handle_endtag(self, tag):
        node = self.cur
        while node is not None and node.tag != tag:
            node = node.parent
        if node is None:
            return
        off = self._off()
        node.end = self.src.index(">", off) + 1
        self.cur = node.parent

    def handle_data(self, data):
        if self.cur.tag not in ("script", "style"):
            self.cur.children.append(data)


def parse(src: str) -> Node:
    b = _Builder(src)
    b.feed(src)
    b.close()
    return b.root
