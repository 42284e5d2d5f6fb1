"""Field extraction from stored listing detail pages (standard-library HTML parser).

Regular expressions cannot follow nested ``div``s, so pages are parsed with
``html.parser`` inside ``mapInPandas``: one Arrow batch of pages per call.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd

from rentlens.session import ship_by_value

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}


class DetailFields(HTMLParser):
    """Collects the ``li`` texts of the first ``ul.<list_class>`` and the text of the
    first ``div`` child of the first ``div.<summary_class>``."""

    def __init__(self, list_class: str, summary_class: str):
        super().__init__(convert_charrefs=True)
        self.list_class, self.summary_class = list_class, summary_class
        self.stack: list[str] = []
        self.features: list[str] | None = None
        self.ul_depth = None          # depth of the target list while it is open
        self.list_done = False
        self.li_depth = None
        self.li_text: list[str] = []
        self.summary_div_depth = None  # depth of the summary container while open
        self.summary_done = False
        self.text_depth = None         # depth of the summary's first div child while open
        self.summary_text: list[str] | None = None

    @staticmethod
    def _has_class(attrs, name: str) -> bool:
        for key, value in attrs:
            if key == "class" and value and name in value.split():
                return True
        return False

    def handle_starttag(self, tag, attrs):
        if tag in VOID:
            return
        if tag == "li":
            self._close_open_item()
        depth = len(self.stack)
        if tag == "ul" and not self.list_done and self.ul_depth is None and self._has_class(attrs, self.list_class):
            self.ul_depth = depth
            self.features = []
        elif tag == "li" and self.ul_depth is not None and self.li_depth is None and depth == self.ul_depth + 1:
            self.li_depth = depth
            self.li_text = []
        if tag == "div" and not self.summary_done:
            if self.summary_div_depth is None and self._has_class(attrs, self.summary_class):
                self.summary_div_depth = depth
            elif (self.summary_div_depth is not None and self.text_depth is None
                  and depth == self.summary_div_depth + 1):
                self.text_depth = depth
                self.summary_text = []
        self.stack.append(tag)

    def _close_open_item(self):
        """A new ``li`` ends the one still open in the same list."""
        for open_tag in reversed(self.stack):
            if open_tag in ("ul", "ol"):
                return
            if open_tag == "li":
                self.handle_endtag("li")
                return

    def handle_startendtag(self, tag, attrs):
        pass

    def handle_endtag(self, tag):
        if tag in VOID or tag not in self.stack:
            return
        while self.stack:
            top = self.stack.pop()
            depth = len(self.stack)
            if self.li_depth is not None and depth == self.li_depth:
                self.features.append("".join(self.li_text))
                self.li_depth = None
            if self.ul_depth is not None and depth == self.ul_depth:
                self.ul_depth = None
                self.list_done = True
            if self.text_depth is not None and depth == self.text_depth:
                self.text_depth = None
                self.summary_done = True
            if self.summary_div_depth is not None and depth == self.summary_div_depth:
                self.summary_div_depth = None
                self.summary_done = True
            if top == tag:
                break

    def handle_data(self, data):
        if self.li_depth is not None:
            self.li_text.append(data)
        if self.text_depth is not None:
            self.summary_text.append(data)

    def result(self):
        self.close()
        if self.li_depth is not None:
            self.features.append("".join(self.li_text))
        summary = "".join(self.summary_text) if self.summary_text is not None else None
        return self.features, summary


def parse_detail(html: str | None, list_class: str, summary_class: str):
    if html is None:
        return None, None
    parser = DetailFields(list_class, summary_class)
    parser.feed(html)
    return parser.result()


def detail_batches(list_class: str, summary_class: str):
    """A ``mapInPandas`` function adding ``feature_list`` and ``summary`` to page batches."""
    def run(batches):
        for pdf in batches:
            parsed = [parse_detail(h, list_class, summary_class) for h in pdf["html"]]
            out = pdf.drop(columns=["html"]).copy()
            out["feature_list"] = pd.Series([p[0] for p in parsed], dtype="object")
            out["summary"] = pd.Series([p[1] for p in parsed], dtype="object")
            yield out
    return run


ship_by_value(sys.modules[__name__])
