"""Labelled example pages: common page layouts, filled with made-up sentences.

A page is put together from parts as sites of many kinds write them, each in its own
markup. Since every part is known, so is the main text. The layouts come from a seeded
random generator, so a given number of pages is always the same.
"""

from __future__ import annotations

import random

#: Names by which sites mark the parts of a page, as classes or ids.
NAMES = {
    "main": "content post-content entry-content article-body story-text post article main-text body-copy page-content prose",
    "menu": "menu nav navbar main-menu breadcrumbs breadcrumb top-links site-nav pagination tabs toc",
    "header": "header masthead site-header topbar banner branding logo",
    "footer": "footer site-footer bottom copyright legal colophon imprint",
    "sidebar": "sidebar side widget widget-area related related-posts most-read recommended secondary right-column tags",
    "notice": "notice cookie-notice cookie-banner consent alert gdpr popup modal paywall subscribe-notice",
    "advert": "ad ads advert advertisement sponsored promo ad-slot banner-ad adsbygoogle sponsor",
    "form": "form search newsletter signup login subscribe contact-form",
    "comments": "comments comment-list reader-comments responses discussion comment disqus replies",
    "share": "share social social-share meta byline author-box post-meta",
}
#: Elements that HTML has for the part, besides a plain div.
ELEMENTS = {"main": "article main section", "menu": "nav", "header": "header", "footer": "footer", "sidebar": "aside",
            "notice": "dialog", "advert": "aside", "form": "form", "comments": "section", "share": "div"}


class _Page:
    """Builds one page and keeps the lines of its main text."""

    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.lines: list[str] = []
        self.wide = rng.random() < 0.15  # texts of this page carry stray signs

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        out = ["".join(rng.choices("aeioubcdfghklmnprstvwzéäß", k=rng.randint(1, 10))) for _ in range(rng.randint(low, high))]
        if self.wide:
            out = [w + rng.choice(["", "***", "###", "&&", "%", "123", " |", " ©"]) for w in out]
        return " ".join(out).capitalize()

    def prose(self) -> str:
        rng = self.rng
        sentences = [self.words(1, 24) + rng.choice("......?!,:") for _ in range(rng.choice([1, 1, 2, 4, 8]))]
        return " ".join(sentences)

    def escaped(self, text: str) -> str:
        return text.replace("&", "&amp;").replace("é", self.rng.choice(["é", "&eacute;"]))

    def wrap(self, part: str, inner: str) -> str:
        """The part in an element of its own, a named div, or both."""
        rng = self.rng
        element = rng.choice(ELEMENTS[part].split())
        name = rng.choice(NAMES[part].split())
        marks = rng.choice([f' class="{name}"', f' id="{name}"', f' class="{rng.choice(["box", "row", "wrap", "col"])} {name}"'])
        style = rng.random()
        if style < 0.4 and (part == "main" or element not in ("section", "div")):
            return f"<{element}>{inner}</{element}>"
        if style < 0.6:
            return f"<{element}{marks}>{inner}</{element}>"
        return f"<div{marks}>{inner}</div>"

    def links(self, low: int, high: int) -> str:
        rng = self.rng
        items = [f'<a href="/{i}">{self.escaped(self.words(1, 4))}</a>' for i in range(rng.randint(low, high))]
        kind = rng.choice(["ul", "ul", "p", "span"])
        return "<ul>" + "".join(f"<li>{x}</li>" for x in items) + "</ul>" if kind == "ul" else f"<{kind}>{' | '.join(items)}</{kind}>"

    def other(self, part: str) -> str:
        """A part that doesn't belong to the main text, often with whole sentences in it."""
        rng = self.rng
        text = self.escaped(self.prose())
        if part == "menu":
            inner = self.links(2, 9)
        elif part == "header":
            inner = f"<a href='/'>{self.escaped(self.words(1, 3))}</a>" + (f"<p>{text}</p>" if rng.random() < 0.4 else "")
        elif part == "footer":
            inner = rng.choice([f"&copy; 2020 {text}", f"<p>&copy; {self.words(1, 2)}</p><p>{text}</p>", text, self.links(2, 6)])
        elif part == "sidebar":
            inner = f"<h3>{self.escaped(self.words(1, 4))}</h3>" + rng.choice([self.links(2, 6), f"<p>{text}</p>"])
        elif part == "form":
            inner = f"<label>{self.escaped(self.words(1, 4))}</label><input name=q><button>{self.words(1, 2)}</button>"
            inner += f"<p>{text}</p>" if rng.random() < 0.4 else ""
        elif part == "comments":
            inner = f"<h3>{self.words(1, 3)}</h3>" if rng.random() < 0.6 else ""
            for _ in range(rng.randint(1, 5)):
                tag = rng.choice(["div", "li", "article"])
                body = self.escaped(self.prose())
                inner += f"<{tag} class='comment'><b>{self.words(1, 2)}</b><p>{body}</p></{tag}>" if rng.random() < 0.6 else f"<p>{body}</p>"
        else:
            inner = rng.choice([text, f"<p>{text}</p>", f"<p>{text}</p><a href='/x'>{self.words(1, 3)}</a>"])
        return self.wrap(part, inner)

    def main(self) -> str:
        """The article; some parts of other kinds may stand between its paragraphs or after them."""
        rng = self.rng
        out = []
        for i in range(rng.choice([1, 2, 4, 8, 16])):
            kind = "h1" if i == 0 and rng.random() < 0.8 else rng.choice(["p"] * 8 + ["h2", "li", "blockquote", "pre", "td", "div"])
            line = self.words(1, 9) + rng.choice(["", "", "."]) if kind in ("h1", "h2") else self.prose()
            self.lines.append(line)
            text = self.escaped(line)
            if kind == "p" and rng.random() < 0.3:
                first, _, rest = text.partition(" ")
                text = rng.choice([f"<b>{text}<br>", f"<a href='/y'>{first}</a> {rest}", f"{first}\n  <i>{rest}</i>"])
            around = {"li": ("<ul>", "</ul>"), "td": ("<table><tr>", "</tr></table>")}.get(kind, ("", ""))
            closed = "" if kind == "p" and rng.random() < 0.2 else f"</{kind}>"
            out.append(f"{around[0]}<{kind}>{text}{closed}{around[1]}")
            if rng.random() < 0.06:
                out.append(self.other(rng.choice(["advert", "sidebar", "form", "share", "notice", "menu"])))
        if rng.random() < 0.3:
            out.append(self.other(rng.choice(["share", "comments", "footer", "sidebar"])))
        return self.wrap("main", "".join(out))

    def html(self) -> str:
        rng = self.rng
        before = [p for p in ("notice", "header", "menu", "advert", "form", "sidebar") if rng.random() < 0.45]
        after = [p for p in ("share", "comments", "sidebar", "advert", "form", "notice", "footer") if rng.random() < 0.45]
        body = [*map(self.other, before), self.main(), *map(self.other, after)]
        inner = "\n".join(body) if rng.random() < 0.5 else "".join(body)
        if rng.random() < 0.3:
            inner = f'<div class="{rng.choice(["container", "wrapper", "page", "layout"])}">{inner}</div>'
        return (f"<!DOCTYPE html><html><head><title>{self.words(2, 6)}</title><style>p{{margin:0}}</style></head>"
                f"<body><script>var x = '<p>';</script>{inner}</body></html>")


def labelled_pages(count: int = 1500, seed: int = 5) -> list[tuple[str, str]]:
    """``count`` example pages, each with its main text, one line for each block."""
    rng = random.Random(seed)
    out = []
    for _ in range(count):
        page = _Page(rng)
        html = page.html()
        out.append((html, "\n".join(page.lines)))
    return out
