"""Labelled pages to learn from: layouts as they are common on the web, filled with words.

Each page is an article among menus, notices, adverts, forms and comments.  What
surrounds the article is marked by elements, by class names or not at all, so a
model learns to do with whatever a page offers.  The words mean nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

PAGES = 800
SEED = 7

_WORDS = (
    "harbour the of and vessel in crane to berth a cargo was port for ship on late with early storm by tide as quay from lantern "
    "is wharf at mast or rope it pilot an anchor are bridge this channel that signal had customs not sailor his beacon"
).split()


class _Page:
    """One page in the making: its HTML and the lines of its main text."""

    def __init__(self, draw: Random):
        self.draw, self.main = draw, []

    def words(self, low: int, high: int) -> str:
        # A number keeps texts apart, so that a line of the article never equals one outside it.
        found = self.draw.choices(_WORDS, k=self.draw.randint(low, high))
        found[self.draw.randrange(len(found))] += str(self.draw.randrange(10**6))
        return " ".join(found).capitalize()

    def sentences(self, most: int) -> str:
        return " ".join(self.words(4, 18) + self.draw.choice("...!?") for _ in range(self.draw.randint(1, most)))

    def kept(self, text: str, shown: str | None = None) -> str:
        """A text of the article; ``shown`` is its HTML."""
        self.main.append(text)
        return shown or text

    def links(self, count: int, tag: str = "li") -> str:
        return "".join(f'<{tag}><a href="/{i}">{self.words(1, 3)}</a></{tag}>' for i in range(count))

    def paragraph(self) -> str:
        """A piece of the article: mostly prose, but also short, odd and linked lines."""
        kind, end = self.draw.random(), self.draw.choice(["</p>", "</p>", ""])
        if kind < 0.5:
            return f"<p>{self.kept(self.sentences(6))}{end}"
        if kind < 0.62:
            return f"<p>{self.kept(self.words(1, 5) + self.draw.choice(['.', '', ':']))}{end}"
        if kind < 0.7:
            before, link, after = self.words(2, 9), self.words(1, 4), self.words(2, 9)
            return f'<p>{self.kept(f"{before} {link} {after}.", f"{before} <a href=/x>{link}</a> {after}.")}{end}'
        if kind < 0.76:
            return f"<p>{self.kept(' | '.join(self.words(1, 2) for _ in range(self.draw.randint(3, 12))))}{end}"
        if kind < 0.8:
            return f"<p>{self.kept(f'© {self.words(2, 8)}. All rights reserved.')}{end}"
        if kind < 0.86:
            return "<ul>" + "".join(f"<li>{self.kept(self.words(2, 14))}</li>" for _ in range(self.draw.randint(2, 5))) + "</ul>"
        if kind < 0.92:
            return f"<h2>{self.kept(self.words(2, 7))}</h2>"
        if kind < 0.96:
            tag = self.draw.choice(["blockquote", "pre", "figcaption", "div"])
            return f"<{tag}>{self.kept(self.sentences(2))}</{tag}>"
        cells = "".join(f"<tr><td>{self.kept(self.words(1, 3))}</td><td>{self.kept(self.words(1, 4))}</td></tr>" for _ in range(3))
        return f"<table>{cells}</table>"


def _element(page: _Page, style: str, tag: str, names: str, body: str) -> str:
    """A part of a page, marked in one of three styles: by its element, by a class or id name, or not at all."""
    if style == "bare":
        return f"<div>{body}</div>"
    name = page.draw.choice(names.split())
    attribute = f' {page.draw.choice(["class", "id"])}="{name}"'
    if style == "elements" and tag != "div":
        return f"<{tag}{page.draw.choice(['', attribute])}>{body}</{tag}>"
    return f"<div{attribute}>{body}</div>"


def _menu(page: _Page, style: str) -> str:
    return _element(page, style, "nav", "nav menu navbar main-menu top-nav navigation site-nav breadcrumbs", f"<ul>{page.links(page.draw.randint(3, 9))}</ul>")


def _header(page: _Page, style: str) -> str:
    title = page.draw.choice(["h1", "div", "p", "a"])
    body = f"<{title}>{page.words(1, 4)}</{title}><p>{page.words(3, 8)}</p>"
    return _element(page, style, "header", "header site-header masthead topbar banner logo page-header", body)


def _footer(page: _Page, style: str) -> str:
    body = page.draw.choice([f"&copy; {page.words(2, 12)}.", f"<p>&copy; {page.words(1, 5)}</p><ul>{page.links(4)}</ul>", f"<p>{page.sentences(2)}</p>", f"&copy; {page.sentences(9)}"])
    return _element(page, style, "footer", "footer site-footer page-footer copyright legal contentinfo", body)


def _sidebar(page: _Page, style: str) -> str:
    body = page.draw.choice([f"<h3>{page.words(1, 3)}</h3>", ""]) + page.draw.choice([f"<ul>{page.links(5)}</ul>", f"<p>{page.sentences(2)}</p>", page.links(4, "p")])
    names = "sidebar side widget related popular trending right-sidebar complementary related-posts read-more archive"
    return _element(page, style, "aside", names, body)


def _advert(page: _Page, style: str) -> str:
    body = page.draw.choice([page.sentences(2 if style == "bare" else 9), f"<p>{page.sentences(2)}</p>", f'<a href="/buy">{page.words(3, 12)}</a>'])
    return _element(page, "names" if style == "elements" else style, "div", "ad ads advert advertisement sponsored promo ad-banner sponsor", body)


def _notice(page: _Page, style: str) -> str:
    body = f"<p>{page.sentences(3)}</p><button>OK</button>"
    names = "cookie cookie-notice notice consent gdpr-banner alert popup modal notification privacy-notice warning"
    return _element(page, "names" if style == "elements" else style, "div", names, body)


def _form(page: _Page, style: str) -> str:
    body = f"<label>{page.words(1, 4)}</label><input name=q><p>{page.words(3, 14)}.</p>"
    return f"<form{page.draw.choice(['', ' class=newsletter', ' id=search', ' class=login-form', ' class=signup'])}>{body}</form>"


def _comments(page: _Page, style: str) -> str:
    tag = page.draw.choice(["div", "li", "article"]) if style != "bare" else "div"
    own = "" if style == "bare" else page.draw.choice([' class="comment"', ' class="reply"', ""])
    one = "".join(
        f"<{tag}{own}><{'b' if page.draw.random() < 0.5 else 'p'}>{page.words(1, 2)}</p><p>{page.sentences(4)}</p></{tag}>"
        for _ in range(page.draw.randint(1, 5))
    )
    named = "names" if style == "elements" else style
    return _element(page, named, "div", "comments discussion replies reader-comments comment-list disqus reviews feedback", f"<h3>{page.words(1, 3)}</h3>{one}")


def _share(page: _Page, style: str) -> str:
    return _element(page, "names" if style == "elements" else style, "div", "share social tags sharing post-tags meta pagination", page.links(4, "span"))


_ABOVE, _BELOW = [_menu, _header, _notice, _advert, _form], [_sidebar, _advert, _form, _footer, _menu, _notice]


def _article(page: _Page, style: str) -> str:
    title = f"<h1>{page.kept(page.words(1, 12))}</h1>" if page.draw.random() < 0.8 else ""
    title = f"<header>{title}</header>" if style == "elements" and page.draw.random() < 0.2 else title
    pieces = [page.paragraph() for _ in range(page.draw.choice([1, 2, 3, 5, 8, 13]))]
    # Parts that stand in the midst of an article without belonging to it; bare ones could not be told from it.
    if style != "bare":
        for part in page.draw.sample([_advert, _sidebar, _share, _form, _comments], k=page.draw.choice([0, 1, 2, 3])):
            at = len(pieces) if part is _comments else page.draw.randint(0, len(pieces))
            pieces.insert(at, part(page, style))
    tag = page.draw.choice(["article", "article", "main"])
    return _element(page, style, tag, "article content post entry story post-content main-content article-body entry-content text", title + "".join(pieces))


def labelled_pages(count: int = PAGES, seed: int = SEED) -> Iterator[tuple[str, str]]:
    """(HTML, main text with one line for each block) of ``count`` pages; a seed always gives the same ones."""
    draw = Random(seed)
    for _ in range(count):
        page, style = _Page(draw), draw.choice(["elements", "elements", "names", "names", "bare"])
        most = draw.choice([0, 4, 4, 4])
        above = [part(page, style) for part in draw.sample(_ABOVE, k=draw.randint(0, most))]
        below = [part(page, style) for part in draw.sample(_BELOW, k=draw.randint(0, most))]
        comments = [_comments(page, style)] if style != "bare" and draw.random() < 0.3 else []
        inner = "".join([*above, _article(page, style), *comments, *below])
        wrapper = draw.choice(["{}", "{}", "<div>{}</div>", '<div class="page">{}</div>', '<div id="content">{}</div>', '<div id="main">{}</div>'])
        wrapper = "{}" if style == "bare" else wrapper
        yield f"<html><head><title>{page.words(2, 8)}</title></head><body>{wrapper.format(inner)}</body></html>", "\n".join(page.main)
