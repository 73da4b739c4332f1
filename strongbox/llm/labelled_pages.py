"""Web pages with labelled blocks, laid out by chance, to train the extraction of main text."""

from __future__ import annotations

import random

SYLLABLES = "an be co da en fi go hu in ka la mo ne or pa re si ta un vo".split()

#: Parts around the article: what may enclose each, and what a block in it looks like ({} is its text).
AROUND = {
    "menu": (["<nav><ul>", '<div class="menu"><ul>', '<ul id="nav">', '<div class="navbar">'], ["<li><a href='/'>{}</a></li>"], (1, 2), (3, 9)),
    "header": (["<header>", '<div id="header">', '<div class="site-header">'], ["<p>{}</p>", "<h1>{}</h1>", "<div>{}</div>"], (1, 8), (1, 3)),
    "footer": (["<footer>", '<div class="footer">', '<div id="footer">'], ["{}", "<p>{}</p>", "<p>&copy; {}</p>"], (3, 20), (1, 3)),
    "sidebar": (["<aside>", '<div class="sidebar">', '<div id="sidebar">'], ["<h3>{}</h3>", "<p>{}</p>", "<li><a href='#'>{}</a></li>"], (2, 25), (1, 6)),
    "notice": (['<div class="cookie-notice">', '<div class="notice">', '<div class="banner" role="alert">', '<div id="consent">'], ["<p>{}</p>", "{}", "<button>{}</button>"], (3, 25), (1, 2)),
    "advert": (['<div class="ad">', '<div class="ads">', '<div class="advert">', '<div class="sponsored">', '<div class="promo">'], ["{}", "<p>{}</p>", "<a href='#'>{}</a>"], (3, 30), (1, 2)),
    "form": (["<form>", '<form class="search">', '<form id="newsletter">'], ["<label>{}</label>", "<p>{}</p>", "<button>{}</button>", "<option>{}</option>"], (1, 10), (1, 4)),
    "related": (['<div class="related">', '<section class="share">', '<div class="social">', '<div class="breadcrumbs">'], ["<li><a href='#'>{}</a></li>", "<a href='#'>{}</a>"], (2, 9), (2, 5)),
    "comments": (['<section class="comments">', '<div id="comments">', '<div class="comment-list">', '<ol class="comment">'], ["<p>{}</p>", "<li>{}</li>", "<div class='comment'><p>{}</p></div>"], (3, 60), (1, 6)),
}
ARTICLE = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="main">', '<div class="post">', '<div class="article-body">', "<div>"]
PARAGRAPHS = ["<p>{}</p>"] * 8 + ["<p><b>{}<br>", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<li>{}</li>", "<pre>{}</pre>", "<td>{}</td>", "<p>{} <a href='#'>more</a> of it.</p>"]


def _text(draw: random.Random, shortest: int, longest: int) -> str:
    words = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(draw.randint(shortest, longest))]
    text = " ".join(words).capitalize()
    return text.upper() if draw.random() < 0.05 else text + draw.choice([".", ".", "", "!"])


def _close(opening: str) -> str:
    tags = [part.split()[0].rstrip(">") for part in opening.split("<")[1:]]
    return "".join(f"</{tag}>" for tag in reversed(tags))


def _around(draw: random.Random, kind: str, parts: list[tuple[str, bool | None]]) -> None:
    openings, blocks, (shortest, longest), (few, many) = AROUND[kind]
    opening = draw.choice(openings)
    parts.append((opening, None))
    for _ in range(draw.randint(few, many)):
        parts.append((draw.choice(blocks).format(_text(draw, shortest, longest)), False))
    parts.append((_close(opening), None))


def page(seed: int) -> list[tuple[str, bool | None]]:
    """Pieces of HTML; the text in a piece is main text (True), something else (False), or there is none (None)."""
    draw = random.Random(seed)
    parts: list[tuple[str, bool | None]] = [("<!DOCTYPE html><html><head>", None), (f"<title>{_text(draw, 2, 9)}</title></head><body>", False)]
    before = [k for k in ("header", "menu", "notice", "advert", "form", "related", "sidebar") if draw.random() < 0.45]
    draw.shuffle(before)
    for kind in before:
        _around(draw, kind, parts)
    opening = draw.choice(ARTICLE)
    parts.append((opening, None))
    if draw.random() < 0.8:
        parts.append((f"<h1>{_text(draw, 1, 12)}</h1>", True))
    for _ in range(draw.randint(1, 14)):
        if draw.random() < 0.06:
            _around(draw, draw.choice(["advert", "related", "form", "notice", "sidebar"]), parts)
        parts.append((draw.choice(PARAGRAPHS).format(_text(draw, 1, draw.choice([3, 12, 80]))), True))
    inside = draw.random() < 0.4
    if inside and draw.random() < 0.7:
        _around(draw, "comments", parts)
    parts.append((_close(opening), None))
    after = [k for k in ("related", "sidebar", "form", "advert", "footer", "notice") if draw.random() < 0.45]
    if not inside and draw.random() < 0.4:
        after.insert(0, "comments")
    for kind in after:
        _around(draw, kind, parts)
    return parts
