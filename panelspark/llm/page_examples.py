"""Labelled example pages for training the block labeller.

Pages are composed from layouts that web publishers use: an article in one of several containers, with
menus, notices, adverts, forms, comments and footers around it and between its paragraphs. All words are
random letters but for the phrases typical of such surroundings, so the labeller learns from markup, order
and shape rather than from topics.
"""

from __future__ import annotations

import random

from panelspark.llm.page_blocks import Block, page_blocks

#: Opening tags of containers that hold an article.
ARTICLE = ["<article>", "<main>", "<main><article>", '<div class="content">', '<div id="content">', '<div class="post">', '<div class="entry-content">',
           '<div class="article-body">', '<div class="story">', '<section class="text">', '<div id="main">', '<div role="main">', "<div>"]
#: Surroundings: opening tag, how their text is marked up, and typical phrases.
AROUND = {
    "menu": (["<nav>", '<div class="menu">', '<ul class="nav">', '<div id="navigation">', '<div class="breadcrumb">'], "links", ["Home", "About us", "Contact", "News", "Log in"]),
    "header": (["<header>", '<div id="header">', '<div class="top-bar">', '<div class="masthead">'], "short", ["Search", "Sign in", "Subscribe"]),
    "footer": (["<footer>", '<div id="footer">', '<div class="footer">'], "prose", ["&copy; 2020", "All rights reserved", "Privacy policy", "Terms of use", "&middot;"]),
    "sidebar": (["<aside>", '<div class="sidebar">', '<div id="sidebar">', '<div class="widget">', '<div class="related">'], "mixed", ["Related articles", "Most read", "Tags"]),
    "notice": (['<div class="cookie-notice">', '<div id="cookie-banner">', '<div class="notice">', '<div class="popup">', '<div class="consent">'], "prose", ["We use cookies", "Accept", "Your privacy"]),
    "advert": (['<div class="ad">', '<div class="advert">', '<div class="ads">', '<div class="sponsored">', '<div class="banner">', '<div class="promo">'], "prose", ["Advertisement", "Sponsored"]),
    "form": (["<form>", '<form class="newsletter">', '<div class="newsletter">', '<div class="subscribe">'], "short", ["Your email", "Subscribe", "Send", "Name"]),
    "comments": (['<div class="comments">', '<section id="comments">', '<div class="comment">', '<div id="respond">', '<ol class="comment-list">'], "prose", ["Leave a reply", "Reply", "comments"]),
    "share": (['<div class="share">', '<div class="social">'], "links", ["Share", "Tweet", "Email"]),
}


def _words(draw: random.Random, least: int, most: int) -> str:
    words = ["".join(draw.choices("etaoinshrdlucmfwypvbgk", k=draw.randint(1, 9))) for _ in range(draw.randint(least, most))]
    return " ".join(words).capitalize() + draw.choice(["", ".", ".", ".", "!", "?"])


def _close(opened: str) -> str:
    return "".join(f"</{tag.split()[0].rstrip('>')}>" for tag in reversed(opened.split("<")[1:]))


def _around(draw: random.Random, kind: str) -> str:
    opened, form, phrases = AROUND[kind]
    opened, out = draw.choice(opened), []
    for _ in range(draw.randint(1, 8 if form == "links" else 3)):
        text = draw.choice(phrases) if draw.random() < 0.3 else _words(draw, 1, 3 if form in ("links", "short") else 40)
        if form == "links" or form == "mixed" and draw.random() < 0.5:
            out.append(f'<li><a href="/x">{text}</a></li>')
        elif form == "short":
            out.append(draw.choice([f"<label>{text}</label>", f"<button>{text}</button>", f"<div>{text}</div>", f"<p>{text}</p>"]))
        else:
            out.append(draw.choice([f"<p>{text}</p>", f"<h3>{text}</h3>", f"<div>{text}</div>", text]))
    return opened + "".join(out) + _close(opened)


def example_page(seed: int) -> tuple[list[Block], list[bool]]:
    """Blocks of one example page and whether each belongs to the article."""
    draw, article = random.Random(seed), set()

    def own(least: int, most: int) -> str:
        text = _words(draw, least, most)
        article.add(text)
        return text

    opened = draw.choice(ARTICLE)
    parts = [f"<h1>{own(2, 10)}</h1>"] if draw.random() < 0.9 else []
    for _ in range(draw.randint(1, 16)):
        form = draw.random()
        if form < 0.75:
            parts.append(f"<p>{own(1, 90)}</p>")
        elif form < 0.85:
            parts.append(f"<p><b>{own(1, 60)}<br>")
        elif form < 0.93:
            parts.append(draw.choice([f"<h2>{own(1, 8)}</h2>", f"<blockquote>{own(3, 40)}</blockquote>", f"<pre>{own(2, 20)}</pre>", f"<table><tr><td>{own(1, 5)}</td></tr></table>"]))
        else:
            parts.append("<ul>" + "".join(f"<li>{own(1, 15)}</li>" for _ in range(draw.randint(1, 5))) + "</ul>")
        if draw.random() < 0.06:
            parts.append(_around(draw, draw.choice(["advert", "share", "form", "sidebar"])))
    if draw.random() < 0.15:
        parts.append(_around(draw, "comments"))
    before = [_around(draw, k) for k in ("notice", "header", "menu", "sidebar", "advert") if draw.random() < 0.5]
    after = [_around(draw, k) for k in ("share", "comments", "form", "sidebar", "advert", "notice", "footer") if draw.random() < 0.4]
    blocks = page_blocks("<body>" + "".join(before) + opened + "".join(parts) + _close(opened) + "".join(after) + "</body>")
    return blocks, [b.text in article for b in blocks]
