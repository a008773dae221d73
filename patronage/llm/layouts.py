"""Data augmentation: render known articles in random layouts for more varied labelled pages than one site provides."""

from __future__ import annotations

import html
import random
from collections.abc import Sequence

# Opening tags for each section type on pages with semantic markup. Other pages use a plain div for every section.
_OPENING_TAGS = {
    "article": ["article", "main", "div class=post-content", "div id=story"],
    "menu": ["nav", "header", "div class=menu"],
    "advert": ["div class=ad", "div class=cookie-notice", "aside", "p class=promo"],
    "sidebar": ["aside", "div id=sidebar", "div class=related", "div"],
    "comments": ["section id=comments", "div class=discussion", "div class=replies"],
    "footer": ["footer", "div id=footer", "div"],
}
_SEMANTIC_MARKUP_RATE = 0.6


class _LayoutGenerator:
    """Generates one page. Boilerplate is sampled from the article's words so vocabulary does not leak the label."""

    def __init__(self, blocks: Sequence[str], seed: int):
        self._blocks = [html.escape(block) for block in blocks]
        self._lots = random.Random(seed)
        self._words = " ".join(self._blocks).split()
        self._telling = self._lots.random() < _SEMANTIC_MARKUP_RATE

    def _filler(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._lots.choices(self._words, k=self._lots.randint(min_words, max_words))
        )

    def _maybe(self, probability: float, markup: str) -> str:
        return markup if self._lots.random() < probability else ""

    def _part(self, kind: str, inner_html: str) -> str:
        opening_tag = self._lots.choice(_OPENING_TAGS[kind]) if self._telling else "div"
        return f"<{opening_tag}>{inner_html}</{opening_tag.split()[0]}>"

    def _links(self) -> str:
        links = [
            f"<a href=/>{self._filler(2, 4)}</a>"
            for _ in range(self._lots.randint(2, 5))
        ]
        return self._lots.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _comments(self) -> str:
        comments = (
            f"<div><b>{self._filler(2, 2)}</b><p>{self._filler(5, 60)}</div>"
            for _ in range(3)
        )
        return self._part("comments", "".join(comments))

    def _paragraph(self, block: str) -> str:
        variants = [f"<p>{block}</p>"] * 6 + [
            f"<div><p>{block}</p></div>",
            f"<blockquote>{block}</blockquote>",
        ]
        variants += [f"<ul><li>{block}</ul>", f"<h2>{block}</h2>"]
        head, _, tail = block.partition(" ")
        variants.append(f"<p><a href=/>{head}</a> {tail}</p>")
        if self._telling:
            ad_text = self._filler(4, 30)
            variants += [
                f"<section id=discussion><p>{block}</p></section>",
                f"<pre>{head} <span class=comment>{tail}</span></pre>",
                f"<p>{head} <span class=ad>{ad_text}</span> {tail}</p>",
                f"<p>{block}</p>{self._part('advert', ad_text)}",
            ]
        return self._lots.choice(variants)

    def page(self) -> str:
        """Render the full page as HTML."""
        headline, *paragraphs = self._blocks
        body = "".join(
            [f"<h1>{headline}</h1>", *(f"<p>{block}</p>" for block in paragraphs[:1])]
        )
        body += "".join(map(self._paragraph, paragraphs[1:])) + self._maybe(
            0.3 * self._telling, self._comments()
        )
        teasers = "".join(
            f"<div><h3>{self._filler(2, 5)}</h3><p>{self._filler(5, 25)}</div>"
            for _ in range(2)
        )
        sections = [
            self._part("article", body),
            self._maybe(0.6, self._part("sidebar", teasers + self._links())),
        ]
        return "".join(
            [
                self._part("menu", self._links()),
                self._maybe(0.5, self._part("advert", self._filler(4, 30))),
                *self._lots.sample(sections, 2),
                self._maybe(0.4, self._comments()),
                self._part(
                    "footer",
                    self._maybe(0.5, "<p>")
                    + self._maybe(0.6, "&copy; ")
                    + self._filler(3, 20),
                ),
            ]
        )


def generate_page(blocks: Sequence[str], seed: int) -> str:
    """Generate an HTML page whose main text is exactly the given non-empty ``blocks``, the first as its headline."""
    return _LayoutGenerator(blocks, seed).page()
