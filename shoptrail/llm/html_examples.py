"""Synthetic training data for the HTML classifier, for users without labelled pages of their own.

Each generated page surrounds an article with typical boilerplate, in one of four markup styles:
semantic elements, ``div``s with descriptive classes, plain ``div``s, or no containers at all. In
the last style, the only signals are the words and links of a block and its neighbours.
"""

import random

# The semantic tag and CSS class that the first two styles use for each page section.
_SECTION_MARKUP = {
    "header": ("header", "site-header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "advert"),
    "article": ("article", "post-content"),
    "links": ("aside", "related"),
    "sidebar": ("aside", "sidebar"),
    "comments": ("aside", "comments"),
    "footer": ("footer", "footer"),
}
_SEMANTIC, _NAMED, _PLAIN, _FLAT = range(4)


def generate_example_pages(count: int = 800, seed: int = 0) -> list[tuple[str, str]]:
    """Generate ``(html, main_text)`` pairs, where the main text has one block per line."""
    rng = random.Random(seed)
    return [_PageBuilder(rng, i % 4).labelled() for i in range(count)]


class _PageBuilder:
    def __init__(self, rng: random.Random, style: int):
        self._lots = rng
        self._style = style
        self._main = []

    def labelled(self) -> tuple[str, str]:
        body = self._flat_body() if self._style == _FLAT else self._nested_body()
        return f"<html><body>{body}</body></html>", "\n".join(self._main)

    def _flat_body(self) -> str:
        rng = self._lots
        article = [self._block("h1", 1, 12)] if rng.random() < 0.8 else []
        for _ in range(rng.randint(2, 10)):
            article.append(self._block("p", 1, rng.choice([3, 9, 40, 90, 250])))
            if rng.random() < 0.1:
                article.append(self._block("h2", 1, 8))
        header = f"<p>{self._words(1, 8)}</p>{self._links(1, 4)}"
        footer = f"{self._links(1, 7)}<p>{self._words(2, 14)}</p>"
        return (
            rng.choice([header, header, ""])
            + "".join(article)
            + rng.choice([footer, footer, ""])
        )

    def _nested_body(self) -> str:
        sections_before = {
            "header": self._lots.choice(["<h1>{}</h1>", "{}", "{}"]).format(
                self._words(1, 6)
            ),
            "menu": self._links(1, 2),
            "notice": f"<p>{self._words(10, 45)} {self._link(1, 2)}</p>",
            "advert": self._words(3, 25),
        }
        sections_after = {
            "links": self._lots.choice([f"<h3>{self._words(1, 3)}</h3>", ""])
            + self._links(1, 7),
            "comments": self._comments(),
            "sidebar": f"<p>{self._words(5, 70)}</p>{self._links(1, 4)}",
            "footer": f"<p>{self._words(3, 50)} {self._link(1, 2)}</p>",
        }
        main_html = self._part("article", self._article()) + self._some(sections_after)
        if self._lots.random() < 0.3:
            main_html = f"<main>{main_html}</main>"
        return self._some(sections_before) + main_html

    def _article(self) -> str:
        rng = self._lots
        is_marked = self._style in (_SEMANTIC, _NAMED)
        paragraph_tag = rng.choice(["p", "p", "p", "div"])
        blocks = [
            rng.choice(["{}", "{}", "<div>{}</div>"]).format(self._block("h1", 1, 12))
        ]
        if rng.random() < 0.2:
            blocks, self._main = [], []
        for _ in range(rng.randint(0 if is_marked and blocks else 2, 8)):
            blocks.append(self._block(paragraph_tag, 10, rng.choice([40, 90, 90, 250])))
            draw = rng.random()
            if draw < 0.2:
                blocks.append(self._block(paragraph_tag, 1, 9))
            elif draw < 0.3 and paragraph_tag == "p":
                blocks.append(self._block("h2", 1, 8))
            elif draw < 0.36 and paragraph_tag == "p":
                blocks.append(
                    f"<ul>{''.join(self._block('li', 1, 14) for _ in range(3))}</ul>"
                )
            elif draw < 0.42 and paragraph_tag == "p":
                teaser = self._part(
                    "links", f"<p>{self._link(2, 9)}</p>", rng.random() < 0.5
                )
                blocks.append(rng.choice([self._links(1, 8), teaser]))
            elif draw < 0.5 and (
                is_marked or (paragraph_tag, self._style) == ("p", _PLAIN)
            ):
                blocks.append(self._part("advert", self._words(3, 20)))
            elif 0.5 <= draw < 0.54:
                blocks.append(f'<p class="promo">{self._words(3, 40)}</p>')
            elif 0.54 <= draw < 0.62 and is_marked:
                blocks.append(f"<section>{self._block('p', 1, 60)}</section>")
        if is_marked and rng.random() < 0.3:
            blocks.append(self._part("comments", self._comments()))
        return "".join(blocks)

    def _comments(self) -> str:
        max_words = self._lots.choice([25, 25, 50, 50, 160])
        return "".join(
            f"<div><b>{self._words(1, 2)}</b><p>{self._words(3, max_words)}</p></div>"
            for _ in range(self._lots.randint(1, 4))
        )

    def _block(self, tag: str, min_words: int, max_words: int) -> str:
        words = self._words(min_words, max_words).split()
        self._main.append(" ".join(words))
        if len(words) >= 3 and self._lots.random() < 0.3:
            num_linked = self._lots.randint(1, min(len(words) // 2, 8))
            words[:num_linked] = [f'<a href="#">{" ".join(words[:num_linked])}</a>']
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _some(self, sections: dict[str, str]) -> str:
        inclusion_prob = self._lots.choice([0.0, 0.4, 0.8, 1.0])
        selected = [name for name in sections if self._lots.random() < inclusion_prob]
        # Even sites that mark up their article leave some boilerplate sections unmarked.
        return "".join(
            self._part(name, sections[name], self._lots.random() < 0.7)
            for name in selected
        )

    def _part(self, name: str, inner_html: str, is_marked: bool = True) -> str:
        tag, css_class = _SECTION_MARKUP[name]
        if self._style == _PLAIN or not is_marked:
            return f"<div>{inner_html}</div>"
        if self._style == _NAMED:
            return f'<div class="{css_class}">{inner_html}</div>'
        return f"<{tag}>{inner_html}</{tag}>"

    def _links(self, min_words: int, max_words: int) -> str:
        items = (
            f"<li>{self._link(min_words, max_words)}</li>"
            for _ in range(self._lots.randint(1, 5))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="#">{self._words(min_words, max_words)}</a>'

    def _words(self, min_words: int, max_words: int) -> str:
        num_words = self._lots.randint(min_words, max_words)
        return " ".join(
            f"w{word_id}" for word_id in self._lots.choices(range(10**6), k=num_words)
        )
