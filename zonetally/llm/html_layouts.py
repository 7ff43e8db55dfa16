"""Generate synthetic training pages for the block labeller from a vocabulary and random layouts.

Real pages are unlabelled, and a sample of them covers few layouts. In synthetic pages the article
blocks are known. Some pages mark their sections with semantic tags, some with classes, and some
not at all, so that the labeller also learns to use the surrounding blocks as context.
"""

from html import escape
from random import Random

from zonetally.llm.html_blocks import CONTENT_WORDS, BOILERPLATE_WORDS

# A private-use character inserted into every article block to label it as main text.
MAIN_TEXT_MARKER = "\ue000"


class LayoutGenerator:
    def __init__(self, words: list[str], seed: int):
        self._random = Random(seed)
        self._vocabulary = [
            escape(word.strip(".!?" + MAIN_TEXT_MARKER)) or "a" for word in words
        ]
        # Random tokens and small per-page vocabularies prevent overfitting to one language.
        self._vocabulary += [
            self._random.randbytes(1 + i % 4).hex() for i in range(1000)
        ]
        self._words = self._vocabulary
        self._pick = self._random.choice
        self._named = self._by_tag = 0.0

    def page(self) -> str:
        self._words = self._random.sample(
            self._vocabulary, self._pick([2, 10, 200, 200])
        )
        self._named = self._pick([1, 1, 1, 0.8, 0.5, 0])
        self._by_tag = self._pick([1, 0.7, 0])
        after_article = self._any_of(
            self._links, self._blurb, self._comments, self._form
        )
        main_column = self._wrapped(
            self._maybe(0.3, self._blurb) + self._article() + after_article
        )
        columns = (
            self._maybe(0.25, self._sidebar)
            + main_column
            + self._maybe(0.4, self._sidebar)
        )
        body = self._any_of(self._header, self._links, self._blurb) + self._wrapped(
            columns
        )
        body += self._maybe(0.8, self._footer) + self._maybe(0.2, self._blurb)
        return f"<html><body>{self._wrapped(body)}</body></html>"

    def bare_page(self) -> str:
        """Generate an article with no surrounding boilerplate."""
        self._named, self._by_tag = 0.3, 0.5
        text = self._pick([self._article, self._paragraph, self._prose])()
        return self._pick([text, f"<html><body>{text}</body></html>"])

    def _article(self) -> str:
        title = self._tagged(
            self._pick(["h1"] * 4 + ["h2"]), MAIN_TEXT_MARKER + self._text(2, 12)
        )
        if self._chance(0.15):
            title = self._furniture("header", title)
        paragraph_template = self._pick(
            ["<p>{}</p>"] * 6 + ["<div>{}</div>", "{}<br><br>"]
        )
        inset_probability, parts = self._pick([0, 0.2, 0.5]), []
        for _ in range(self._pick([1, 1, 2, 3, 5, 8, 14])):
            parts.append(
                paragraph_template.format(self._prose())
                + self._maybe(inset_probability, self._inset)
            )
        if self._chance(0.15):
            parts = [self._tagged("section", part) for part in parts]
        text = "".join(parts)
        text = self._content("div", text) if self._chance(0.25) else text
        if self._named == 1 and self._chance(0.3):
            text += self._any_of(self._footer, self._links, self._comments, self._form)
        return self._content("article", title * self._chance(0.85) + text)

    def _inset(self) -> str:
        def generate_items(tag: str, max_words: int) -> str:
            texts = [
                self._text(1, max_words) for _ in range(self._random.randint(1, 4))
            ]
            return "".join(self._tagged(tag, MAIN_TEXT_MARKER + text) for text in texts)

        builders = [
            lambda: self._tagged(
                self._pick(["h2", "h3", "pre"]), MAIN_TEXT_MARKER + self._text(1, 9)
            ),
            lambda: self._tagged(self._pick(["ul", "ol"]), generate_items("li", 30)),
            lambda: self._tagged(
                "table", self._tagged("tr", generate_items("td", 8)) * 2
            ),
            lambda: self._tagged(
                "blockquote", self._pick([self._paragraph, self._prose])()
            ),
            lambda: self._tagged("figure", generate_items("figcaption", 12)),
            self._links,
        ]
        # Inline ads look like paragraphs, so only add them when every section has a markup hint.
        return self._pick(
            builders + [self._blurb, self._sidebar] * (self._named == 1)
        )()

    def _paragraph(self) -> str:
        return self._tagged("p", self._prose())

    def _prose(self) -> str:
        text = MAIN_TEXT_MARKER + self._text(1, self._pick([6, 40, 80, 200]), 0.85)
        if self._chance(0.2):
            text += f" {self._link()} {self._text(3, 30, 0.9)}"
        return self._tagged("b", text) if self._chance(0.1) else text

    def _header(self) -> str:
        site_name = self._tagged(self._pick(["h1", "div", "p"]), self._text(1, 5))
        return self._furniture(
            "header", site_name + self._any_of(self._line, self._link_list)
        )

    def _footer(self) -> str:
        return self._furniture(
            "footer", self._maybe(0.4, self._link_list) + self._line()
        )

    def _links(self) -> str:
        return self._furniture("nav", self._link_list())

    def _blurb(self) -> str:
        return self._furniture(self._pick(["div", "aside"]), self._line())

    def _sidebar(self) -> str:
        teasers = [
            self._link() + self._line() for _ in range(self._random.randint(0, 3))
        ]
        return self._furniture(
            "aside", self._heading() + "".join(teasers) + self._link_list()
        )

    def _form(self) -> str:
        return self._furniture(
            "form", self._heading() + self._tagged("label", self._text(1, 8))
        )

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        author_template = self._pick(
            ["", "<div>{}</div>", "<h4>{}</h4>", "<a href>{}</a>", "<b>{}</b>"]
        )
        texts = [self._text(2, 90, 0.8) for _ in range(self._pick([1, 2, 3, 5, 9]))]
        comments = [
            self._tagged(tag, f"{author_template.format(self._text(1, 3))}<p>{t}")
            for t in texts
        ]
        return self._furniture("section", self._heading() + "".join(comments))

    def _line(self) -> str:
        text = self._text(2, self._pick([12, 25, 25 + int(60 * self._named)]), 0.7)
        text += self._maybe(0.3, self._link)
        return self._tagged("p", text) if self._chance(0.5) else text

    def _heading(self) -> str:
        return self._tagged(self._pick(["h2", "h3"]), self._text(1, 3)) * self._chance(
            0.5
        )

    def _link_list(self) -> str:
        links = [self._link() for _ in range(self._random.randint(2, 7))]
        if self._chance(0.3):
            return self._tagged(self._pick(["div", "p"]), " | ".join(links))
        return self._tagged("ul", "".join(self._tagged("li", link) for link in links))

    def _link(self) -> str:
        return f"<a href>{self._text(1, self._pick([2, 8]))}</a>"

    def _wrapped(self, html: str) -> str:
        if self._chance(0.5):
            return html
        if self._chance(0.1):
            return f"<table><tr><td>{html}</td></tr></table>"
        return (
            self._content("main", html)
            if self._chance(0.4)
            else self._tagged("div", html)
        )

    def _content(self, tag: str, html: str) -> str:
        return self._part(tag, min(CONTENT_WORDS), html)

    def _furniture(self, tag: str, html: str) -> str:
        return self._part(tag, min(BOILERPLATE_WORDS), html)

    def _part(self, tag: str, class_name: str, html: str) -> str:
        if not self._chance(self._named):
            return self._tagged("div", html)
        tag = tag if self._chance(self._by_tag) else "div"
        return f'<{tag} class="{class_name}">{html}</{tag}>'

    def _text(
        self, min_words: int, max_words: int, period_probability: float = 0.2
    ) -> str:
        words = self._random.choices(
            self._words, k=self._random.randint(min_words, max_words)
        )
        return " ".join(words) + "." * self._chance(period_probability)

    def _any_of(self, *builders) -> str:
        return "".join(
            self._maybe(0.5, builder)
            for builder in self._random.sample(builders, len(builders))
        )

    def _maybe(self, probability: float, builder) -> str:
        return builder() if self._chance(probability) else ""

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _tagged(tag: str, html: str) -> str:
        return f"<{tag}>{html}</{tag}>"
