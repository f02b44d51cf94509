"""Synthetic labelled HTML pages, built from filler text in common web layouts.

Real pages with semantic article markup can be labelled automatically, but they don't cover pages
without that markup, or boilerplate that is missing from the sample. Synthetic pages fill that gap
in the training data.
"""

from collections.abc import Iterator
from random import Random

_FILLER_WORDS = "lorem ipsum dolor sit amet elit sed do tempor ut labore et magna aliqua enim ad".split()
# How a page marks up its sections: with semantic tags, with class names, or not at all.
_STYLES = ("tags", "classes", "plain")
_PARAGRAPH_TEMPLATES = (
    *["<p>{}</p>"] * 5,
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "{}<br><br>",
)
_PAGE_TEMPLATES = (
    "{}{}{}",
    "<div>{}<div>{}</div>{}</div>",
    "<section>{}</section><section>{}</section><section>{}</section>",
    "<table><tr><td>{}<td>{}<tr><td>{}</table>",
)


def generate_synthetic_pages(
    num_pages: int = 900, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs."""
    rng = Random(seed)
    for index in range(num_pages):
        generator = _LayoutGenerator(rng, _STYLES[index % len(_STYLES)])
        yield generator.page(), "\n".join(generator.main_text)


class _LayoutGenerator:
    def __init__(self, rng: Random, style: str) -> None:
        self.random = rng
        self.style = style
        self.main_text = []
        self.paragraph_markup = rng.choice(_PARAGRAPH_TEMPLATES)

    def page(self) -> str:
        header = self._some(
            self._notice, self._masthead, self._menu, self._advert, self._blurb
        )
        content = self._article() + self._some(
            self._comments, self._form, self._sidebar
        )
        content = self._maybe(self._part("main", "content", content)) or content
        footer = self._some(self._blurb, self._advert, self._footer)
        return f"<html><body>{self.random.choice(_PAGE_TEMPLATES).format(header, content, footer)}</body>"

    def _article(self) -> str:
        heading_tag = self.random.choice([*["h1"] * 8, "h2", ""])
        headline = heading_tag and self._kept(heading_tag, self._words(2, 12))
        builders = [self._paragraph] * 8 + [
            self._subheading,
            self._list,
            self._table,
            self._quote,
        ]
        builders += [self._advert, self._form, self._menu] * (self.style != "plain")
        builders += [self._credit] * (self.style == "tags")
        parts = [self._paragraph()]
        parts += [
            self.random.choice(builders)() for _ in range(self.random.randint(0, 10))
        ]
        body = self.random.choice(("{}", "{}", "<div>{}</div>")).format("".join(parts))
        return self._part("article", self._maybe("post"), headline + body)

    def _paragraph(self) -> str:
        text = self._words(1, self.random.choice((6, 40, 90))) + self.random.choice(
            "....?:a"
        )
        first_word, _, rest = text.partition(" ")
        self.main_text.append(text)
        return self.paragraph_markup.format(
            self._maybe(f"<a>{first_word}</a> {rest}") or text
        )

    def _subheading(self) -> str:
        return self._kept(self.random.choice(("h2", "h3", "h4")), self._words(1, 7))

    def _list(self) -> str:
        tag = self.random.choice(("ul", "ol"))
        return f"<{tag}>{''.join(self._kept('li', self._words(1, 14)) for _ in range(3))}</{tag}>"

    def _table(self) -> str:
        cells = "".join(
            self._kept(tag, self._words(1, 3)) for tag in ("th", "td", "td")
        )
        return f"<table><tr>{cells}</tr></table>"

    def _quote(self) -> str:
        tag = self.random.choice(("blockquote", "pre", "figcaption", "div", "section"))
        return self._kept(tag, self._words(4, 40))

    def _credit(self) -> str:
        """Generate a credit line that resembles boilerplate but is inside the article element."""
        text = self._maybe("© ") + self._words(1, 6)
        return self._kept("p", text, self._maybe(f"<a>{text}</a>"))

    def _masthead(self) -> str:
        name = (
            self._text(1, 4)
            if self.random.random() < 0.7
            else f"<h1>{self._words(1, 3)}</h1>"
        )
        return self._part("header", "masthead", name + self._maybe(self._menu()))

    def _menu(self) -> str:
        links = [
            f"<a>{self._words(1, 5)}</a>" for _ in range(self.random.randint(2, 6))
        ]
        list_html = self._maybe(f"<ul><li>{'<li>'.join(links)}</ul>")
        return self._part("nav", "menu", list_html or " | ".join(links))

    def _notice(self) -> str:
        return self._part("dialog", "notice", self._text(8, 25))

    def _advert(self) -> str:
        return self._part(self.random.choice(("div", "aside")), "ad", self._text(3, 25))

    def _blurb(self) -> str:
        """Generate boilerplate prose identifiable only by being outside the article element."""
        return f"<div>{self._text(10, 150)}</div>" if self.style == "tags" else ""

    def _form(self) -> str:
        return f"<form>{self._text(2, 15)}<input><button>{self._words(1, 2)}</button></form>"

    def _sidebar(self) -> str:
        teasers = self._some(self._menu, lambda: self._text(5, 30))
        return self._part("aside", "sidebar", f"<h3>{self._words(1, 3)}</h3>{teasers}")

    def _comments(self) -> str:
        texts = [
            self._text(1, 3) + self._text(4, 50)
            for _ in range(self.random.randint(1, 4))
        ]
        posts = (self._part("article", "", text) for text in texts)
        return self._part(
            "section", "comments", f"<h3>{self._words(1, 2)}</h3>{''.join(posts)}"
        )

    def _footer(self) -> str:
        line = (
            self._maybe(f"<a>{self._words(1, 2)}</a> ")
            + self._maybe("© ")
            + self._words(1, 9)
        )
        if self.style == "plain" and self.random.random() < 0.5:
            return line
        return self._part(
            "footer", "footer", f"{self._maybe(self._menu())}<p>{line}</p>"
        )

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        tag = tag if self.style == "tags" else "div"
        return f'<{tag} class="{class_name * (self.style != "plain")}">{inner_html}</{tag}>'

    def _kept(self, tag: str, text: str, markup: str = "") -> str:
        self.main_text.append(text)
        return f"<{tag}>{markup or text}</{tag}>"

    def _text(self, min_words: int, max_words: int) -> str:
        tag = self.random.choice(("p", "div", "span"))
        return f"<{tag}>{self._words(min_words, max_words)}{self._maybe('.')} </{tag}>"

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(
                _FILLER_WORDS, k=self.random.randint(min_words, max_words)
            )
        )

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self.random.random() < 0.6)

    def _maybe(self, markup: str) -> str:
        return self.random.choice((markup, ""))
