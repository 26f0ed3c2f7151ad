"""Generate labelled synthetic pages from common web layout components.

Labels can be inferred for pages with semantic markup, but those pages provide no training signal for pages without
it. Synthetic pages fill the gap by rendering the same components as semantic tags, as divs with descriptive class
names, and as divs with meaningless ones. The text is placeholder, since no feature depends on the words.
"""

import random

from reachmill.llm.html.dom import LABEL_ATTRIBUTE

# Maps each layout component to its semantic tag and common class names.
BLOCKS = {
    "advert": ("div", "ad ads advert ad-slot sponsored promo banner"),
    "article": ("article", "post entry story article content main-content"),
    "article_header": ("header", "entry-header post-head headline"),
    "body": ("div", "entry-content article-body story-text prose inner"),
    "byline": ("p", "byline post-meta author"),
    "comment": ("article", "comment reply item"),
    "comments": ("section", "comments discussion comment-list responses"),
    "footer": ("footer", "footer site-footer bottom legal"),
    "form": ("form", "newsletter search signup"),
    "header": ("header", "header masthead site-header top"),
    "main": ("main", "main content primary column"),
    "menu": ("nav", "menu nav navbar breadcrumbs pagination"),
    "notice": ("div", "cookie-notice consent alert modal"),
    "related": ("aside", "related related-posts share tags"),
    "sidebar": ("aside", "sidebar widget rail side"),
    "wrapper": ("div", "page container wrapper row layout grid site has-sidebar"),
}


def example_page(seed: int) -> str:
    """Generate one labelled HTML page, deterministically for a given seed."""
    return _PageGenerator(seed).page()


class _PageGenerator:
    def __init__(self, seed: int) -> None:
        self.draw = random.Random(seed)
        self.style = self.draw.choice(
            [
                "semantic",
                "semantic",
                "named",
                "named",
                "mixed",
                "anonymous",
                "anonymous",
            ]
        )
        self.has_classes = self.chance(0.7)

    def page(self) -> str:
        before_content = self.some(self.header, self.menu, self.notice, self.advert)
        after_article = self.some(self.comments, self.related, self.form, self.advert)
        main_column = (
            self.some(self.menu, self.advert, chance=0.2)
            + self.article()
            + after_article
        )
        if self.chance(0.6):
            main_column = self.block("main", main_column)
        columns = [main_column, self.some(self.sidebar)]
        self.draw.shuffle(columns)
        body = self.wrapped(
            before_content
            + self.wrapped("".join(columns))
            + self.some(self.footer, chance=0.9)
        )
        if self.chance(0.12):
            body = self.layout_table()
        if self.chance(0.04):
            body = f"<form>{body}</form>"
        if self.chance(0.04):
            return self.flat_page()
        return f'<html {LABEL_ATTRIBUTE}="drop"><body>{body}{self.some(self.notice, chance=0.2)}</body></html>'

    def flat_page(self) -> str:
        """Generate a page whose paragraphs are direct children of the body."""
        menu = self.some(lambda: self.block("menu", self.links(), "drop"))
        footer = self.some(
            lambda: self.block("footer", self.line(3, 40), "drop", recognisable=True)
        )
        return f'<html><body {LABEL_ATTRIBUTE}="keep">{menu}{self.headline()}{self.passage(self.shape())}{footer}'

    def layout_table(self) -> str:
        """Generate a page body with a legacy table-based layout."""

        def make_cell() -> str:
            return f"<td>{self.draw.choice([self.links(), self.line(3, 40), self.sidebar()])}</td>"

        content_cell = f'<td {LABEL_ATTRIBUTE}="keep">{self.headline()}{self.passage(self.shape())}</td>'
        middle_row = (
            self.some(make_cell, chance=0.8)
            + self.draw.choice([content_cell, f"<td>{self.article()}</td>"])
            + self.some(make_cell)
        )
        rows = "".join(
            f"<tr>{row}</tr>"
            for row in (self.some(make_cell), middle_row, self.some(make_cell))
        )
        return f"{self.some(self.header)}<table>{rows}</table>{self.some(self.footer, chance=0.8)}"

    def chance(self, probability: float) -> bool:
        return self.draw.random() < probability

    def some(self, *factories, chance: float = 0.55) -> str:
        return "".join(
            factory()
            for factory in self.draw.sample(factories, len(factories))
            if self.chance(chance)
        )

    def several(self, factory, min_count: int, max_count: int) -> str:
        return "".join(
            factory() for _ in range(self.draw.randint(min_count, max_count))
        )

    def words(self, min_words: int, max_words: int) -> str:
        count = round(min_words * (max_words / min_words) ** self.draw.random())
        return " ".join("x" * self.draw.randint(1, 9) for _ in range(count))

    def block(
        self, name: str, inner_html: str, label: str = "", recognisable: bool = False
    ) -> str:
        """Render a component in the page's style. If `recognisable`, it gets a semantic tag or descriptive class."""
        tag, classes = BLOCKS[name]
        style = (
            self.draw.choice(["semantic", "named", "anonymous"])
            if self.style == "mixed"
            else self.style
        )
        class_name = self.draw.choice(classes.split())
        if style == "anonymous" and not recognisable:
            class_name = f"c{self.draw.randrange(1_000)}" if self.has_classes else ""
        elif (
            style == "semantic"
            and tag not in ("div", "section", "p")
            and self.chance(0.6)
        ):
            class_name = ""
        tag = tag if style == "semantic" or name == "form" else "div"
        label_attr = f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.35):
            inner_html = self.block("wrapper", inner_html)
        return inner_html

    def link(self, max_words: int = 3) -> str:
        return f'<a href="#">{self.words(1, max_words)}</a> '

    def links(self, max_words: int = 3) -> str:
        if self.chance(0.3):
            return self.several(lambda: self.link(max_words), 2, 8)
        return (
            f"<ul>{self.several(lambda: f'<li>{self.link(max_words)}</li>', 2, 8)}</ul>"
        )

    def line(self, min_words: int, max_words: int, link_chance: float = 0.3) -> str:
        text = f"{self.words(min_words, max_words)} {self.link() if self.chance(link_chance) else ''}"
        return self.draw.choice(
            [text, text, f"<p>{text}</p>", f"<p>{text}</p>", f"<div>{text}</div>"]
        )

    def subheading(self) -> str:
        level = self.draw.randint(2, 4)
        return f"<h{level}>{self.words(1, 7)}</h{level}>"

    def header(self) -> str:
        site_name = self.draw.choice(
            [self.link(), self.line(1, 5), f"<h1>{self.link()}</h1>"]
        )
        if self.style in ("semantic", "named") and self.chance(0.3):
            site_name = f"<h1>{self.words(1, 4)}</h1>"
        return self.block(
            "header",
            site_name
            + self.some(self.menu, self.form, lambda: self.line(3, 12), chance=0.4),
        )

    def menu(self) -> str:
        return self.block("menu", self.links())

    def notice(self) -> str:
        return self.block("notice", self.line(8, 60, 0.6))

    def advert(self) -> str:
        return self.block("advert", self.line(2, 40, 0.5))

    def form(self) -> str:
        return self.block("form", self.line(2, 25) + "<input>", "drop")

    def related(self) -> str:
        def make_teaser() -> str:
            return self.block(
                "article",
                f"<h3>{self.link(10)}</h3>{self.some(lambda: self.line(5, 25, 0))}",
            )

        related_items = (
            self.several(make_teaser, 2, 4) if self.chance(0.2) else self.links(10)
        )
        return self.block("related", self.some(self.subheading) + related_items, "drop")

    def sidebar(self) -> str:
        def make_widget() -> str:
            return self.some(self.subheading) + self.draw.choice(
                [self.links(8), self.links(), self.line(8, 70)]
            )

        return self.block(
            "sidebar", self.several(lambda: self.wrapped(make_widget()), 1, 3)
        )

    def footer(self) -> str:
        return self.block(
            "footer",
            self.some(self.links, lambda: self.line(3, 40), chance=0.3)
            + self.line(3, 40),
        )

    def comments(self, recognisable: bool = False) -> str:
        def make_comment() -> str:
            author = self.draw.choice(
                [self.link(), f"<b>{self.words(1, 3)}</b>", self.line(1, 5), ""]
            )
            text = self.several(lambda: f"<p>{self.words(3, 120)}</p>", 1, 2)
            return self.block(
                "comment",
                author + (self.block("body", text) if self.chance(0.3) else text),
            )

        thread = self.several(make_comment, 1, 7)
        if self.chance(0.2):
            thread = (
                f"<ol>{self.several(lambda: f'<li>{make_comment()}</li>', 1, 5)}</ol>"
            )
        inner_html = (
            self.some(self.subheading) + thread + self.some(self.form, chance=0.3)
        )
        return self.block("comments", inner_html, "drop", recognisable)

    def headline(self) -> str:
        level = self.draw.choice([1, 1, 1, 2])
        return (
            f'<h{level} {LABEL_ATTRIBUTE}="keep">{self.words(1, 14)}</h{level}>'
            if self.chance(0.8)
            else ""
        )

    def shape(self) -> str:
        """Pick a random HTML template for an article's paragraphs."""
        return self.draw.choice(
            ["<p>{}</p>"] * 8
            + ["<div>{}</div>", "<div><p>{}</p></div>", "{}<br>", "{}<br><br>"]
        )

    def article(self) -> str:
        paragraph_template = self.shape()
        body = (
            f"<ul>{self.passage('<li>{}</li>')}</ul>"
            if self.chance(0.08)
            else self.passage(paragraph_template)
        )
        if self.chance(0.15):
            body = self.several(
                lambda: f"<section>{self.some(self.subheading)}{self.passage(paragraph_template)}</section>",
                2,
                3,
            )
        if self.chance(0.4):
            body = self.block("body", body)
        header = self.headline()
        header += self.some(
            lambda: self.block("byline", self.words(2, 8), "drop", recognisable=True),
            chance=0.25,
        )
        if self.chance(0.25):
            header = self.block("article_header", header)
        footer = self.some(
            self.related,
            lambda: self.block("footer", self.line(2, 20), "drop", recognisable=True),
            lambda: self.comments(recognisable=True),
            chance=0.15,
        )
        if self.has_classes and self.chance(0.15):
            section_template = self.block("body", "{}", "keep")
            remaining_sections = self.several(
                lambda: self.some(self.advert, self.related)
                + section_template.format(self.passage(paragraph_template)),
                1,
                2,
            )
            return (
                section_template.format(header + self.passage(paragraph_template))
                + remaining_sections
            )
        if self.chance(0.08):
            return header + self.block("article", body + footer, "keep")
        return self.block(
            "main" if self.chance(0.15) else "article", header + body + footer, "keep"
        )

    def passage(self, paragraph_template: str) -> str:
        """Generate paragraphs from the template, randomly interleaved with other content and boilerplate."""

        def make_paragraph() -> str:
            link_suffix = (
                f" {self.link(5)}{self.words(1, 40)}" if self.chance(0.2) else ""
            )
            return paragraph_template.format(
                self.words(*self.draw.choice([(1, 20), (10, 250), (20, 120)]))
                + link_suffix
            )

        def make_boilerplate() -> str:
            name = self.draw.choice(
                ["advert", "advert", "notice", "related", "sidebar", "form", "menu"]
            )
            return self.block(name, self.line(2, 60), "drop", recognisable=True)

        def make_table_row() -> str:
            return (
                f"<tr>{self.several(lambda: f'<td>{self.words(1, 8)}</td>', 2, 3)}</tr>"
            )

        extra_factories = (
            self.subheading,
            lambda: f"<ul>{self.several(lambda: f'<li>{self.words(1, 30)}</li>', 2, 5)}</ul>",
            lambda: f"<blockquote>{self.line(4, 80, 0)}</blockquote>",
            lambda: f"<table>{self.several(make_table_row, 1, 3)}</table>",
            lambda: f"<figure><img><figcaption>{self.words(2, 20)}</figcaption></figure>",
            make_boilerplate,
            make_boilerplate,
        )
        extra_chance = self.draw.choice([0, 0.08])
        return self.several(
            lambda: make_paragraph() + self.some(*extra_factories, chance=extra_chance),
            1,
            self.draw.choice([2, 6, 14]),
        )
