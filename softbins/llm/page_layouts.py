"""Data augmentation for the main-text model: synthetic pages that reuse a page's words in common layouts.

Labels can only be derived from crawled pages with explicit markup, and those often share a few
templates. Synthetic pages have exact labels and cover boilerplate missing from those templates,
articles with uninformative markup, and articles with misleading classes and ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from html import escape
from random import Random

from softbins.llm.page_blocks import CONTENT, LANDMARK_WORDS

# Maps each page section to its semantic tag and the landmark that supplies its class or id keywords.
_SECTION_MARKUP = {
    "masthead": ("header", "header"),
    "menu": ("nav", "menu"),
    "sidebar": ("aside", "aside"),
    "footer": ("footer", "footer"),
    "form": ("form", "form"),
    "notice": ("div", "notice"),
    "advert": ("div", "advert"),
    "comments": ("section", "comments"),
    "article": ("article", "article"),
    "main": ("main", "main"),
}
_TITLE_TAGS = ["h1"] * 7 + ["h2"] * 2 + ["h3"]
_SUBHEADING_TAGS = ["h2"] * 5 + ["h3"] * 4 + ["h4"] * 2 + ["h5", "h6"]
# Prefixes and suffixes combined with a landmark keyword to form a class name.
_PREFIXES = "site page top left box user post entry main".split()
_SUFFIXES = "area box wrap list right open inner content".split()
_BOILERPLATE_WORDS = [
    word
    for landmark, words in LANDMARK_WORDS.items()
    if landmark not in CONTENT
    for word in words.split()
]
_COMMENT_WORDS = "comments comment commentlist replies reply respond disqus".split()
# Landmark keywords that also have a meaning outside web design, so they can be an article section's topic.
_TOPICS = [
    "discussion responses feedback",
    "related side rail complementary recommended trending",
    "advertising advertisement sponsor",
    "notice cookie cookies consent gdpr alert modal dialog",
    "search form share sharing social login",
    "navigation menu tags pagination toolbar",
    "legal copyright foot header banner",
]


class _PageGenerator:
    """Generates one page using ``semantic`` tags, descriptive ``classes``, or ``bare`` divs or table cells."""

    def __init__(self, words: Sequence[str], seed: int) -> None:
        self.random = Random(seed)
        self.words = words
        self.lines = []
        self.style = self.random.choice(["semantic", "classes", "bare", "bare"])
        self.box = self.random.choice(
            ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</table>"]
        )
        # Boilerplate with landmark hints may be longer than the article.
        self.longest_aside = 200 if self.style != "bare" and self.happens(0.4) else 60
        # Fraction of boilerplate without landmark hints, outside and inside the article respectively.
        self.unnamed, self.unnamed_within = (
            (0.6, 0.6) if self.style == "bare" else (0.3, 0.0)
        )

    def page(self) -> str:
        top = self.some(self.notice, self.masthead, self.menu, self.menu, self.advert)
        before = self.some(self.sidebar, chance=0.2)
        after = self.some(self.teasers, chance=0.15) + self.some(
            self.comments, self.sidebar, self.form
        )
        bottom = self.some(self.advert, self.footer, self.footer, self.notice)
        self.unnamed = self.unnamed_within
        postscript = self.some(
            self.note, self.appendix, chance=0.2 * (self.style != "bare")
        )
        middle = before + self.article() + postscript + after
        if self.happens(0.15):
            middle = f'<div class="{self.misnomer()}">{middle}</div>'
        page = (
            top + (self.mark("main", middle) if self.happens(0.4) else middle) + bottom
        )
        return f"<html><body>{f'<form>{page}</form>' if self.happens(0.04) else page}</body></html>"

    def article(self) -> str:
        if self.style != "bare" and self.happens(0.04):
            return self.mark("article", self.line("p", self.prose(15, 120)))
        title = (
            ""
            if self.happens(0.1)
            else self.line(self.random.choice(_TITLE_TAGS), self.phrase(1, 12))
        )
        boilerplate_builders = [self.advert, self.menu, self.form] + [
            self.sidebar,
            self.notice,
        ] * (self.style != "bare")
        tag = "div" if self.happens(0.15) else "p"
        has_sections = self.happens(0.3)
        max_parts = 2 if self.style != "bare" and self.happens(0.2) else 9
        part_builders = [
            self.section if has_sections and self.happens(0.6) else self.passage
            for _ in self.times(1, max_parts)
        ]
        body = "".join(
            build(tag) + self.some(*boilerplate_builders, chance=0.08)
            for build in part_builders
        )
        if self.style != "bare":
            title = (
                self.mark("masthead", title + self.some(self.note, chance=0.7))
                if self.happens(0.3)
                else title
            )
            body += self.some(
                self.appendix, self.appendix, self.footer, self.comments, chance=0.25
            )
        body = f"<div>{body}</div>" if self.happens(0.3) else body
        if self.happens(0.08):
            # Page builders put the title and the body in separate but identical wrappers.
            depth = self.random.randint(1, 2)
            wrapper = f'<div class="{self.misnomer()}">'
            title, body = (
                wrapper * depth + part + "</div>" * depth for part in (title, body)
            )
        if self.happens(0.15):
            return self.mark(
                "main", title + self.mark("article", body) + self.some(self.note)
            )
        return self.mark("main" if self.happens(0.2) else "article", title + body)

    def section(self, tag: str) -> str:
        """Generate an article section whose id or class repeats its heading, which may contain landmark keywords."""
        words = self.topic()
        heading = (
            self.line(self.random.choice(["h2", "h3"]), " ".join(words))
            if self.happens(0.9)
            else ""
        )
        attribute = f' {"class" if heading and self.happens(0.15) else "id"}="{escape("-".join(words))}"'
        body = self.line(tag, self.prose(4, self.random.choice([20, 120])))
        body += "".join(self.passage(tag) for _ in self.times(0, 1))
        if self.happens(0.15):
            return heading.replace(">", f"{attribute}>", 1) + body
        container_tag = self.random.choice(["section", "section", "div"])
        heading = f"<header>{heading}</header>" if self.happens(0.12) else heading
        return f"<{container_tag}{attribute}>{heading}{body}</{container_tag}>"

    def topic(self) -> list[str]:
        word = self.random.choice(self.random.choice(_TOPICS).split())
        words = [word] * self.happens(0.8) + self.phrase(0, 1).split() or [
            self.phrase(1, 1)
        ]
        return self.random.sample(words, len(words))

    def appendix(self) -> str:
        """Generate comments or links that differ from an article section only in their id, class or text."""
        if self.happens(0.45):
            name = self.random.choice(
                _COMMENT_WORDS[:1] if self.happens(0.5) else _COMMENT_WORDS
            )
            body = self.paragraphs()
        else:
            name = escape("-".join(self.topic()))
            body = self.links(self.random.choice([2, 8]))
        container_tag = self.random.choice(["section", "section", "div"])
        attribute = self.random.choice(["id", "id", "class"])
        return f'<{container_tag} {attribute}="{name}">{self.headed(name, self.heading()) * self.happens(0.8)}{body}</{container_tag}>'

    def note(self) -> str:
        return self.plain("p", self.phrase(2, 6))

    def passage(self, tag: str) -> str:
        def render_items(item_tag: str, max_words: int) -> str:
            return "".join(
                self.line(item_tag, self.phrase(1, max_words)) for _ in self.times(2, 4)
            )

        def render_optional_label(label_tag: str) -> str:
            return self.line(label_tag, self.phrase(1, 4)) if self.happens(0.6) else ""

        match self.random.randrange(22):
            case 0:
                return f"<ul>{render_items('li', 12)}</ul>"
            case 1:
                return f"<table>{render_optional_label('caption')}<tr>{render_items('th', 2)}</tr><tr>{render_items('td', 4)}</tr></table>"
            case 2:
                return f"<blockquote>{self.line('p', self.prose(2, 40))}{render_optional_label('footer')}</blockquote>"
            case 3:
                return self.line(
                    self.random.choice(["pre", "figcaption", tag]), self.phrase(1, 20)
                )
            case 4 | 5:
                return self.subheading() + self.line(tag, self.prose(9, 90))
            case 6:
                return self.subheading() + f"<ol>{render_items('li', 8)}</ol>"
            case 7:
                container_tag, term_tag, description_tag = self.random.choice(
                    [("dl", "dt", "dd"), ("details", "summary", "p")]
                )
                return f"<{container_tag}>{render_optional_label(term_tag)}{self.line(description_tag, self.prose(2, 50))}</{container_tag}>"
            case 8:
                credit = f" © {self.phrase(1, 2)}" * self.happens(0.5)
                return f"<figure><img>{self.line('figcaption', self.phrase(1, 12) + credit)}</figure>"
            case 9 | 10 if self.style != "bare":
                # Notes, listings and footnotes have wrappers with no landmark hints.
                inner_html = render_optional_label("p") + self.line(
                    self.random.choice(["p", "pre", "li"]), self.prose(1, 40)
                )
                return f"<div>{inner_html}</div>"
            case _:
                return self.line(
                    tag, self.prose(1, self.random.choice([8, 60, 60, 200]))
                )

    def subheading(self) -> str:
        """Generate an article subheading, sometimes as an anchor link."""
        tag = self.random.choice(_SUBHEADING_TAGS)
        text = self.phrase(1, 7)
        self.lines.append(text)
        return f"<{tag}{self.header_class()}>{self.plain('a' if self.happens(0.2) else 'span', text)}</{tag}>"

    def header_class(self) -> str:
        """Occasionally return a "header" class attribute, as found on both article and boilerplate headings."""
        return f' class="{self.compound("header")}"' * self.happens(0.1)

    def masthead(self) -> str:
        return self.mark(
            "masthead",
            self.plain(self.random.choice(["div", "p", "h1"]), self.phrase(1, 4)),
        )

    def menu(self) -> str:
        return self.mark("menu", self.links(2))

    def sidebar(self) -> str:
        description = self.paragraphs() * self.happens(0.5)
        description = (
            f"<article>{description}</article>"
            if self.style == "semantic" and self.happens(0.2)
            else description
        )
        links = self.links(8) * (not description or self.happens(0.7))
        return self.mark(
            "sidebar", self.heading() * self.happens(0.8) + description + links
        )

    def teasers(self) -> str:
        """Generate related-article cards with no class or id, each with a linked title and a short summary."""
        card_template = (
            "<article>{}</article>"
            if self.style == "semantic" and self.happens(0.6)
            else "<div>{}</div>"
        )
        cards = (
            card_template.format(
                f"<h3>{self.plain('a', self.phrase(2, 8))}</h3>{self.plain('p', self.prose(6, 25))}"
            )
            for _ in self.times(2, 4)
        )
        container_tag = (
            "section" if self.style == "semantic" and self.happens(0.6) else "div"
        )
        return f"<{container_tag}>{self.heading() * self.happens(0.8)}{''.join(cards)}</{container_tag}>"

    def footer(self) -> str:
        legal_notice = self.plain(
            self.random.choice(["p", "span"]),
            "© " * self.happens(0.7) + self.prose(3, 25),
        )
        return self.mark("footer", legal_notice + self.links(2) * self.happens(0.4))

    def form(self) -> str:
        prompt = self.plain("p", self.prose(3, 20))
        field = f"<label>{escape(self.phrase(1, 2))}<input></label>"
        if self.style != "bare" and self.happens(0.5):
            return self.mark(
                "form",
                self.some(self.heading)
                + prompt
                + f"<form>{field}</form>" * self.happens(0.5),
            )
        return f"<form>{prompt}{field}</form>"

    def notice(self) -> str:
        return self.mark(
            "notice",
            self.some(self.heading, chance=0.2) + self.plain("p", self.prose(6, 30)),
        )

    def advert(self) -> str:
        return self.mark(
            "advert",
            self.plain(self.random.choice(["a", "span", "p"]), self.prose(2, 16)),
        )

    def comments(self) -> str:
        templates = ["<div>{}</div>"] * 3 + [
            "{}",
            '<div class="comment">{}</div>',
            "<article>{}</article>",
            "<li>{}</li>",
        ]
        # The HTML standard marks up each comment as a plain <article>, with no other hint.
        is_implicit = self.style == "semantic" and self.happens(0.25)
        template = (
            "<article>{}</article>"
            if is_implicit
            else templates[0] if self.style == "bare" else self.random.choice(templates)
        )
        author_tag = self.random.choice(["header", "footer"]) if is_implicit else "b"
        comments = (
            template.format(
                self.plain(author_tag, self.phrase(1, 2)) * self.happens(0.7)
                + self.paragraphs(1)
            )
            for _ in self.times(1, 4)
        )
        thread = self.heading() * self.happens(0.7) + "".join(comments)
        return (
            f"<section>{thread}</section>"
            if is_implicit
            else self.mark("comments", thread)
        )

    def paragraphs(self, max_count: int = 3) -> str:
        paragraph_range = self.times(1, 1 if self.style == "bare" else max_count)
        return "".join(
            self.plain("p", self.prose(2, self.longest_aside)) for _ in paragraph_range
        )

    def heading(self) -> str:
        tag = self.random.choice(_SUBHEADING_TAGS)
        return f"<{tag}{self.header_class()}>{escape(self.phrase(1, 3))}</{tag}>"

    def headed(self, name: str, content: str) -> str:
        """Randomly insert ``name`` into the leading heading, since boilerplate can also repeat its class or id there."""
        repeats_name = content.startswith(("<h2>", "<h3>", "<h4>")) and self.happens(
            0.4
        )
        return (
            content.replace(">", f">{name.replace('-', ' ')} ", 1)
            if repeats_name
            else content
        )

    def mark(self, section_type: str, content: str) -> str:
        tag, landmark = _SECTION_MARKUP[section_type]
        misleading_class = (
            self.misnomer() if landmark in CONTENT and self.happens(0.2) else ""
        )
        if (
            self.style == "semantic"
            and tag not in ("div", "section")
            and self.happens(0.9)
        ):
            return f'<{tag} class="{self.name(landmark) * self.happens(0.3)} {misleading_class}">{content}</{tag}>'
        if self.happens(self.unnamed) or (self.style, section_type) == (
            "bare",
            "article",
        ):
            return (
                f'<div class="{misleading_class}">{content}</div>'
                if misleading_class
                else self.box.format(content)
            )
        container_tag = (
            "section"
            if self.style == "semantic"
            and self.happens(0.7 if tag == "section" else 0.2)
            else "div"
        )
        attribute = "id" if self.happens(0.3) else "class"
        name = self.name(landmark)
        content = (
            content
            if landmark in CONTENT or section_type == "masthead"
            else self.headed(name, content)
        )
        return f'<{container_tag} {attribute}="{name} {misleading_class}">{content}</{container_tag}>'

    def name(self, landmark: str) -> str:
        """Sample a class or id for a landmark, favouring its first keywords, which are the most common."""
        words = LANDMARK_WORDS[landmark].split()
        word = self.random.choice(words[:2] if self.happens(0.6) else words)
        return self.compound(word) if self.happens(0.4) else word

    def misnomer(self) -> str:
        """Sample a misleading, boilerplate-like class for an element that contains the article."""
        word = self.random.choice(
            ["sidebar", "comments", "widget"]
            if self.happens(0.4)
            else _BOILERPLATE_WORDS
        )
        return self.compound(word) if self.happens(0.7) else word

    def compound(self, word: str) -> str:
        prefix = self.random.choice(_PREFIXES)
        suffix = self.random.choice(_SUFFIXES)
        return self.random.choice(
            [f"{prefix}-{word}", f"{word}-{suffix}", f"{prefix}-{word}-{suffix}"]
        )

    def links(self, max_words: int) -> str:
        links = [self.plain("a", self.phrase(1, max_words)) for _ in self.times(2, 6)]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self.happens(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def line(self, tag: str, text: str) -> str:
        """Record ``text`` as main text and render it as an element, sometimes with a leading link."""
        self.lines.append(text)
        n_link_chars = self.random.randint(1, 30) * self.happens(0.15)
        return f"<{tag}>{self.plain('a', text[:n_link_chars])}{escape(text[n_link_chars:])}</{tag}>"

    def plain(self, tag: str, text: str) -> str:
        return f"<{tag}>{escape(text)}</{tag}>"

    def phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self.random.choices(self.words, k=self.random.randint(min_words, max_words))
        )

    def prose(self, min_words: int, max_words: int) -> str:
        return self.phrase(min_words, max_words) + "."

    def some(self, *builders: Callable[[], str], chance: float = 0.5) -> str:
        return "".join(build() for build in builders if self.happens(chance))

    def times(self, min_count: int, max_count: int) -> range:
        return range(self.random.randint(min_count, max_count))

    def happens(self, chance: float) -> bool:
        return self.random.random() < chance


def generate_synthetic_page(words: Sequence[str], seed: int) -> tuple[str, str]:
    """Generate a page from ``words`` and return its HTML and ground-truth main text."""
    generator = _PageGenerator(words, seed)
    return generator.page(), "\n".join(generator.lines)
