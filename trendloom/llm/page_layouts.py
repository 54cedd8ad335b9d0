"""Data augmentation for the block labeller: synthetic page layouts filled with crawled text.

A sample of pages covers few templates, and only pages with semantic markup can be labelled.
Rendering their words in random layouts gives exact labels for the other cases too: pages that
identify components by CSS class, and pages with no markup hints, where a block can only be
classified from its neighbours.
"""

import string
from collections.abc import Sequence
from html import escape
from random import Random

from trendloom.llm.html_blocks import Block, extract_text_blocks

# Sentinel that marks main text until the page is parsed. Unicode reserves it for internal use.
MAIN_TEXT_MARKER = "\ufdd0"

# Maps each page component to its semantic HTML tag, if any, and its common CSS class names.
PAGE_COMPONENTS = {
    "advert": ("", "ad ads advert advertisement ad-slot promo sponsored banner"),
    "article": (
        "article",
        "article-body post entry-content story post-content content",
    ),
    "comments": ("", "comments comment-list post-comments discussion responses"),
    "footer": ("footer", "footer site-footer copyright"),
    "form": ("form", "newsletter signup search subscribe login"),
    "header": ("header", "header site-header masthead topbar"),
    "main": ("main", "main content main-content"),
    "menu": ("nav", "nav menu navbar main-menu breadcrumbs pagination"),
    "notice": ("", "cookie-notice consent notice alert popup gdpr"),
    "sidebar": ("aside", "sidebar widget related related-posts share social"),
}

# CSS class names for layout-only wrapper elements.
WRAPPER_CLASSES = "container wrapper page row column inner box body text content main"

# Boilerplate phrases for the components around an article.
NOTICES = [
    "We use cookies on this site. Accept our privacy policy.",
    "Please enable JavaScript",
]
ADVERTS = [
    "Advertisement",
    "Sponsored",
    "Buy now and save",
    "Click here for this offer",
]
FORMS = [
    "Subscribe to our newsletter",
    "Sign up",
    "Log in",
    "Search",
    "Your email address",
]
COMMENTS = ["Comments", "3 comments", "Reader comments", "Leave a reply", "Responses"]
SIDEBARS = ["Related articles", "Most read", "Share this", "Follow us", "Popular posts"]
FOOTERS = [
    "Copyright. All rights reserved.",
    "Terms of use and privacy policy",
    "Contact us",
]


def generate_random_page(
    words: Sequence[str], rng: Random
) -> tuple[list[Block], list[bool]]:
    """Generate a random page from ``words`` and return its blocks and their main-text labels."""
    blocks = extract_text_blocks(_LayoutGenerator(words, rng).page())
    labels = [MAIN_TEXT_MARKER in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(MAIN_TEXT_MARKER, ""))
        for block in blocks
    ], labels


class _LayoutGenerator:
    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.rng = words, rng
        # Probabilities that a component gets a semantic tag or, failing that, a descriptive class.
        markup_styles = [(1, 1), (1, 0.6), (0, 1), (0.3, 0.6), (0, 0), (0, 0)]
        self.by_tag, self.by_class = rng.choice(markup_styles)
        self.paragraph = rng.choice(
            ["<p>{}</p>"] * 5 + ["<div>{}</div>"] * 2 + ["{}<br><br>"]
        )
        self.in_table = not self.by_tag and self.chance(0.2)

    def page(self) -> str:
        before = self.some(
            [self.notice, self.header, self.menu, self.advert, self.form], 0.5
        )
        before += self.some([self.sidebar], 0.2)
        after = self.some([self.comments, self.sidebar, self.advert, self.form], 0.4)
        content = self.some([self.menu, self.advert], 0.1) + self.article()
        if self.chance(0.3):
            content = self.part("main", content + after)
            after = ""
        elif self.chance(0.3):
            content = self.part("main", content)
        after += self.some([self.footer], 0.8) + self.some([self.notice], 0.2)
        if self.chance(0.1):
            return self.article() if self.chance(0.5) else self.body()
        if self.in_table:
            body = f"<table><tr>{before}</tr><tr>{content}{after}</tr></table>"
        elif self.chance(0.07):
            body = self.some([self.menu, self.links], 0.6) + self.body() + self.footer()
        else:
            body = self.wrapped(before + self.wrapped(content) + after)
        return f"<html><body>{body}</body></html>" if self.chance(0.9) else body

    def article(self) -> str:
        return self.part("main" if self.chance(0.15) else "article", self.body())

    def body(self) -> str:
        """Render the headline and article text. Embedded boilerplate usually has markup hints."""
        title = "<{0}>{1}</{0}>".format(
            self.pick("h1 h1 h1 h1 h2 div"), MAIN_TEXT_MARKER + self.text(1, 12)
        )
        inline_renderers = (
            [self.advert, self.sidebar, self.form] if self.by_class else []
        )
        num_blocks = self.rng.choice([1, 1, 2, 3, 4, 6, 9, 14, 24])
        blocks = [
            self.main_block() + self.some(inline_renderers, 0.04)
            for _ in range(num_blocks)
        ]
        if self.chance(0.15):
            blocks.insert(
                num_blocks // 2,
                f"</section>{self.some(inline_renderers, 0.3)}<section>",
            )
            blocks = ["<section>", *blocks, "</section>"]
        trailing_html = (
            self.some([self.comments, self.footer, self.menu], 0.15)
            if inline_renderers
            else ""
        )
        return (
            self.wrapped(title * self.chance(0.9))
            + self.wrapped("".join(blocks))
            + trailing_html
        )

    def main_block(self) -> str:
        def render_items(tag: str) -> str:
            return self.repeated(
                lambda: f"<{tag}>{MAIN_TEXT_MARKER}{self.text(1, 15)}</{tag}>", 4
            )

        if self.chance(0.8):
            link = f" {self.link()} {self.text(1, 30)}" if self.chance(0.2) else ""
            return self.paragraph.format(
                MAIN_TEXT_MARKER + self.text(1, self.rng.choice([2, 150, 150])) + link
            )
        return self.rng.choice(
            [
                lambda: "<{0}>{1}</{0}>".format(
                    self.pick("h2 h3 h4 pre"), MAIN_TEXT_MARKER + self.text(1, 9)
                ),
                lambda: "<{0}>{1}</{0}>".format(self.pick("ul ol"), render_items("li")),
                lambda: "<{0}>{1}</{0}>".format(
                    self.pick("blockquote section"), render_items("p")
                ),
                lambda: f"<table><tr>{render_items('th')}</tr><tr>{render_items('td')}</tr></table>",
                lambda: f"<figure><figcaption>{MAIN_TEXT_MARKER}{self.text(2, 20)}</figcaption></figure>",
            ]
        )()

    def header(self) -> str:
        site_title = "<{0}>{1}</{0}>".format(self.pick("h1 div p"), self.link())
        return self.part("header", site_title + self.some([self.blurb, self.menu], 0.4))

    def menu(self) -> str:
        return self.part("menu", self.links())

    def notice(self) -> str:
        button = "<button>OK</button>" if self.chance(0.5) else ""
        return self.part("notice", self.blurb(NOTICES) + button)

    def advert(self) -> str:
        return self.part("advert", self.blurb(ADVERTS) + self.some([self.link], 0.3))

    def form(self) -> str:
        controls = (
            f"<label>{self.text(1, 3)}</label><input><button>{self.text(1, 2)}</button>"
        )
        return self.part("form", self.blurb(FORMS) + controls)

    def sidebar(self) -> str:
        tag = self.pick("div article" if self.by_tag else "div")

        def render_teaser() -> str:
            return f"<{tag}><h3>{self.link()}</h3><p>{self.text(5, 30)}</p></{tag}>"

        heading = f"<h3>{self.phrase(SIDEBARS, 3)}</h3>" * self.chance(0.6)
        if self.chance(0.3):
            return self.part("sidebar", heading + self.repeated(render_teaser, 4))
        return self.part("sidebar", heading + self.some([self.links, self.blurb], 0.7))

    def footer(self) -> str:
        return self.part("footer", self.some([self.links], 0.5) + self.blurb(FOOTERS))

    def comments(self) -> str:
        tag = self.pick("div li article" if self.by_class == 1 else "div li")
        has_author, reply_link = self.chance(0.6), (
            "<a href=#>Reply</a>" if self.chance(0.4) else ""
        )

        def render_comment() -> str:
            author = f"<div>{self.text(1, 3)}</div>" if has_author else ""
            return f"<{tag}>{author}<p>{self.text(2, 100)}</p>{reply_link}</{tag}>"

        heading = "<{0}>{1}</{0}>".format(
            self.pick("h2 h3 h4"), self.phrase(COMMENTS, 2)
        )
        return self.part(
            "comments", heading * self.chance(0.7) + self.repeated(render_comment, 6)
        )

    def part(self, component: str, inner_html: str) -> str:
        tag, class_names = PAGE_COMPONENTS[component]
        if tag and self.chance(self.by_tag):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            self.pick(class_names)
            if self.chance(self.by_class)
            else self.meaningless_name()
        )
        is_cell = self.in_table and component != "main" and "<td" not in inner_html
        tag = "td" if is_cell else self.pick("div div div section")
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def wrapped(self, inner_html: str) -> str:
        while self.chance(0.25):
            class_name = (
                self.pick(WRAPPER_CLASSES)
                if self.chance(0.5)
                else self.meaningless_name()
            )
            inner_html = f'<div class="{class_name}">{inner_html}</div>'
        return inner_html

    def links(self) -> str:
        if self.chance(0.3):
            return self.repeated(lambda: f"{self.link()} | ", 7)
        return f"<ul>{self.repeated(lambda: f'<li>{self.link()}</li>', 7)}</ul>"

    def link(self) -> str:
        return f'<a href="/">{self.text(1, 6)}</a>'

    def blurb(self, phrases: Sequence[str] = ()) -> str:
        text = self.phrase(phrases, 80 if self.by_class else 30)
        return f"<p>{text}</p>" if self.chance(0.5) else text

    def phrase(self, phrases: Sequence[str], max_words: int) -> str:
        return (
            self.rng.choice(phrases)
            if phrases and self.chance(0.5)
            else self.text(1, max_words)
        )

    def text(self, min_words: int, max_words: int) -> str:
        num_words = round(
            min_words * (max_words / min_words) ** self.rng.triangular(0, 1, 0.8)
        )
        start = self.rng.randrange(max(len(self.words) - num_words, 1))
        return escape(
            " ".join(self.words[start : start + num_words]).replace(
                MAIN_TEXT_MARKER, "?"
            )
        )

    def meaningless_name(self) -> str:
        return "".join(
            self.rng.choices(string.ascii_lowercase + "---", k=self.rng.randrange(12))
        )

    def some(self, renderers: list, probability: float) -> str:
        fragments = [render() for render in renderers if self.chance(probability)]
        return "".join(
            self.rng.sample(fragments, len(fragments))
            if self.chance(0.3)
            else fragments
        )

    def repeated(self, render, max_count: int) -> str:
        return "".join(render() for _ in range(self.rng.randint(1, max_count)))

    def pick(self, choices: str) -> str:
        return self.rng.choice(choices.split())

    def chance(self, probability: float) -> bool:
        return self.rng.random() < probability
