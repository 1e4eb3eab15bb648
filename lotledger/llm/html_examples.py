"""Synthetic labelled pages for bootstrapping a block labeller until hand-labelled pages are available.

Each page is assembled at random from common website sections. Sections are marked up with semantic tags, class
names, or neither, so that the labeller also learns to use words, links and block order.
"""

import html
import random
import re
import string
from functools import cache

from lotledger.llm.html_extraction import BlockLabeller, fit_labeller

# Maps each page section to its semantic tags and common class names.
PAGE_SECTIONS = {
    "article": (
        "article article main",
        "article body content entry main post story text",
    ),
    "menu": (
        "nav",
        "breadcrumb breadcrumbs crumbs links menu nav navbar navigation pager pagination tabs toolbar",
    ),
    "header": ("header", "banner brand head header logo masthead top topbar"),
    "footer": ("footer", "bottom colophon contentinfo copyright foot footer legal"),
    "sidebar": (
        "aside",
        "aside complementary more popular rail recommended related side sidebar teaser widget",
    ),
    "notice": (
        "dialog",
        "alert consent cookie cookies disclaimer gdpr modal notice notification overlay popup",
    ),
    "advert": (
        "",
        "ad ad ad ads adsbygoogle advert advertisement promo promotion sponsor sponsored",
    ),
    "form": ("form", "form login newsletter search signup subscribe"),
    "comments": (
        "",
        "comment comments comments discussion disqus feedback replies reply responses reviews thread",
    ),
    "sharing": ("", "actions share sharing social tags"),
}
# Generic class names that carry no signal about an element's content.
NEUTRAL_NAMES = "block box col column container grid inner item layout outer page row section site wrap wrapper".split()

# Typical boilerplate phrases for each section.
PHRASES = {
    "menu": "Home|About|About us|Contact|News|Blog|Products|Help|Next|Previous|Log in|Skip to content",
    "footer": "&copy; 2020|Copyright 2024|All rights reserved.|Privacy policy|Terms of use|Imprint|Powered by",
    "sidebar": "Related articles|Related posts|Most read|Popular|You may also like|Read more|Categories|Archive",
    "notice": "We use cookies to improve your experience.|This site uses cookies.|Accept all|Enable JavaScript",
    "advert": "Advertisement|Sponsored|Sponsored:|Buy now|Special offer|Click here|Save 50% today",
    "form": "Subscribe to our newsletter|Sign up|Your email|Search|Submit|Password|Send",
    "comments": "Comments|3 comments|Reader comments|Leave a reply|Reply|says:|wrote:|Posted by|2 days ago",
    "sharing": "Share|Share this|Tweet|Print|Email|Tags:|Follow us",
}
_FUNCTION_WORDS = "the of and to a in is that for it with as this we our your you by all de la le der die und".split()


class _SyntheticPage(random.Random):
    """A randomly generated page, with its markup in `html` and its main-content texts in `main_blocks`."""

    def __init__(self, seed: str, vocabulary: list[str]):
        super().__init__(seed)
        self._vocabulary = vocabulary
        self.main_blocks = []
        self._separators = self.choice(
            [[" "]] * 4 + [[" ", f" {self.choice('||-/>')} "]]
        )
        self._nesting = self.choice([0.05, 0.2, 0.5])
        self._tagged, self._named = self.choice(
            [(1, 0), (1, 0.5), (0.5, 1), (0, 1), (0, 1), (0.5, 0.5), (0, 0)]
        )
        self._is_marked = 1 in (self._tagged, self._named)
        self._is_table = not self._tagged and self.flip(0.25)
        # Some frameworks wrap the whole page in a single form, which cannot contain nested forms.
        self._is_form = self.flip(0.07)

        def sample_sections(*sections: str) -> str:
            return "".join(
                self.part(name)
                for name in self.sample(sections, len(sections))
                if self.random() < 0.55
            )

        preamble = sample_sections("menu", "advert", "sidebar") * self.flip(0.4)
        article = self.article() if self.flip(0.96) else ""
        content = (
            preamble
            + article
            + sample_sections("comments", "sidebar", "advert", "sharing", "form")
            * self.flip(0.8)
        )
        if self.flip(0.5):
            tag = "main" if self.flip(self._tagged) else "div"
            content = self.element(tag, content, self.choice(["content", "main", ""]))
        if self._tagged == 1 and self.flip(0.1):
            content = self.element(
                "div",
                content,
                f"content-sidebar-{self.choice(['wrap', 'wrapper', 'layout'])}",
            )
        body = (
            sample_sections("header", "menu", "notice", "advert")
            + content
            + sample_sections("footer", "footer", "notice")
        )
        body = article if self.flip(0.12) else body
        self.html = self.wrapped(
            f"<table><tr>{body}</table>" if self._is_table else body
        )
        if self._is_form and article:
            self.html = self.element("form", self.html, "form" * self.flip(0.5))
        if self.flip(0.9):
            self.html = f"<html><head><title>{self.prose(2, 8)}</title></head><body>{self.html}</body></html>"

    def flip(self, probability: float) -> bool:
        return self.random() < probability

    def prose(self, min_words: int, max_words: int) -> str:
        """Generate text with a log-uniform word count. Some pages use separators that make it resemble a menu."""
        count = round(min_words * (max_words / min_words) ** self.random())
        return self.choice(self._separators).join(
            self.choices(self._vocabulary, k=count)
        )

    def element(self, tag: str, content: str, class_name: str = "") -> str:
        random_class = "".join(
            self.choices(string.ascii_lowercase, k=5 * self.flip(0.2))
        )
        classes = [
            class_name,
            self.choice(NEUTRAL_NAMES) * self.flip(0.2),
            random_class,
        ]
        return (
            f'<{tag} class="{" ".join(classes)}">{content}</{tag}>'
            if any(classes)
            else f"<{tag}>{content}</{tag}>"
        )

    def wrapped(self, content: str) -> str:
        if self.flip(0.04):
            return f"<table><tr><td>{content}</td></tr></table>"
        return (
            self.wrapped(self.element("div", content))
            if self.flip(self._nesting)
            else content
        )

    def marked(self, section: str, content: str, inside_article: bool = False) -> str:
        tags, classes = (values.split() for values in PAGE_SECTIONS[section])
        has_semantic_tag = bool(tags) and self.flip(self._tagged)
        has_class = self.flip(self._named) or (
            not has_semantic_tag and (inside_article or self._tagged == 1)
        )
        tag = self.choice(
            tags if has_semantic_tag else ["div", "div", "div", "section"]
        )
        class_name = self.choice(classes) * has_class
        if section not in ("article", "header") and (has_class or has_semantic_tag):
            content = (
                self.element("div", content, self.compound(class_name))
                if self.flip(0.25)
                else content
            )
            class_name = self.compound(class_name) if self.flip(0.25) else class_name
        if self._is_table and not inside_article:
            return "<tr>" * self.flip(0.6) + self.element("td", content, class_name)
        return self.element(tag, self.wrapped(content), class_name)

    def compound(self, class_name: str) -> str:
        """Append an article class name, as boilerplate sections do in `comment-body` or `related-story`."""
        return f"{class_name}-{self.choice(PAGE_SECTIONS['article'][1].split())}"

    def says(self, section: str, max_words: int) -> str:
        phrase = self.choice(PHRASES.get(section, PHRASES["menu"]).split("|"))
        filler = self.prose(1, max_words)
        return self.choice(
            [phrase, f"{phrase} {filler}", f"{filler} {phrase}", filler, filler]
        )

    def links(self, section: str, max_words: int) -> str:
        links = [
            f'<a href="/">{self.says(section, max_words)}</a>'
            for _ in range(self.randint(1, 7))
        ]
        if self.flip(0.6):
            return self.element(
                self.choice(["ul", "ul", "ol"]),
                "".join(f"<li>{link}</li>" for link in links),
            )
        return self.element(
            self.choice(["div", "p"]), self.choice([" ", " | ", "<br>"]).join(links)
        )

    def line(self, section: str, max_words: int) -> str:
        tag = self.choice(["p", "p", "div"])
        return f"<{tag}>{self.says(section, max_words)}</{tag}>"

    def heading(self, section: str) -> str:
        title = self.choice(PHRASES[section].split("|")[:4])
        return self.element(self.choice(["h2", "h3", "h4"]), title) * self.flip(0.7)

    def comment(self, tag: str, class_name: str) -> str:
        author = (
            f"<div>{self.prose(1, 2)} {self.choice(PHRASES['comments'].split('|')[4:])}</div>"
            * self.flip(0.6)
        )
        block_tags = self.choices(
            ["p", "blockquote", "pre", "dd"],
            [20, 2, 1, 1],
            k=self.choice([1, 1, 1, 2, 3]),
        )
        text = "".join(
            f"<{block_tag}>{self.prose(4, 90)}</{block_tag}>"
            for block_tag in block_tags
        )
        for wrapper_tag in ("div", "article"):
            text = (
                self.element(wrapper_tag, text, self.compound(class_name))
                if class_name and self.flip(0.3)
                else text
            )
        return self.element(tag, author + text, class_name)

    def part(self, section: str, inside_article: bool = False) -> str:
        if section == "form" and self._is_form:
            return ""
        if section in ("menu", "sharing"):
            content = self.links(section, 2)
        elif section == "header":
            content = self.element(self.choice(["h1", "div", "p"]), self.prose(1, 8))
            content += self.links(section, 2) * self.flip(0.5)
        elif section == "sidebar":
            widgets = [
                self.links(section, 9),
                self.line(section, 70),
                self.element("article", self.line(section, 40)),
            ]
            content = self.heading(section) + "".join(
                self.choices(widgets, [5, 3, 1], k=self.randint(1, 2))
            )
        elif section == "comments":
            tag = self.choice(["div", "div", "li", "article"])
            class_name = "comment" * self.flip(0.7 * self._named)
            thread = "".join(
                self.comment(tag, class_name) for _ in range(self.randint(1, 5))
            )
            content = self.heading(section) + (
                self.element(self.choice(["ul", "ol"]), thread)
                if tag == "li"
                else thread
            )
        elif section == "form":
            tags = (tag for tag in ("p", "label", "button") if self.flip(0.7))
            content = "".join(self.element(tag, self.says(section, 12)) for tag in tags)
        else:
            content = self.choice(
                [self.says(section, 60), self.line(section, 60)]
            ) + self.links(section, 3) * self.flip(0.3)
        return self.marked(section, content, inside_article)

    def main(self, tag: str, min_words: int, max_words: int) -> str:
        # When the markup identifies the article, its text is main content even if it reads like a footer or advert.
        use_boilerplate = self._is_marked and self.flip(0.25)
        section = self.choice([*PHRASES, "footer", "footer"])
        words = (
            self.says(section, max_words)
            if use_boilerplate
            else self.prose(min_words, max_words)
        ).split()
        self.main_blocks.append(html.unescape(" ".join(words)))
        if len(words) > 5 and self.flip(0.25):
            start = self.randrange(len(words) - 2)
            words[start : start + 2] = [
                '<a href="/">',
                *words[start : start + 2],
                "</a>",
            ]
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def passage(self, paragraph_tag: str, min_words: int) -> str:
        kind = self.choices(
            ["paragraph", "heading", "list", "quote", "table", "interruption"],
            [30, 3, 2, 2, 1, 3],
        )[0]
        if kind == "heading":
            return self.main(self.choice(["h2", "h3", "h4"]), 1, 10) + self.main(
                paragraph_tag, min_words, 150
            )
        if kind == "list":
            items = (self.main("li", 1, 30) for _ in range(self.randint(2, 5)))
            return self.element(self.choice(["ul", "ol"]), "".join(items))
        if kind == "quote":
            return self.main(
                self.choice(["blockquote", "pre", "figcaption", "dd"]), 3, 60
            )
        if kind == "table":
            rows = (
                "".join(self.main(cell_tag, 1, 8) for _ in range(2))
                for cell_tag in ("th", "td", "td")
            )
            return f"<table><tr>{'</tr><tr>'.join(rows)}</tr></table>"
        if kind == "interruption":
            return self.part(
                self.choice(
                    ["advert", "advert", "sidebar", "form", "sharing", "notice", "menu"]
                ),
                True,
            )
        return self.main(paragraph_tag, min_words, 150)

    def article(self) -> str:
        title = (
            self.main(self.choice(["h1", "h1", "h1", "h2"]), 1, 14)
            if self.flip(0.85)
            else ""
        )
        if title and self._is_marked and self.flip(0.3):
            class_name = f"{self.choice(['article', 'entry', 'post'])}-{self.choice(['header', 'head', 'title'])}"
            wrapper_tag, class_name = self.choice(
                [("div", class_name), ("header", class_name), ("header", "")]
            )
            title = self.element(wrapper_tag, title, class_name)
        tag = self.choice(["p"] * 6 + ["div"])
        min_words = self.choice([1, 8]) if self._tagged + self._named else 8
        count = round(30 ** self.random()) - 1
        passages = [
            self.main(tag, min_words, 150),
            *(self.passage(tag, min_words) for _ in range(count)),
        ]
        wrap_probability = self.choice([0, 0, 0.1, 0.3, 0.9]) * self._is_marked
        wrapper_tags = self.choice(
            [["section"], ["div"], ["section", "div", "blockquote", "figure"]]
        )
        text = "".join(
            (
                self.element(self.choice(wrapper_tags), passage)
                if self.flip(wrap_probability)
                else passage
            )
            for passage in passages
        )
        if self.flip(0.3):
            class_name = self.choice(["body", "content"]) * self.flip(self._named)
            text = self.element(self.choice(["div", "section"]), text, class_name)
        trailing_sections = "".join(
            self.part(section, True)
            for section in ("sharing", "footer", "comments")
            if self.flip(0.12)
        )
        content = title + text + trailing_sections
        return (
            content
            if not self._tagged + self._named and self.flip(0.3)
            else self.marked("article", content)
        )


def generate_synthetic_pages(count: int, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Generate `count` pages of random words as (HTML, main block texts) pairs."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        for _ in range(3000)
    ]
    # Include boilerplate words, since an article can also mention cookies or comments.
    vocabulary = (
        random_words
        + _FUNCTION_WORDS * 40
        + re.findall(r"[^ |]+", html.unescape(" ".join(PHRASES.values())))
    )
    pages = (_SyntheticPage(f"{seed}/{index}", vocabulary) for index in range(count))
    return [(page.html, page.main_blocks) for page in pages]


@cache
def starter_labeller() -> BlockLabeller:
    """Return a labeller trained on synthetic pages. Training takes 20 to 45 seconds, once per process."""
    return fit_labeller(generate_synthetic_pages(10_000), steps=900)
