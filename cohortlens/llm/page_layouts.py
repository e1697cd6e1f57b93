"""Generate synthetic labelled HTML pages to train content extraction on more layouts than a single site provides.

Features never depend on a page's vocabulary, so these pages use only two words: one for main content and one for
boilerplate. The tag and class names below are training examples, not extraction rules. Their weights are learned
by fitting on these pages together with the caller's own.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

MAIN_WORD, OTHER_WORD = "main", "other"

# Maps each kind of boilerplate to its semantic HTML tags and its commonly used classes, ids and roles.
_BOILERPLATE_PARTS = {
    "header": ("header", "header site-header masthead banner topbar top head branding"),
    "footer": (
        "footer",
        "footer site-footer foot bottom contentinfo copyright legal colophon",
    ),
    "sidebar": ("aside", "sidebar side widget complementary rail related recommended"),
    "menu": (
        "nav menu",
        """menu nav navbar navigation main-menu breadcrumb breadcrumbs pager pagination toc tags share sharing
        social social-links related-posts""",
    ),
    "advert": (
        "aside",
        "ad ad ads advert adverts advertisement advertising ad-unit adBox adsbygoogle banner promo sponsor sponsored",
    ),
    "notice": (
        "dialog noscript template",
        "cookie cookies cookie-banner consent gdpr notice notice alert alertdialog dialog disclaimer modal popup",
    ),
    "form": ("form", "newsletter subscribe signup search login"),
    "media": ("audio canvas object svg video", "player"),
    "comments": (
        "aside",
        """comments comments comments-box comments-wrap comment comment-list commentlist commentsArea disqus_thread
        replies reply respond""",
    ),
}
_TITLE_CLASSES = "article-header entry-header headline post-head title".split()
_ARTICLE_CLASSES = "article articleBody content entry entry-content main post post-body story text".split()

# Classes that describe a page or section using words that would otherwise indicate boilerplate.
_MODIFIER_CLASSES = """comments-open has-comments no-comments has-sidebar with-nav no-ads ad-free tag-social category-advertising
    sticky-header menu-closed wrapper container page row""".split()
_TOPICS = "introduction methods results discussion work studies effects history background conclusion".split()
_SYNTAX_HIGHLIGHT_CLASSES = "comment hljs-comment hljs-keyword token string".split()
_INLINE_TAGS = "a a a b i em strong small span span".split()
_HIDDEN_ATTRIBUTES = ("hidden", 'style="display: none"', 'aria-hidden="true"')


class _LayoutGenerator(random.Random):
    """Random HTML generator for one page. The ``story*`` methods build main content; ``furniture``, boilerplate."""

    def __init__(self, seed: int):
        super().__init__(seed)
        self._is_tiny = self.chance(0.25)
        self._longest = (
            3 if self._is_tiny else self.choice([6, 12, 20, 40, 40, 80, 80, 150, 400])
        )

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def words(self, min_words: int, max_words: int, word: str = OTHER_WORD) -> str:
        count = (
            self.choice([1, 1, 2, 3, 5])
            if self._is_tiny
            else self.randint(min_words, max(min_words, max_words))
        )
        return f" {word}" * count + " "

    def several(self, make_fragment, min_count: int, max_count: int) -> str:
        return "".join(
            make_fragment() for _ in range(self.randint(min_count, max_count))
        )

    def element(self, tag: str, inner_html: str, name: str = "") -> str:
        attribute = f' {self.choice(["class", "id"])}="{name}"' if name else ""
        return f"<{tag}{attribute}>{inner_html}</{tag}>"

    def links(self, max_links: int, word: str = OTHER_WORD) -> str:
        template = self.choice(["<li>{}</li>", "<li>{}</li>", "{}"])
        max_words = self.choice([1, 2, 3, 8])
        items = self.several(
            lambda: template.format(f"<a>{self.words(1, max_words, word)}</a>"),
            2,
            max_links,
        )
        return self.element(
            (
                "ul"
                if "li" in template
                else "p" if word == MAIN_WORD else self.choice(["div", "p"])
            ),
            items,
        )

    def heading(self) -> str:
        return self.element(
            self.choice(["h2", "h3", "h4"]), self.words(1, 5)
        ) * self.chance(0.4)

    def remark(self, max_words: int) -> str:
        text = self.words(2, max_words) + self.element(
            self.choice(_INLINE_TAGS), self.words(1, 3)
        ) * self.chance(0.4)
        return self.element("p", text) if self.chance(0.6) else text

    def contents(self, kind: str) -> str:
        match kind:
            case "header":
                title = self.element(self.choice(["h1", "div", "a"]), self.words(1, 4))
                return (
                    title
                    + self.remark(9) * self.chance(0.3)
                    + self.links(9) * self.chance(0.5)
                )
            case "menu":
                return self.heading() * self.chance(0.5) + self.links(25)
            case "comments":
                tag = self.choice(["div", "div", "article", "li"])
                name = self.choice(["", "comment"])
                template = self.choice([f'<{tag} class="{name}">{{}}</{tag}>', "{}"])
                return self.heading() + self.several(
                    lambda: template.format(self.remark(self.choice([8, 40, 200]))),
                    1,
                    7,
                )
            case "form":
                field = self.element(
                    self.choice(["label", "button", "select"]), self.words(1, 3)
                )
                return self.remark(25) * self.chance(0.5) + "<input>" + field
        return (
            self.heading()
            + self.remark(self.choice([4, 12, 30, 70, 100]))
            + self.links(6) * self.chance(0.2)
        )

    def furniture(self, kinds: str, marked: float) -> str:
        """Generate a boilerplate element. With probability ``marked``, its tag, class or id identifies its kind."""
        kind = self.choice(kinds.split())
        tags, names = (choices.split() for choices in _BOILERPLATE_PARTS[kind])
        if not self.chance(marked):
            return self.element("div", self.contents(kind))
        if self.chance(
            0.9 if kind == "media" else 0.1 if kind in ("advert", "comments") else 0.35
        ):
            return self.element(self.choice(tags), self.contents(kind))
        tag = self.choice(["div", "div", "div", "section", "p"])
        return self.element(
            tag,
            self.words(1, 30) if tag == "p" else self.contents(kind),
            self.choice(names),
        )

    def topic(self) -> str:
        """Generate a section id. It is often a random string and may have a boilerplate class name as its prefix."""
        noun = self.choice(
            [self.choice(_TOPICS), "".join(self.choices(ascii_lowercase, k=6))]
        )
        prefix = self.choice(
            _BOILERPLATE_PARTS[
                self.choice([kind for kind in _BOILERPLATE_PARTS if kind != "comments"])
            ][1].split()
        )
        return self.choice(["", noun, noun, f"{prefix}-{noun}", f"{prefix}-{noun}"])

    def story_paragraph(self) -> str:
        text = self.words(1 + self._longest // 8, self._longest, MAIN_WORD)
        if self.chance(0.25):
            text += self.element(self.choice(_INLINE_TAGS), self.words(1, 4, MAIN_WORD))
        if self.chance(0.08):
            tag = self.choice(
                [
                    f"span {self.choice(_HIDDEN_ATTRIBUTES)}",
                    "span class=ad",
                    "ins class=advert",
                    "button",
                    "svg",
                ]
            )
            text += f"<{tag}>{self.words(1, 5)}</{tag.split()[0]}>"
        return self.element("p", text)

    def story_block(self, depth: int = 0) -> str:
        def make_element(tag: str, max_words: int = 6, name: str = "") -> str:
            return self.element(tag, self.words(1, max_words, MAIN_WORD), name)

        match self.randrange(16):
            case 0:
                return make_element(self.choice(["h2", "h3"]), name=self.topic())
            case 1:
                return self.element(
                    self.choice(["ul", "ol"]),
                    self.several(lambda: make_element("li", 9), 2, 8),
                )
            case 2:
                return self.element(
                    "table",
                    self.several(
                        lambda: f"<tr>{make_element('td', 2)}{make_element('td', 2)}</tr>",
                        1,
                        8,
                    ),
                )
            case 3:
                code = self.several(
                    lambda: make_element(
                        "span", 12, self.choice(_SYNTAX_HIGHLIGHT_CLASSES)
                    )
                    + self.words(0, 4, MAIN_WORD),
                    1,
                    3,
                )
                return f"<pre><code>{code}</code></pre>"
            case 4:
                return self.choice(
                    ["<blockquote>{}</blockquote>", "<div>{}</div>"]
                ).format(self.story_paragraph())
            case 5:
                return f"<figure><img>{make_element('figcaption', 15)}</figure>"
            case 6 | 7 | 8 if not depth:
                inner_html = make_element("h2") * self.chance(0.7) + self.several(
                    lambda: self.story_block(1), 1, 3
                )
                return f'<section id="{self.topic()}">{inner_html}</section>'
        return self.story_paragraph()

    def interruption(self) -> str:
        """Generate an element to insert between article blocks: usually boilerplate, sometimes main-content links."""
        if self.chance(0.12):
            return self.links(3, MAIN_WORD)
        if self.chance(0.08):
            return f"<p {self.choice(_HIDDEN_ATTRIBUTES)}>{self.words(1, 40)}</p>"
        return self.furniture(
            "advert advert advert notice notice form sidebar menu media comments footer",
            marked=1,
        )

    def story_stretch(self) -> str:
        first_block = self.story_block()
        if self.chance(0.3):
            return self.story_paragraph() + first_block
        return first_block + self.several(
            lambda: self.several(self.interruption, 0, 2) + self.story_block(), 0, 3
        )

    def story(self, has_container: bool) -> str:
        """Generate an article title and body, optionally with one or two body wrappers and surrounding boilerplate."""
        title = self.element(
            self.choice(["h1", "h1", "h1", "h2"]), self.words(1, 10, MAIN_WORD)
        )
        if has_container and self.chance(0.4):
            title = self.element(
                self.choice(["header", "div"]),
                title,
                self.choice(["", *_TITLE_CLASSES]),
            )
        before = (
            self.links(25)
            if self.chance(0.5)
            else self.furniture("menu advert notice", 1)
        )
        after = (
            self.links(25)
            if self.chance(0.25)
            else self.furniture("comments comments menu advert footer form", 1)
        )
        sections = [
            self.story_stretch(),
            self.story_stretch() * self.chance(0.5) + after * self.chance(0.3),
        ]
        if self.chance(0.4):
            wrapper = f'<div class="{self.choice(["", *_ARTICLE_CLASSES])}">{{}}</div>'
            sections = [
                wrapper.format(section)
                for section in (sections if self.chance(0.4) else ["".join(sections)])
            ]
        text = title * self.chance(0.75) + "".join(sections)
        return (
            before * self.chance(0.25)
            + text
            + self.furniture("comments footer menu", 1) * self.chance(0.25)
        )

    def note(self) -> str:
        """Generate a few lines of unstructured main content."""
        lines = [
            self.words(1, self.choice([3, self._longest]), MAIN_WORD)
            for _ in range(self.choice([1, 1, 2, 3]))
        ]
        return self.choice(["{}", "<p>{}</p>"]).format(
            "".join(line + "<br>" * self.randint(1, 2) for line in lines)
        )

    def brief(self) -> str:
        """Generate a title and a few lines of main content, which may be shorter than the page's boilerplate."""
        lines = self.several(
            lambda: self.element("p", self.words(1, 11, MAIN_WORD)), 1, 3
        )
        return self.element("h1", self.words(1, 10, MAIN_WORD)) + lines

    def teaser(self) -> str:
        return self.element(
            self.choice(["article", "div"]),
            self.heading() + self.remark(min(self._longest // 3, 25)),
        )

    def wrapped(self, inner_html: str) -> str:
        return (
            self.element("div", inner_html, self.choice(["", *_MODIFIER_CLASSES]))
            if self.chance(0.3)
            else inner_html
        )

    def page(self) -> str:
        is_note = self.chance(0.5 if self._is_tiny else 0.15)
        container_tag = self.choice(
            "article article main section div div div".split()
            + [""] * (3 if is_note else 1)
        )
        marked = (
            1
            if is_note or not container_tag or self._longest < 40
            else self.choice([0, 0.6, 0.9, 1])
        )
        max_boilerplate = self.choice([0, 0, 1] if is_note else [0, 1, 3, 3])

        def make_boilerplate(kinds: str) -> str:
            return self.wrapped(
                self.several(lambda: self.furniture(kinds, marked), 0, max_boilerplate)
            )

        html = self.note() if is_note else self.story(bool(container_tag))
        if container_tag and self.chance(0.12):
            html, marked, max_boilerplate = self.brief(), 1, self.choice([1, 2])
        if container_tag:
            names = [self.choice(_ARTICLE_CLASSES)] * self.chance(0.4) + [
                self.choice(_MODIFIER_CLASSES)
            ] * self.chance(0.3)
            html = self.element(container_tag, html, " ".join(names))
        if self.chance(0.08) and not self._is_tiny:
            html += self.element(
                "div", self.element("p", self.words(130, 400, MAIN_WORD))
            )
        elif self.chance(0.04):
            html, marked, max_boilerplate = "", 1, 2
        elif container_tag:
            html += self.several(self.teaser, 1, 3) * self.chance(0.25 * (not is_note))
            if container_tag != "main" and self.chance(0.3):
                html = self.element(
                    "main", html + make_boilerplate("comments menu advert notice")
                )
        columns = [
            make_boilerplate("menu sidebar") * self.chance(0.3),
            html,
            make_boilerplate("comments sidebar advert"),
        ]
        body = (
            "<table><tr><td>" + "<td>".join(columns) + "</table>"
            if self.chance(0.1)
            else "".join(columns)
        )
        html = (
            make_boilerplate("header header menu notice advert")
            + self.wrapped(body)
            + make_boilerplate("notice form footer footer")
        )
        if self.chance(0.15):
            return self.teaser() * (
                bool(container_tag) and not is_note and self.chance(0.3)
            ) + self.element("form", html)
        return self.wrapped(html)


def layout(seed: int) -> str:
    """Generate the HTML page for ``seed``. Its main content consists of all occurrences of ``MAIN_WORD``."""
    return _LayoutGenerator(seed).page()
