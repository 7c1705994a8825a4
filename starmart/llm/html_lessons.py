"""Generate training data for the block labeller without manual annotation.

Sampled pages with an `article` are weakly labelled from their HTML landmarks. A sample covers only a few site layouts,
so its texts are also inserted into random synthetic layouts with every type of boilerplate. Those labels are known by
construction, which lets the model learn to find the main text on pages without semantic markup.
"""

from collections.abc import Iterator, Sequence
from html import escape
from random import Random

from starmart.llm.html_blocks import (
    FEATURE_BITS,
    CONTENT_NAMES,
    BOILERPLATE_MASK,
    BOILERPLATE_NAMES,
    BOILERPLATE_TAGS,
    Block,
    leaf_blocks,
)

LabelledPage = tuple[list[Block], list[bool]]

# A private-use character that marks the main text of a synthetic page. It is stripped after parsing.
_MAIN_TEXT_MARKER = "\ue000"

_HEADLINE_TEMPLATES = (*["<h1>{}</h1>"] * 4, "<div><h1>{}</h1></div>")
_HEADING_TEMPLATES = (
    *["<h3>{}</h3>"] * 4,
    "<h1><a>{}</a></h1>",
    "<header><h1>{}</h1></header>",
)
_MASTHEAD_TEMPLATES = (
    "<header><h1>{}</h1></header>",
    "<header>{}</header>",
    "<div><h1><a>{}</a></h1></div>",
)
_PARAGRAPH_TEMPLATES = (*["<p>{}</p>"] * 4, "<div>{}</div>", "{}<br>")
_TEXT_TEMPLATES = (
    *_PARAGRAPH_TEMPLATES,
    "<h2>{}</h2>",
    "<h2>{}</h2>",
    "<pre>{}</pre>",
    "<ul><li>{}</li></ul>",
    "<section><p>{}</p></section>",
    "<blockquote><p>{}</p></blockquote>",
    "<table><tr><td>{}</td></tr></table>",
    "<figure><figcaption>{}</figcaption></figure>",
)


def label_by_landmarks(blocks: Sequence[Block]) -> list[bool]:
    """Label blocks in an `article` as main text, excluding link lists and boilerplate other than a header's `h1`."""

    def is_main(block: Block) -> bool:
        boilerplate_mask = (
            BOILERPLATE_MASK & ~FEATURE_BITS["header"]
            if block.path & FEATURE_BITS["h1"]
            else BOILERPLATE_MASK
        )
        is_text = block.link_share < 0.5 or block.path & (
            FEATURE_BITS["p"] | FEATURE_BITS["h1"] | FEATURE_BITS["subheading"]
        )
        return bool(
            block.path & FEATURE_BITS["article"]
            and not block.path & boilerplate_mask
            and is_text
        )

    return list(map(is_main, blocks))


class _SyntheticPageGenerator:
    """Generates synthetic pages by filling random layouts with sampled text."""

    def __init__(self, texts: Sequence[str], rng: Random):
        self._texts = [
            text.replace(_MAIN_TEXT_MARKER, "").strip() or "text" for text in texts
        ]
        self._random = rng

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _text(self, *word_limits: int) -> str:
        """Sample HTML-escaped text, with a maximum word count chosen at random from `word_limits`."""
        n_words = self._random.randint(1, self._random.choice(word_limits))
        words = []
        while remaining := n_words - len(words):
            words += self._random.choice(self._texts).split(maxsplit=remaining)[
                :remaining
            ]
        return escape(" ".join(words))

    def _links(self) -> str:
        template = self._random.choice(
            (
                "<li><a>{}</a></li>",
                "<div><a>{}</a></div>",
                "<p><a>{}</a></p>",
                "<a>{}</a><br>",
            )
        )
        return "".join(
            template.format(self._text(2, 10))
            for _ in range(self._random.randint(1, 4))
        )

    def _marked_frame(self) -> str:
        """Return a wrapper template marked as boilerplate by its tag, class, id or `hidden` attribute."""
        tag = self._random.choice(BOILERPLATE_TAGS)
        name = self._random.choice(BOILERPLATE_NAMES)
        wrappers = [
            *[f"<{tag}>{{}}</{tag}>"] * 4,
            *[f'<div class="{name}">{{}}</div>'] * 2,
            "<div hidden>{}</div>",
        ]
        wrappers += [
            "<aside>{}</aside>",
            f'<section id="{name}"><article>{{}}</article></section>',
        ]
        return self._random.choice(wrappers)

    def _inset(self) -> str:
        """Generate a boilerplate block to insert between paragraphs, such as an ad or a pull quote."""
        tag = self._random.choice(("p", "span", "figure"))
        name = self._random.choice(BOILERPLATE_NAMES)
        wrapper = (
            f'<{tag} class="{name}">{{}}</{tag}>'
            if self._maybe(0.2)
            else self._marked_frame()
        )
        return wrapper.format(self._text(5, 40, 150))

    def _prose(self, max_paragraphs: int, marker: str = "") -> str:
        default_template = self._random.choice(_PARAGRAPH_TEMPLATES)
        word_limits = (8, 60, 150, 300) if marker else (5, 20, 40, 90)
        fragments = []
        for _ in range(self._random.randint(1, max_paragraphs)):
            link = f" <a>{self._text(3, 8)}</a>" if self._maybe(0.1) else ""
            template = (
                self._random.choice(_TEXT_TEMPLATES)
                if self._maybe(0.4)
                else default_template
            )
            fragments.append(template.format(marker + self._text(*word_limits) + link))
            if marker and self._maybe(0.2):
                fragments.append(self._inset())
        return "".join(fragments)

    def _comments(self) -> str:
        templates = (
            "<div>{}<p>{}</p></div>",
            "<div><div>{}</div><div>{}</div></div>",
            "<li>{} {}</li>",
            "<p>{} {}</p>",
        )
        template = self._random.choice(templates)
        return "".join(
            template.format(self._text(4), self._text(20, 90))
            for _ in range(self._random.randint(1, 3))
        )

    def _furniture(
        self,
        max_sections: int,
        generic_wrapper: str | None = None,
        unmarked_prob: float = 0.0,
    ) -> str:
        """Generate menus, notices, sidebars and comments, using `generic_wrapper` with probability `unmarked_prob`."""
        fragments = []
        for _ in range(self._random.randint(0, max_sections)):
            wrapper = (
                generic_wrapper if self._maybe(unmarked_prob) else self._marked_frame()
            )
            heading = (
                self._random.choice(_HEADING_TEMPLATES).format(self._text(4))
                if self._maybe(0.4)
                else ""
            )
            generate_body = self._random.choice(
                (
                    self._links,
                    self._comments,
                    lambda: self._prose(1),
                    lambda: self._prose(2),
                )
            )
            fragments.append(wrapper.format(heading + generate_body()))
        return "".join(fragments) + (self._links() if self._maybe(0.2) else "")

    def _article(
        self, headline_templates: Sequence[str], section_templates: Sequence[str]
    ) -> str:
        """Generate a headline and one or two sections of main text from the given templates."""
        section_template = self._random.choice(section_templates)
        body = section_template.format(self._prose(5, _MAIN_TEXT_MARKER))
        if self._maybe(0.5):
            body += self._furniture(2) + section_template.format(
                self._prose(3, _MAIN_TEXT_MARKER)
            )
        return (
            self._random.choice(headline_templates).format(
                _MAIN_TEXT_MARKER + self._text(12, 12, 12, 120)
            )
            + body
        )

    def page(self) -> str:
        """Generate a page with boilerplate. Its content may have a semantic, generic or no wrapper, or be absent."""
        generic_wrapper = self._random.choice(
            (*["<div>{}</div>"] * 5, "<section>{}</section>", "<td>{}</td>")
        )
        named_wrapper = f'<div id="{self._random.choice(CONTENT_NAMES)}">{{}}</div>'
        article_wrappers = (
            "<article>{}</article>",
            "<main><article>{}</article></main>",
        )
        content_wrapper = self._random.choice(
            (
                *article_wrappers,
                *article_wrappers,
                "<main>{}</main>",
                named_wrapper,
                named_wrapper,
                *[generic_wrapper] * 6,
                "{}",
                "{}",
                "",
            )
        )
        if self._maybe(0.1):
            return content_wrapper.format(self._prose(2, _MAIN_TEXT_MARKER))
        headline_templates = [*_HEADLINE_TEMPLATES, "<h2>{}</h2>", ""]
        section_templates = ["{}", "{}", "{}", "<div>{}</div>"]
        outer_wrappers = ["{}", "<div>{}</div>"]
        if content_wrapper != generic_wrapper:
            headline_templates += ["", "", ""]
        if content_wrapper in article_wrappers:
            headline_templates += ["<header><h1>{}</h1></header>"] * 4
            section_templates += ["<section>{}</section>"]
        if content_wrapper in (*article_wrappers, generic_wrapper) and self._maybe(0.4):
            outer_wrappers = ["<main>{}</main>", named_wrapper]
        unmarked_prob = (
            self._random.choice((0, 0.5, 1, 1))
            if content_wrapper not in ("{}", "")
            else 0
        )
        top, left, right, bottom = (
            self._furniture(max_sections, generic_wrapper, unmarked_prob)
            for max_sections in (2, 1, 2, 1)
        )
        middle = self._random.choice(outer_wrappers).format(
            left
            + content_wrapper.format(
                self._article(headline_templates, section_templates)
            )
            + right
        )
        masthead = (
            self._random.choice(_MASTHEAD_TEMPLATES).format(self._text(4))
            if self._maybe(0.3)
            else ""
        )
        return masthead + (
            "<table><tr>{}<tr>{}<tr>{}</table>" if "td" in generic_wrapper else "{}{}{}"
        ).format(top, middle, bottom)

    def lesson(self) -> LabelledPage:
        """Generate a training example: the blocks of a synthetic page and their main-text labels."""
        blocks = leaf_blocks(self.page())
        clean_blocks = [
            block._replace(text=block.text.replace(_MAIN_TEXT_MARKER, ""))
            for block in blocks
        ]
        return clean_blocks, [_MAIN_TEXT_MARKER in block.text for block in blocks]


def generate_labelled_pages(
    pages: Sequence[str], n_synthetic: int
) -> Iterator[LabelledPage]:
    """Yield blocks and labels for pages with an article, then for up to `n_synthetic` built from all pages' text."""
    parsed_pages = list(map(leaf_blocks, pages))
    yield from (
        (blocks, labels)
        for blocks in parsed_pages
        if any(labels := label_by_landmarks(blocks))
    )
    generator = _SyntheticPageGenerator(
        sorted({block.text for blocks in parsed_pages for block in blocks}) or ["text"],
        Random(0),
    )
    yield from (
        example for _ in range(n_synthetic) if (example := generator.lesson())[0]
    )
