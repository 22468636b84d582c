"""Generate labelled training pages from an unlabelled corpus.

Pages with an unambiguous article element are labelled from their markup. To help the model generalise, page text is
also rendered into random layouts that use semantic tags, descriptive class names only, or neither, often with
misleading names. The labels of these synthetic pages are known by construction.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from html import escape
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from tillwise.llm.common.batches import Columns, map_batches
from tillwise.llm.common.sampling import take_sample
from tillwise.llm.pages.blocks import ROLE_WORDS, TAG_ROLES, Page, read_page

FILLER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor.".split()

# Vocabulary for class names and ids: generic layout terms, boilerplate terms that can appear in wrapper names, and
# boilerplate terms that can also be the topic of a heading.
LAYOUT_WORDS = "wrap wrapper container layout page site inner outer area box left right fixed sticky open".split()
WRAPPER_WORDS = "sidebar side rail widget header footer nav navbar menu comments share social modal banner ads".split()
TOPIC_WORDS = """discussion responses search related recommended legal copyright social share notice consent menu
    navigation form side advertising promotion cookies header""".split()

# Consecutive (html, is_main) fragments of a page. A block never spans two fragments.
LabelledFragments = list[tuple[str, bool]]


def marked_main_blocks(page: Page) -> list[int]:
    """Return the article's block indices, or [] unless there is exactly one article and no boilerplate overlaps it."""
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) != 1:
        return []
    indices = range(articles[0].first, articles[0].end)
    boilerplate = (
        element for element in page.elements if element.role not in (None, "content")
    )
    return (
        []
        if any(
            elem.first < indices.stop and indices.start < elem.end
            for elem in boilerplate
        )
        else list(indices)
    )


class _LayoutGenerator:
    """Generates a random page from a vocabulary."""

    def __init__(self, words: Sequence[str], rng: Random):
        self.words, self.rng = words, rng
        self.style = rng.choice(["tags", "classes", "classes", "bare"])

    def phrase(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(
                self.rng.choices(self.words, k=self.rng.randint(min_words, max_words))
            )
        )

    def prose(self, max_words: int = 90) -> str:
        return self.phrase(
            1, self.rng.choice([8, max_words, max_words])
        ) + self.rng.choice(["", ".", ".", "."])

    def links(self, max_words: int) -> str:
        links = [
            f'<a href="/">{self.phrase(1, max_words)}</a>'
            for _ in range(self.rng.randint(2, 6))
        ]
        if self.rng.random() < 0.3:
            return f"<div>{' | '.join(links)}</div>"
        return f"<ul>{''.join(f'<li>{link}</li>' for link in links)}</ul>"

    def box(self, role: str) -> tuple[str, str]:
        tags = [tag for tag, tag_role in TAG_ROLES.items() if tag_role == role]
        if self.style == "tags" and tags or role == "form" and self.rng.random() < 0.7:
            tag = self.rng.choice(tags) if role == "content" else tags[0]
            return f"<{tag}>", f"</{tag}>"
        if self.style == "bare":
            return (
                ("<table><tr><td>", "</table>")
                if self.rng.random() < 0.2
                else ("<div>", "</div>")
            )
        choice = self.rng.choice
        tag = choice(
            ["div", "section"] if role == "comment" else ["div"] * 5 + ["section"]
        )
        name = choice(ROLE_WORDS[role].split()[: choice([2, None])])
        name += choice(["", "", f"-{choice(LAYOUT_WORDS)}"])
        return f'<{tag} {choice(["class", "class", "id"])}="{name}">', f"</{tag}>"

    def misleading_name(self) -> str:
        """Return a class or id attribute that falsely suggests the element is boilerplate."""
        suffixes = self.rng.sample(
            [*LAYOUT_WORDS, "content", "content", "post", "main"],
            self.rng.randint(1, 2),
        )
        return f'{self.rng.choice(["class", "class", "id"])}="{"-".join([self.rng.choice(WRAPPER_WORDS), *suffixes])}"'

    def wrapped(
        self,
        fragments: LabelledFragments,
        probability: float,
        may_be_form: bool = False,
    ) -> LabelledFragments:
        if self.rng.random() >= probability:
            return fragments
        if may_be_form and self.rng.random() < 0.3:
            return [("<form>", False), *fragments, ("</form>", False)]
        return [
            (f"<div {self.misleading_name()}>", False),
            *fragments,
            ("</div>", False),
        ]

    def anchor(self, probability: float) -> str:
        """Return a topic-based id attribute for a heading or section with the given probability, else an empty string."""
        suffix = self.rng.choice(["", "-results", "-work"])
        return (
            f' id="{self.rng.choice(TOPIC_WORDS)}{suffix}"'
            if self.rng.random() < probability
            else ""
        )

    def furniture(self, role: str, may_be_plain: bool) -> str:
        choice = self.rng.choice
        heading = "<h{0}>{1}</h{0}>".format(self.rng.randint(2, 4), self.phrase(1, 3))
        match role:
            case "menu":
                inner = self.links(2)
            case "header":
                inner = (
                    choice(["<h1>{}</h1>", "<div>{}</div>"]).format(self.phrase(1, 3))
                    + f"<p>{self.phrase(2, 9)}</p>"
                )
            case "sidebar":
                inner = choice(["", heading]) + choice(
                    [self.links(8), self.links(3), f"<p>{self.prose(50)}</p>"]
                )
            case "footer":
                inner = choice(["", self.links(2)]) + choice(
                    ["© {}", "<p>© {}</p>", "<p>{}</p>"]
                ).format(self.prose(20))
            case "comment":
                template = choice(
                    [
                        "<div>{}</div>",
                        (
                            "<article>{}</article>"
                            if self.style == "tags"
                            else "<li>{}</li>"
                        ),
                    ]
                )
                author = choice(["<div>{}</div>"] * 3 + [""])
                body = choice(["<p>{}</p>", '<div class="content">{}</div>'])
                replies = (
                    author.format(self.phrase(1, 3)) + body.format(self.prose())
                    for _ in range(choice([1, 2, 6]))
                )
                inner = choice(["", heading]) + "".join(map(template.format, replies))
            case "hidden":
                template = choice(
                    [
                        "<p hidden>{}</p>",
                        "<div hidden>{}</div>",
                        "<div hidden><p>{}</p></div>",
                    ]
                )
                return template.format(self.prose())
            case _:
                inner = choice(["{}", "<p>{}</p>", '<a href="/">{}</a>']).format(
                    self.prose(30)
                )
        is_plain = may_be_plain and role != "comment" and self.rng.random() < 0.15
        return inner.join(("<div>", "</div>") if is_plain else self.box(role))

    def some_furniture(
        self, roles: str, probability: float, may_be_plain: bool = True
    ) -> LabelledFragments:
        sampled_roles = (
            role for role in roles.split() if self.rng.random() < probability
        )
        return [(self.furniture(role, may_be_plain), False) for role in sampled_roles]

    def passage(self, paragraph_tag: str) -> str:
        choices = [
            f"<h2{self.anchor(0.4)}>{self.phrase(1, 8)}</h2>",
            f"<h3{self.anchor(0.4)}>{self.phrase(1, 8)}</h3>",
            f"<section{self.anchor(0.8)}><p>{self.prose()}</p></section>",
            f"<section{self.anchor(0.8)}><h2>{self.phrase(1, 4)}</h2><p>{self.prose()}<p>{self.prose()}</section>",
            f"<ul>{''.join(f'<li>{self.phrase(1, 15)}</li>' for _ in range(3))}</ul>",
            f"<blockquote><p>{self.prose(40)}</p></blockquote>",
            f"<pre>{self.phrase(2, 20)}</pre>",
            f"<table><tr><td>{self.phrase(1, 4)}</td><td>{self.phrase(1, 4)}</td></tr></table>",
            f'<p>{self.prose(30)} <a href="/">{self.phrase(1, 6)}</a> {self.prose(30)}</p>',
        ]
        return (
            self.rng.choice(choices)
            if self.rng.random() < 0.3
            else f"<{paragraph_tag}>{self.prose()}</{paragraph_tag}>"
        )

    def article(self, title: str) -> LabelledFragments:
        choice = self.rng.choice
        open_tag, close_tag = (
            self.box("content")
            if self.rng.random() < 0.85
            else choice([("<div>", "</div>"), ("", "")])
        )
        if open_tag in ("<article>", "<main>", "<div>") and self.rng.random() < 0.15:
            open_tag = f"{open_tag[:-1]} {self.misleading_name()}>"
        heading_tag = choice(["h1", "h1", "h1", "h2", None])
        paragraph_tag = choice(["p", "p", "p", "div"])
        headline = (
            f"<{heading_tag}{self.anchor(0.15)}>{title}</{heading_tag}>"
            if heading_tag
            else ""
        )
        if self.style != "bare" and self.rng.random() < 0.2:
            headline = headline.join(self.box("header"))
        body = []
        boilerplate_rate = 0 if self.style == "bare" else 0.04
        for _ in range(self.rng.randint(1, 9)):
            body.append((self.passage(paragraph_tag), True))
            body += self.some_furniture(
                "advert sidebar form notice hidden",
                boilerplate_rate,
                may_be_plain=False,
            )
        trailing_boilerplate = self.some_furniture(
            "menu comment footer", 4 * boilerplate_rate, may_be_plain=False
        )
        content = self.wrapped([(headline, True), *self.wrapped(body, 0.08)], 0.05)
        return [(open_tag, True), *content, *trailing_boilerplate, (close_tag, True)]

    def page(self) -> LabelledFragments:
        title = self.phrase(3, 12)
        article = (
            self.wrapped(self.article(title), 0.1)
            if self.rng.random() < 0.93 or self.style == "bare"
            else []
        )
        if self.style == "tags" and self.rng.random() < 0.3:
            article = [
                ("<main>", False),
                *article,
                *self.some_furniture("comment", 0.5),
                ("</main>", False),
            ]
        may_be_plain = bool(article)
        top = self.some_furniture(
            "notice header menu advert sidebar", 0.55, may_be_plain
        )
        siblings = self.some_furniture("advert comment sidebar form", 0.5, may_be_plain)
        middle = self.wrapped([*article, *siblings], 0.15, may_be_form=True)
        bottom = self.some_furniture("footer notice", 0.55, may_be_plain)
        body = self.wrapped(
            [*self.wrapped([*top, *middle], 0.08, may_be_form=True), *bottom],
            0.08,
            may_be_form=True,
        )
        if self.rng.random() < 0.1:
            body = article
        return [
            (
                f"<html><head><title>{self.rng.choice([title, ''])}</title></head><body>",
                False,
            ),
            *body,
        ]


def generate_synthetic_page(words: Sequence[str], rng: Random) -> tuple[str, list[int]]:
    """Generate a page with a random layout and return its HTML and the indices of its main content blocks."""
    fragments = _LayoutGenerator(words or FILLER, rng).page()
    labels = [is_main for html, is_main in fragments for _ in read_page(html).blocks]
    return "".join(html for html, _ in fragments), [
        index for index, is_main in enumerate(labels) if is_main
    ]


def _generate_examples(
    html: str | None, layouts: int, rng: Random
) -> Iterator[tuple[str, list[int]]]:
    page = read_page(html)
    if main_blocks := marked_main_blocks(page):
        yield html, main_blocks
    words = [
        word for block in page.blocks for word in block.text.split() if len(word) < 40
    ]
    for _ in range(layouts):
        yield generate_synthetic_page(words, rng)


def _label_batch(batch: pa.RecordBatch, layouts: int) -> Columns:
    pages = zip(batch["html"].to_pylist(), batch["lot"].to_pylist())
    examples = [
        example
        for html, seed in pages
        for example in _generate_examples(html, layouts, Random(seed))
    ]
    return {
        "html": [html for html, _ in examples],
        "main_blocks": [indices for _, indices in examples],
    }


def label_by_markup(
    pages: DataFrame,
    sample_size: int = 300,
    max_page_bytes: int = 200_000,
    layouts: int = 1700,
    seed: int = 42,
) -> DataFrame:
    """Build a training set with `html` and `main_blocks` columns from up to `sample_size` sampled pages.

    It contains the sampled pages with an unambiguous article, plus about `layouts` synthetic pages built from the
    sample's text. HTML larger than `max_page_bytes` is excluded to bound the size of the sample.
    """
    html = col("html").cast("string")
    size_limited_pages = pages.select(
        "page_id", when(octet_length(html) <= max_page_bytes, html).alias("html")
    )
    sampled_pages = take_sample(size_limited_pages, sample_size, seed)
    layouts_per_page = -(-layouts // max(pages.limit(sample_size).count(), 1))
    return map_batches(
        sampled_pages,
        partial(_label_batch, layouts=layouts_per_page),
        "html string, main_blocks array<int>",
    )
