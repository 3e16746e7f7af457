"""Generate labelled DOM nodes for training the extractor without manual annotation.

Labels are derived from pages that mark their article with semantic tags. A model trained only on
those pages would overfit to the tags, so their paragraphs are also placed in random layouts, among
menus, sidebars, adverts and comments that are marked by a tag, by a class name or not at all.
"""

import random
from collections.abc import Sequence

import numpy as np

from tillmark.llm.dom import TEXT_NODE, DomForest
from tillmark.llm.dom_features import (
    BOILERPLATE,
    HEADER,
    REGION_TAGS,
    REGION_KEYWORDS,
    TreeAggregator,
    detect_page_regions,
)

# Typical lengths in characters of filler text, used for boilerplate and synthetic paragraphs.
_LABEL, _LINE, _PARAGRAPH = 9, 50, 260
# Probabilities that a region has a semantic tag and a class name. Pages with neither need the most
# training examples.
_STYLE_PROBABILITIES = [(1, 0.5), (0.6, 0.8), (0, 0.9), (0, 0), (0, 0)]


def labels_from_markup(
    forest: DomForest, tree: TreeAggregator
) -> tuple[np.ndarray, np.ndarray]:
    """Return two node masks: contains main text, and is on a page with enough markup to label."""
    tags = np.array(forest.tags, object)
    in_article, in_main = (
        tree.over_ancestors(tags == tag) > 0 for tag in ("article", "main")
    )
    regions = detect_page_regions(forest, tree) > 0
    is_boilerplate = regions[:, BOILERPLATE].any(axis=1) | (
        regions[:, HEADER] & ~in_article
    )
    is_content = (tags == TEXT_NODE) & (tree.over_ancestors(is_boilerplate) == 0)
    by_article, by_main = (
        tree.over_subtrees(is_content & m) > 0 for m in (in_article, in_main)
    )
    has_main_text = np.where(by_article[tree.roots], by_article, by_main)
    return has_main_text, has_main_text[tree.roots]


class RandomLayouts:
    """A DOM forest of synthetic pages, with the indices of its main-text leaves."""

    def __init__(
        self, articles: Sequence[Sequence[str]], num_pages: int, seed: int = 0
    ):
        self.forest = DomForest()
        self.main_text: list[int] = []
        self._random = random.Random(seed)
        self._tagged = self._named = 0.0
        for _ in range(num_pages):
            filler = [
                self._filler(_PARAGRAPH) for _ in range(self._random.randint(1, 9))
            ]
            self._page(
                self._random.choice(articles)
                if articles and self._maybe(0.7)
                else filler
            )

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _filler(self, median_length: int) -> str:
        """Generate placeholder text. Its content is irrelevant, as only length is a feature."""
        return "x" * (1 + int(median_length * self._random.lognormvariate(0, 0.6)))

    def _page(self, paragraphs: Sequence[str]) -> None:
        self._tagged, self._named = self._random.choice(_STYLE_PROBABILITIES)
        body = self._wrap(self.forest.add(-1, "body"))
        self._surround(body, notice=0.3, header=0.6, menu=0.7, advert=0.4)
        columns = self._wrap(body)
        self._surround(columns, sidebar=0.2)
        main = self._part(columns, "main") if self._maybe(0.5) else columns
        self._surround(main, menu=0.15, advert=0.15)
        self._article(
            self._part(main, "article" if self._maybe(0.85) else "main"), paragraphs
        )
        self._surround(main, advert=0.2, sidebar=0.25, comments=0.5, form=0.25)
        self._surround(columns, sidebar=0.4)
        self._surround(body, form=0.1, footer=0.85, notice=0.15)

    def _wrap(self, parent: int) -> int:
        while self._maybe(0.3):
            parent = self.forest.add(parent, "div")
        return parent

    def _part(self, parent: int, region: str) -> int:
        tags = REGION_TAGS[region].split()
        tag = tags[0] if tags and self._maybe(self._tagged) else "div"
        is_named = self._maybe(max(self._named, 0.9 * self._tagged * (tag == "div")))
        names = (
            (self._random.choice(REGION_KEYWORDS[region].split()),) if is_named else ()
        )
        return self.forest.add(parent, tag, names)

    def _block(
        self, parent: int, tag: str | None, text: str, link_density: float = 0.0
    ) -> int:
        container = self.forest.add(parent, tag) if tag else parent
        return self.forest.add(
            container, TEXT_NODE, (), text, int(link_density * len(text))
        )

    def _article(self, article: int, paragraphs: Sequence[str]) -> None:
        def add_text(parent: int, tag: str | None, text: str) -> None:
            link_density = self._random.random() ** 2 if self._maybe(0.15) else 0.0
            self.main_text.append(self._block(parent, tag, text, link_density))

        if self._maybe(0.85):
            header = self._part(article, "header") if self._maybe(0.15) else article
            add_text(header, "h1" if self._maybe(0.7) else "h2", self._filler(_LINE))
        body = self._wrap(article)
        paragraph_tag = self._random.choices(["p", "div", None], [16, 2, 1])[0]
        for paragraph in paragraphs[:14]:
            section = self.forest.add(body, "section") if self._maybe(0.05) else body
            if self._maybe(0.1):
                add_text(section, "h2", self._filler(_LINE // 2))
            add_text(section, paragraph_tag, paragraph)
            if self._maybe(0.15):
                nestings = [
                    ("ul", "li"),
                    ("blockquote", "p"),
                    ("pre", None),
                    ("table", "tr", "td"),
                ]
                *outer_tags, inner_tag = self._random.choice(nestings)
                for tag in outer_tags:
                    section = self.forest.add(section, tag)
                for _ in range(self._random.randint(1, 5)):
                    add_text(
                        section,
                        inner_tag,
                        self._filler(self._random.choice([_LABEL, _LINE])),
                    )
            if self._tagged or self._named:
                self._surround(body, advert=0.04, sidebar=0.02, form=0.01)
        self._surround(article, sidebar=0.08, footer=0.08, comments=0.08)

    def _surround(self, parent: int, **probabilities: float) -> None:
        for region, probability in probabilities.items():
            if self._maybe(probability):
                self._boilerplate(self._wrap(self._part(parent, region)), region)

    def _boilerplate(self, container: int, region: str) -> None:
        if region in ("header", "sidebar", "comments", "form") and self._maybe(0.6):
            subheading_tag = "h2" if self._maybe(0.25) else "h3"
            tag = "h1" if region == "header" and self._maybe(0.4) else subheading_tag
            self._block(container, tag, self._filler(2 * _LABEL), self._maybe(0.3))
        if region == "menu" or (
            region in ("header", "sidebar", "footer") and self._maybe(0.6)
        ):
            self._links(container, _LINE if region == "sidebar" else _LABEL)
            if region == "menu" or self._maybe(0.5):
                return
        if region == "comments":
            self._comments(container)
            return
        length = _PARAGRAPH if self._maybe(0.3) else _LINE
        tag = self._random.choice(["p", None])
        self._block(container, tag, self._filler(length), self._maybe(0.2))
        if region in ("form", "notice"):
            self._block(container, "button", self._filler(_LABEL))

    def _comments(self, container: int) -> None:
        """Add comments that share a template, as on real sites. They may exceed the article."""
        tag = self._random.choice(["div", "div", "li", "article"])
        author_tag = self._random.choice(["div", "p", None])
        has_author, is_linked, is_wrapped = map(self._maybe, (0.8, 0.4, 0.3))
        for _ in range(self._random.choice([1, 2, 3, 5, 12])):
            comment = self.forest.add(container, tag)
            if has_author:
                self._block(comment, author_tag, self._filler(2 * _LABEL), is_linked)
            body = self.forest.add(comment, "div") if is_wrapped else comment
            for _ in range(1 + self._maybe(0.2)):
                self._block(body, "p", self._filler(_PARAGRAPH))

    def _links(self, container: int, length: int) -> None:
        if self._maybe(0.3):
            self._block(
                container, None, self._filler(4 * length), self._random.uniform(0.7, 1)
            )
            return
        list_node = self.forest.add(container, "ul")
        for _ in range(self._random.randint(1, 6)):
            self._block(list_node, "li", self._filler(length), 1.0)
