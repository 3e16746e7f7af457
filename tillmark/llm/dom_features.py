"""DOM node features: subtree text density, attribute tokens, depth and sibling statistics."""

import numpy as np

from tillmark.llm.dom import TEXT_NODE, DomForest

# Tags, and keywords in class, id and role attributes, that identify each page region.
REGION_TAGS = {
    "article": "article",
    "main": "main",
    "header": "header",
    "menu": "nav menu",
    "footer": "footer address",
    "sidebar": "aside",
    "notice": "dialog",
    "advert": "",
    "form": "form button label select option fieldset svg",
    "comments": "",
}
REGION_KEYWORDS = {
    "article": "article post entry hentry story prose",
    "main": "main content primary",
    "header": "header masthead topbar logo brand",
    "menu": "nav navigation menu breadcrumb breadcrumbs crumbs pagination pager toolbar skip",
    "footer": "footer foot contentinfo copyright legal colophon imprint",
    "sidebar": "sidebar side aside complementary widget rail related recommended popular trending"
    " share sharing social tags teaser",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog hidden banner",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form search login signup subscribe newsletter",
    "comments": "comments comment reply replies respond responses discussion disqus",
}
# Affixes joined to the keywords above without a separator, as in "commentlist" or "topnav".
_COMPOUND_AFFIXES = (
    "area bar block body bottom box container item left links list page right section site slot"
    " text top unit wrap wrapper"
).split()
PAGE_REGIONS = list(REGION_TAGS)
# A header may belong to the article, so it is tracked separately from other boilerplate.
ARTICLE = 0
MAIN = 1
HEADER = 2
BOILERPLATE = slice(3, None)

_BLOCK_KINDS = [
    TEXT_NODE,
    "p",
    "h1",
    "h2",
    "h3 h4 h5 h6",
    "button label select",
    "ul ol dl",
    "li dt dd",
]
_BLOCK_KINDS += ["table tr td th", "blockquote pre figure figcaption", "div section"]


def _build_bitmasks(groups) -> dict[str, int]:
    return {
        word: 1 << bit for bit, words in enumerate(groups) for word in words.split()
    }


def _with_compounds(masks: dict[str, int]) -> dict[str, int]:
    """Add two-word compounds with their masks ORed. Words like "commentary" do not match."""
    vocab = dict.fromkeys(_COMPOUND_AFFIXES, 0) | masks
    return {
        prefix + suffix: vocab[prefix] | vocab[suffix]
        for prefix in vocab
        for suffix in vocab
    } | masks


_TAG_BITS = _build_bitmasks(REGION_TAGS.values())
_WORD_BITS = _with_compounds(_build_bitmasks(REGION_KEYWORDS.values()))
_KIND_BITS = _build_bitmasks(_BLOCK_KINDS)


def _unpack_bitmasks(masks: list[int], num_bits: int) -> np.ndarray:
    return (np.array(masks, np.int64)[:, None] >> np.arange(num_bits)) & 1


class TreeAggregator:
    """Sums node values over a forest, one level at a time. A root is treated as its own parent."""

    def __init__(self, forest: DomForest):
        self.depths = np.array(forest.depths)
        self.roots = np.repeat(forest.roots, np.diff([*forest.roots, len(forest)]))
        self.parents = np.where(self.depths > 0, forest.parents, self.roots)
        by_depth = np.argsort(self.depths, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.depths))[:-1])[1:]

    def over_subtrees(self, values: np.ndarray) -> np.ndarray:
        """Return each node's value plus the values of its descendants."""
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            parents, group_starts = np.unique(self.parents[level], return_index=True)
            sums[parents] += np.add.reduceat(sums[level], group_starts)
        return sums

    def over_ancestors(self, values: np.ndarray) -> np.ndarray:
        """Return each node's value plus the values of its ancestors."""
        sums = values.astype(np.float64)
        for level in self.levels:
            sums[level] += sums[self.parents[level]]
        return sums

    def over_children(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of each node's direct children."""
        return np.bincount(self.parents, values * (self.depths > 0), len(values))


def detect_page_regions(forest: DomForest, tree: TreeAggregator) -> np.ndarray:
    """Flag which ``PAGE_REGIONS`` each node matches by its own tag or attribute tokens.

    A node that contains the main element or the article title is a wrapper, not boilerplate, even
    if it is a form or has a class like ``content-sidebar``. An ``h2`` counts as the title if the
    page would otherwise retain no article text, and less non-link text than this article has.
    """
    masks = [_TAG_BITS.get(tag, 0) for tag in forest.tags]
    for node, tokens in enumerate(forest.names):
        for token in tokens:
            masks[node] |= _WORD_BITS.get(token, 0)
    regions = _unpack_bitmasks(masks, len(PAGE_REGIONS))
    tags = np.array(forest.tags, object)
    in_article = tree.over_ancestors(regions[:, ARTICLE]) > 0
    is_wrapper = (
        tree.over_subtrees((tags == "main") | ((tags == "h1") & in_article)) > 0
    )
    regions[is_wrapper, BOILERPLATE] = 0

    is_boilerplate = regions[:, BOILERPLATE].any(axis=1)
    own_prose_chars = np.array([len(text) for text in forest.texts]) - forest.link_chars
    own_retained_chars = own_prose_chars * (tree.over_ancestors(is_boilerplate) == 0)
    node_stats = np.column_stack(
        [
            own_prose_chars,
            own_retained_chars,
            own_retained_chars * in_article,
            tags == "h2",
        ]
    )
    prose_chars, retained_chars, retained_article_chars, heading_counts = (
        tree.over_subtrees(node_stats).T
    )
    is_article_with_heading = (
        (regions[:, ARTICLE] > 0) & ~is_boilerplate & (heading_counts > 0)
    )
    is_missed_content = (retained_article_chars[tree.roots] == 0) & (
        prose_chars > retained_chars[tree.roots]
    )
    regions[
        tree.over_subtrees(is_article_with_heading & is_missed_content) > 0, BOILERPLATE
    ] = 0
    return regions


def _count_similar_siblings(tree: TreeAggregator, kinds: np.ndarray) -> np.ndarray:
    """Count each node's siblings that share its kind and contain the same block kinds."""
    signatures = np.hstack(
        [kinds, tree.over_subtrees(kinds) > 0, tree.depths[:, None] > 0]
    )
    keys = (tree.parents << signatures.shape[1]) + signatures @ (
        1 << np.arange(signatures.shape[1])
    )
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[group_ids] - 1


def _find_heading_sections(
    tree: TreeAggregator, is_heading: np.ndarray, block_counts: np.ndarray
) -> np.ndarray:
    """Flag the lowest ancestor of each heading that also contains other text."""
    is_heading_only = (tree.over_subtrees(is_heading) > 0) & (block_counts == 1)
    return (tree.over_children(is_heading_only) > 0) & (block_counts > 1)


def extract_node_features(forest: DomForest, tree: TreeAggregator) -> np.ndarray:
    """Build a feature matrix with one row per feature and one column per node."""
    parents, roots = tree.parents, tree.roots
    own_chars = np.array([len(text) for text in forest.texts])
    kinds = _unpack_bitmasks(
        [_KIND_BITS.get(tag, 0) for tag in forest.tags], len(_BLOCK_KINDS)
    )
    is_text, is_paragraph, is_title, is_subtitle, is_minor_heading, is_control = (
        kinds.T[:6]
    )
    in_region = tree.over_ancestors(detect_page_regions(forest, tree)).T > 0
    in_article = in_region[ARTICLE]
    in_boilerplate = in_region[BOILERPLATE].any(axis=0)
    own_content_chars = own_chars * ~in_boilerplate
    own_link_chars = np.array(forest.link_chars)
    node_stats = [
        own_chars,
        own_content_chars,
        own_content_chars * in_article,
        own_link_chars,
        is_text,
        is_title,
    ]
    (
        chars,
        content_chars,
        article_chars,
        link_chars,
        block_counts,
        title_counts,
        node_counts,
    ) = tree.over_subtrees(np.column_stack([*node_stats, np.ones(len(forest))])).T

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def sum_preceding(values: np.ndarray) -> np.ndarray:
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[roots]

    child_counts = tree.over_children(np.ones(len(forest)))
    paragraph_chars = tree.over_children(chars * is_paragraph)
    # Comments and teasers appear as repeated records: multi-node siblings with similar structure.
    similar_siblings = _count_similar_siblings(tree, kinds)
    in_record = tree.over_ancestors((similar_siblings > 0) & (node_counts > 2)) > 0
    own_body_chars = (own_chars - own_link_chars) * ~(in_boilerplate | in_record)
    body_chars = tree.over_subtrees(own_body_chars)
    body_fraction = safe_divide(body_chars, body_chars[roots])
    heading_masks = (is_title, is_subtitle, is_minor_heading)
    sections = np.column_stack(
        [_find_heading_sections(tree, mask, block_counts) for mask in heading_masks]
    )
    subtree_features = [
        chars,
        block_counts,
        safe_divide(chars, node_counts),
        safe_divide(link_chars, chars),
        safe_divide(content_chars, chars),
        safe_divide(content_chars, content_chars[roots]),
        title_counts,
        child_counts,
        safe_divide(tree.over_children(is_paragraph), child_counts),
        safe_divide(paragraph_chars, content_chars[roots]),
        similar_siblings,
        body_fraction,
        safe_divide(body_chars, chars),
        tree.over_children(is_control),
    ]
    return np.array(
        [
            *subtree_features,
            *(values[parents] for values in subtree_features),
            *(values[parents[parents]] for values in subtree_features),
            *kinds.T,
            *kinds[parents].T[1:],
            *in_region[[ARTICLE, MAIN, HEADER]],
            in_boilerplate,
            in_record,
            tree.over_ancestors(sections[:, :2].any(axis=1)),
            *tree.over_ancestors(sections * body_fraction[:, None]).T,
            article_chars > 0,
            safe_divide(article_chars, content_chars)[roots],
            tree.depths,
            safe_divide(chars, chars[parents]),
            safe_divide(chars * child_counts[parents], chars[parents]),
            safe_divide(sum_preceding(own_content_chars), content_chars[roots]),
            safe_divide(
                sum_preceding(own_content_chars) + content_chars, content_chars[roots]
            ),
            sum_preceding(is_title) + title_counts - title_counts[roots],
        ],
        np.float32,
    )
