"""Compute the tree model's categorical features for each DOM node in a batch of pages."""

import re
import zlib
from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

from cohortml.llm import dom
from cohortml.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from cohortml.llm.tree_model import Forest

# Keywords found in class, id and role attributes, grouped by what they usually indicate.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | frozenset(
    "body content headline main prose text title".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert advertisement advertising alert aside author banner bottom breadcrumb
    breadcrumbs byline colophon comment comments complementary consent contentinfo cookie cookies
    copyright cta dialog disclaimer discussion disqus feedback foot footer form gdpr hidden legal
    links login masthead menu meta modal nav navbar navigation newsletter notice notification pager
    pagination paywall popular popup promo promotion rail recommended related replies reply respond
    responses search share sharing side sidebar signup social sponsor sponsored subscribe tags
    teaser thread toolbar topbar trending widget""".split()
)
_HEADER_WORDS = frozenset("head header top".split())

# Phrases typical of notices, ads and comments. Only matched against short blocks.
_BOILERPLATE_PHRASE_PATTERN = re.compile(
    r"©|\b(?:advert|all rights reserved|comments?\b|cookie|log in|newsletter|posted by|privacy"
    r"|read more|related|repl(?:y|ies)|sa(?:id|ys):|share|sign (?:in|up)|sponsor|subscribe|wrote:)"
)
_SHORT_BLOCK_CHARS = 200

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"(?<!\S)hidden\b|aria-hidden=.?true|display:\s*none|visibility:\s*hidden"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Modifiers such as "has-sidebar" and "tag-social" do not describe the element's own role.
_MODIFIER_PATTERN = re.compile(r"(?<![\w-])(?:category|has|no|tag|with)[-_][\w-]+")

_TAG_CODES = {
    tag: code
    for code, tag in enumerate([dom.ROOT, dom.TEXT, *sorted(dom.BLOCK_TAGS)], 1)
}
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav search select".split()
)
_CONTENT_TAGS = frozenset({"article", "main"})

# Codes for the role inferred from a node's markup, and for its position relative to a marked node.
_PLAIN, _CONTENT, _HEADER, _CLUTTER, _HIDDEN = range(5)
_UNMARKED, _HOLDS, _INSIDE, _BEFORE, _AFTER = range(5)

# Size of the code range reserved for each feature.
_CODES_PER_FEATURE = 1 << 13


class PageFeatures(NamedTuple):
    """Node features concatenated across pages. Page ``i`` starts at ``offsets[i]``."""

    forest: Forest
    features: np.ndarray
    shares: np.ndarray
    texts: list[str]
    offsets: np.ndarray


def extract_page_features(sources: Sequence[str | None]) -> PageFeatures:
    """Parse a non-empty batch of pages and compute vectorized features for all nodes."""
    pages = [dom.parse(source) for source in sources]
    offsets = lengths_to_offsets([len(page.nodes) for page in pages])
    roots = offsets[:-1][lengths_to_parent_indices(np.diff(offsets))]
    encode_element = cache(_encode_element)
    node_features = np.array(
        [row for page in pages for row in _extract_node_features(page, encode_element)],
        np.int64,
    ).T
    (
        parent,
        depth,
        tag,
        role,
        name_hash,
        chars,
        link_chars,
        controls,
        has_phrase,
        heading_score,
        matches_title,
    ) = node_features
    forest = Forest(np.where(parent < 0, -1, parent + roots), depth)
    parent_idx = np.maximum(forest.parents, roots)

    # Treat a header as site boilerplate unless it is inside an article or repeats the page title.
    belongs_to_article = (
        forest.path_sums(tag == _TAG_CODES["article"])
        + forest.subtree_sums(matches_title)
        > 0
    )
    role = np.where((role == _HEADER) & ~belongs_to_article, _CLUTTER, role)
    # When locating the headline and body, down-weight blocks nested in boilerplate or hidden elements.
    weight = 16 ** (2 - np.minimum(forest.path_sums(role >= _CLUTTER), 2))
    text_score = (chars - link_chars) * weight
    (
        subtree_chars,
        subtree_link_chars,
        subtree_score,
        block_count,
        control_count,
        phrase_count,
    ) = map(
        forest.subtree_sums,
        (chars, link_chars, text_score, chars > 0, controls, has_phrase),
    )
    text_shares = subtree_score / np.maximum(subtree_score[roots], 1)
    is_headline = _mark_top_node_per_page(
        (heading_score + matches_title * (1 + heading_score)) * weight, roots
    )
    # The article body is the element with the most non-link text in single-block children.
    paragraph_score = np.bincount(
        parent_idx, subtree_score * ((block_count == 1) & (parent >= 0)), len(tag)
    )
    has_headline = forest.subtree_sums(is_headline)
    is_body = _mark_top_node_per_page(
        paragraph_score * (1 + 3 * has_headline) * np.where(block_count > 1, 2, 1),
        roots,
    )
    headline_relation = _relation_to_marked_node(forest, is_headline, roots)
    body_relation = _relation_to_marked_node(forest, is_body, roots)
    # The article container is the lowest common ancestor of the headline and the body.
    is_container = _mark_top_node_per_page(
        (depth + 1) * ((body_relation == _HOLDS) & (headline_relation <= _HOLDS)), roots
    )
    container_relation = _relation_to_marked_node(forest, is_container, roots)

    link_density_bin = np.digitize(
        subtree_link_chars / np.maximum(subtree_chars, 1), [0.01, 0.2, 0.5, 0.8]
    )
    length_bin = np.digitize(subtree_chars, [1, 16, 48, 128, 512, 2048])
    share_bin = np.digitize(text_shares, [0.02, 0.1, 0.3, 0.6, 0.9, 0.999])
    # Elements enclosing the article also contain the rest of the page, so they get their own bin.
    size_bin = np.select(
        [chars > 0, container_relation == _HOLDS],
        [0, 6],
        1 + np.digitize(block_count, [1, 2, 3, 6]),
    )
    sibling_keys = parent_idx << 24 | tag << 16 | name_hash
    _, sibling_group, group_sizes = np.unique(
        sibling_keys, return_inverse=True, return_counts=True
    )
    group_score = (
        np.bincount(sibling_group, subtree_score * (block_count == 1))[sibling_group]
        * group_sizes[sibling_group]
        * is_body[parent_idx]
    )
    in_body_group = np.isin(
        sibling_group, sibling_group[_mark_top_node_per_page(group_score, roots)]
    )
    features = [
        tag,
        role,
        name_hash,
        _cross_features(size_bin, link_density_bin),
        _cross_features(size_bin, length_bin),
        _cross_features(
            size_bin, np.minimum(group_sizes[sibling_group], 3), name_hash > 0
        ),
        _cross_features(size_bin, phrase_count > 0, name_hash > 0),
        _cross_features(control_count > 0, body_relation == _HOLDS),
        _cross_features(role, share_bin),
        _cross_features(role, body_relation == _HOLDS, headline_relation == _HOLDS),
        _cross_features(headline_relation, body_relation, size_bin > 2),
        _cross_features(
            headline_relation,
            body_relation,
            headline_relation[parent_idx],
            body_relation[parent_idx],
        ),
        _cross_features(body_relation, is_body[parent_idx], name_hash > 0, size_bin),
        _cross_features(
            subtree_chars == subtree_chars[parent_idx], role, is_body[parent_idx]
        ),
        _cross_features(container_relation, size_bin),
        _cross_features(container_relation, role),
        _cross_features(in_body_group, is_body[parent_idx], name_hash > 0),
        tag * 64 + _cross_features(in_body_group, is_body[parent_idx]),
        tag * 64 + tag[parent_idx],
        tag * 64 + _cross_features(headline_relation, body_relation),
    ]
    codes = np.column_stack(features) + np.arange(len(features)) * _CODES_PER_FEATURE
    texts = [node.text for page in pages for node in page.nodes]
    return PageFeatures(forest, codes.astype(np.int32), text_shares, texts, offsets)


def _extract_node_features(page: dom.Page, encode_element: Callable) -> list[tuple]:
    """Return one tuple of raw, unaggregated features per node."""
    rows = []
    for node in page.nodes:
        text = node.text
        has_phrase = False
        heading_score = 0
        matches_title = False
        if text:
            has_phrase = len(text) <= _SHORT_BLOCK_CHARS and bool(
                _BOILERPLATE_PHRASE_PATTERN.search(text.lower())
            )
            parent_tag = page.nodes[node.parent].tag
            heading_score = 2 * (parent_tag in dom.HEADING_TAGS) + (parent_tag == "h1")
            matches_title = 2 * len(text) > len(page.title) and page.title.startswith(
                text
            )
        depth = rows[node.parent][1] + 1 if rows else 0
        content_features = (
            len(text),
            node.link_chars,
            node.controls,
            has_phrase,
            heading_score,
            matches_title,
        )
        rows.append(
            (
                node.parent,
                depth,
                *encode_element(node.tag, node.attributes),
                *content_features,
            )
        )
    return rows


def _encode_element(tag: str, attributes: str) -> tuple[int, int, int]:
    """Return the tag code, the inferred role, and a hash of the element's names (0 if it has none)."""
    names = _MODIFIER_PATTERN.sub(
        "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes))
    )
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    if _HIDDEN_ATTRIBUTE_PATTERN.search(attributes):
        role = _HIDDEN
    elif tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        role = _CLUTTER
    elif (tag == "header" or words & _HEADER_WORDS) and not words & _ARTICLE_WORDS:
        role = _HEADER
    else:
        role = _CONTENT if tag in _CONTENT_TAGS or words & _CONTENT_WORDS else _PLAIN
    name_hash = 1 + zlib.crc32(" ".join(sorted(words)).encode()) % (
        _CODES_PER_FEATURE - 1
    )
    return _TAG_CODES.get(tag, _TAG_CODES["div"]), role, name_hash if words else 0


def _mark_top_node_per_page(scores: np.ndarray, roots: np.ndarray) -> np.ndarray:
    """Return a mask of each page's first highest-scoring node, if its score is positive."""
    order = np.lexsort((-scores, roots))
    is_top = np.zeros(len(scores), bool)
    is_top[order[run_start_mask(roots[order])]] = True
    return is_top & (scores > 0)


def _relation_to_marked_node(
    forest: Forest, is_marked: np.ndarray, roots: np.ndarray
) -> np.ndarray:
    """Return each node's position code relative to the marked node of its page."""
    contains_marked = forest.subtree_sums(is_marked) > 0
    preceding_marked = lengths_to_offsets(is_marked)
    conditions = [
        ~contains_marked[roots],
        contains_marked,
        forest.path_sums(is_marked) > 0,
        preceding_marked[:-1] > preceding_marked[roots],
    ]
    return np.select(conditions, [_UNMARKED, _HOLDS, _INSIDE, _AFTER], _BEFORE)


def _cross_features(*features: np.ndarray) -> np.ndarray:
    """Encode a cross of categorical features. All but the first must have values below 8."""
    code = 0
    for feature in features:
        code = code * 8 + feature
    return code
