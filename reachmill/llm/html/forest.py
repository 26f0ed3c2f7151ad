"""Array-backed DOM trees for a batch of pages, with feature extraction, labelling and main-content selection."""

from collections.abc import Iterable

import numpy as np

from reachmill.llm.html.dom import NodeFlag, Node, parse_page_into

# Weights for finding a page's densest element. Prose next to a headline is multiplied by 1 + TITLE_BONUS, and a
# text-only element is weighted by BARE_BLOCK_WEIGHT relative to a paragraph.
TITLE_BONUS = 9
BARE_BLOCK_WEIGHT = 0.7

BOILERPLATE_FLAGS = (NodeFlag.CHROME, NodeFlag.CHROME_TOKEN, NodeFlag.COMMENT_TOKEN)


class DomForest:
    """The DOM nodes of several pages in pre-order. The subtree of node `i` is the index range `[i, end[i])`."""

    def __init__(self, pages: Iterable[str | None]) -> None:
        nodes: list[Node] = []
        for html in pages:
            parse_page_into(html or "", nodes)
        (
            self.parents,
            flags,
            class_keys,
            self.texts,
            link_chars,
            self.blocks,
            self.marks,
        ) = zip(*nodes)
        self.index = np.arange(len(nodes))
        self.cues = np.array(flags)
        self.looks = np.array(class_keys)
        self.is_root = np.array(self.parents) < 0
        self.parent = np.where(self.is_root, self.index, self.parents)
        self.page = np.cumsum(self.is_root) - 1
        self.root = self.index[self.is_root][self.page]
        last_child = self.index.copy()
        np.maximum.at(last_child, self.parent, self.index)
        self.end = _resolve_roots(last_child) + 1
        self.is_only_text = (
            self.has(NodeFlag.TEXT)
            & ((self.end - self.index == 2) & ~self.is_root)[self.parent]
        )
        self.chars = self.subtree_sum(
            np.array([len(text.strip()) for text in self.texts])
        )
        self.link_chars = self.subtree_sum(np.array(link_chars))

    def has(self, *flags: NodeFlag) -> np.ndarray:
        """Return a mask of the nodes that have any of the given flags set directly."""
        return self.cues & sum(1 << flag for flag in flags) != 0

    def subtree_sum(self, values: np.ndarray) -> np.ndarray:
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def path_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(self.end) + 1)[:-1])

    def child_sum(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.parent, values * ~self.is_root, len(self.parent))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in `mask`, falling back to the page root."""
        return _resolve_roots(np.where(mask, self.index, self.parent))

    def features(self) -> np.ndarray:
        """Return a matrix with one row per feature and one column per node. All features are language-independent."""
        return np.array(
            [
                *map(self.has, NodeFlag),
                *self._density(),
                *self._siblings(),
                *self._surroundings(),
            ],
            np.float32,
        )

    def _density(self) -> list[np.ndarray]:
        n_text_nodes = np.maximum(self.subtree_sum(self.has(NodeFlag.TEXT)), 1)
        link_density = self.link_chars / np.maximum(self.chars, 1)
        page_fraction = self.chars / np.maximum(self.chars[self.root], 1)
        depth = self.path_sum(np.ones(len(n_text_nodes)))
        return [
            self.chars,
            page_fraction,
            self.chars / n_text_nodes,
            depth,
            link_density,
            link_density[self.parent],
        ]

    def _siblings(self) -> list[np.ndarray]:
        n_children = self.child_sum(self.chars > 0)
        n_paragraphs = self.child_sum(self.has(NodeFlag.PARAGRAPH))
        n_siblings = np.maximum(n_children[self.parent], 1)
        parent_chars = np.maximum(self.chars[self.parent], 1)
        return [
            n_paragraphs,
            n_siblings,
            n_paragraphs[self.parent] / n_siblings,
            self.chars / parent_chars,
        ]

    def _surroundings(self) -> list[np.ndarray]:
        """Compute features for each node's position relative to boilerplate and page landmarks.

        A boilerplate element that contains a headline or main element and over a third of the page's prose (non-link
        text) is treated as a wrapper instead, such as a page-wide form.
        """
        is_boilerplate = self.has(*BOILERPLATE_FLAGS)
        prose_chars = self.chars - self.link_chars
        is_wrapper = (
            self.subtree_sum(self.has(NodeFlag.HEADLINE, NodeFlag.MAIN)) > 0
        ) & (3 * prose_chars > prose_chars[self.root])
        in_boilerplate = self.path_sum(is_boilerplate & ~is_wrapper) > 0
        is_prose = ~in_boilerplate & (prose_chars > self.link_chars)
        is_title = self.has(NodeFlag.HEADLINE) & is_prose
        densest, is_core = self._core(prose_chars * ~in_boilerplate, is_title, is_prose)
        in_core = self.path_sum(is_core) > 0
        cumulative_titles = np.cumsum(is_title)
        features = [
            in_boilerplate,
            self.path_sum(self.has(NodeFlag.HEADER)),
            np.sign(self.index - densest),
        ]
        features += [
            self.subtree_sum(in_core & is_prose & self.has(NodeFlag.TEXT)) > 0,
            in_core,
            self.subtree_sum(is_title) > 0,
        ]
        features.append(cumulative_titles[self.end - 1] - cumulative_titles[self.root])
        for is_landmark in (
            *map(self.has, (NodeFlag.ARTICLE, NodeFlag.MAIN, NodeFlag.CONTENT_TOKEN)),
            self.child_sum(is_title) > 0,
        ):
            contains_landmark = self.subtree_sum(is_landmark & ~in_boilerplate) > 0
            features += [
                self.path_sum(is_landmark & ~in_boilerplate) > 0,
                contains_landmark,
                contains_landmark[self.root],
            ]
        # A node's branch root is its highest ancestor that does not contain the densest element.
        contains_densest = self.subtree_sum(self.index == densest) > 0
        branch_root = self.nearest(contains_densest[self.parent])
        in_densest = self.path_sum(self._look_like(densest)) > 0
        depth = self.path_sum(np.ones(len(prose_chars)))
        features += [
            depth - depth[branch_root],
            depth[densest] - depth[branch_root],
            self.subtree_sum(is_title)[branch_root] > 0,
        ]
        return [
            *features,
            contains_densest | in_densest,
            (self.link_chars / np.maximum(self.chars, 1))[branch_root],
        ]

    def _core(
        self, prose_chars: np.ndarray, is_title: np.ndarray, is_prose: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each page's densest element (most prose in its child paragraphs) and a heuristic article mask.

        The mask covers that element, elements with the same class, its nearest enclosing article, and its parent
        if a sibling heading precedes it.
        """
        has_title_child = self.child_sum(is_title) > 0
        is_bare = self.end - self.index <= 3
        paragraph_weight = np.where(
            self.has(NodeFlag.TEXT, NodeFlag.PARAGRAPH), 1, BARE_BLOCK_WEIGHT * is_bare
        )
        prose_score = self.child_sum(prose_chars * paragraph_weight) * ~self.has(
            NodeFlag.PARAGRAPH, NodeFlag.HEADLINE, NodeFlag.HEADER
        )
        densest = self._best_in_page(
            prose_score
            * (1 + TITLE_BONUS * (has_title_child | has_title_child[self.parent]))
        )
        is_item = (
            is_bare
            & self.has(NodeFlag.LIST, NodeFlag.MAIN)[self.parent]
            & ~self.has(NodeFlag.ARTICLE)
        )
        densest = np.where(is_item[densest], self.parent[densest], densest)
        is_preceding_heading = (
            self.has(NodeFlag.HEADLINE, NodeFlag.SUBHEADING)
            & is_prose
            & (self.index < densest)
        )
        is_parent_with_heading = (self.index == self.parent[densest]) & (
            self.child_sum(is_preceding_heading) > 0
        )
        is_enclosing_article = (
            self.index == self.nearest(self.has(NodeFlag.ARTICLE))[densest]
        ) & ~self.is_root
        return (
            densest,
            self._look_like(densest) | is_parent_with_heading | is_enclosing_article,
        )

    def _look_like(self, reference_nodes: np.ndarray) -> np.ndarray:
        return (self.index == reference_nodes) | (
            (self.looks == self.looks[reference_nodes]) & (self.looks != 0)
        )

    def _best_in_page(self, values: np.ndarray) -> np.ndarray:
        """Return, for each node, the argmax of `values` within its page. Ties go to the first node."""
        roots = self.index[self.is_root]
        is_max = values == np.maximum.reduceat(values, roots)[self.page]
        return np.minimum.reduceat(np.where(is_max, self.index, len(values)), roots)[
            self.page
        ]

    def labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: the nodes that contain main text, and the nodes whose label is known.

        Label attributes are used if the page has any. Otherwise labels are inferred from the markup, provided it
        has exactly one article: the main text is then the non-boilerplate text inside that article.
        """
        page_is_annotated = (
            self.subtree_sum(np.array([label is not None for label in self.marks]))[
                self.root
            ]
            > 0
        )
        outside_boilerplate = self.path_sum(self.has(*BOILERPLATE_FLAGS)) == 0
        is_article = self.has(NodeFlag.ARTICLE) & outside_boilerplate
        is_article_text = (
            self.has(NodeFlag.TEXT)
            & outside_boilerplate
            & (self.path_sum(is_article) > 0)
        )
        is_main = np.where(
            page_is_annotated,
            np.array([label is True for label in self.marks]),
            is_article_text,
        )
        is_labelled = page_is_annotated | (self.subtree_sum(is_article)[self.root] == 1)
        return (
            self.subtree_sum(is_main) > 0,
            is_labelled & (self.chars > 0) & ~self.is_root & ~self.is_only_text,
        )

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return the keep mask that maximises the total margin, subject to every kept node's parent being kept.

        A low-scoring wrapper is therefore kept if its content scores highly, and a plausible paragraph inside clear
        boilerplate is dropped. A text node that is an only child inherits its parent's margin.
        """
        scores = (
            np.where(self.is_only_text, margins[self.parent], margins)
            * (self.chars > 0)
        ).tolist()
        for node in reversed(range(len(scores))):
            if scores[node] > 0 and self.parents[node] >= 0:
                scores[self.parents[node]] += scores[node]
        return self.path_sum((np.array(scores) <= 0) & ~self.is_root) == 0

    def page_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return each page's kept text, with whitespace collapsed and blocks separated by a single space."""
        page_fragments: list[list[str]] = [[] for _ in range(self.page[-1] + 1)]
        text_nodes = np.flatnonzero(keep_mask & self.has(NodeFlag.TEXT))
        previous_block = None
        for node, page in zip(text_nodes.tolist(), self.page[text_nodes].tolist()):
            page_fragments[page] += (
                "" if self.blocks[node] == previous_block else " ",
                self.texts[node],
            )
            previous_block = self.blocks[node]
        return [
            b" ".join("".join(fragments).encode().split()).decode()
            for fragments in page_fragments
        ]


def _resolve_roots(pointers: np.ndarray) -> np.ndarray:
    """Resolve each pointer chain to its root by pointer jumping."""
    while not np.array_equal(next_pointers := pointers[pointers], pointers):
        pointers = next_pointers
    return pointers
