"""Extract main-text model features from each leaf block's text, position and ancestors.

A landmark hint in a tag, class or id is a signal, not a hard rule. The keyword, its usage, the ancestor
distance and the element's contents are separate features. This lets the model learn that "sidebar" on
a full-page wrapper is uninformative, and that "discussion" may name a section of an article.
"""

from __future__ import annotations

from collections import Counter
from itertools import accumulate, islice

from softbins.llm.page_blocks import (
    ARTICLE,
    CONTENT,
    HEADINGS,
    MAIN,
    Block,
    BlockContainer,
)

# Use at most this many of a block's nearest hinted ancestors, so cost doesn't grow with nesting depth.
_MAX_HINTED = 5
# Number of leading heading characters searched for the element's hint keywords.
_HEADING_CHARACTERS = 200
_FRAME_TAGS = frozenset(("nav", "aside", "footer"))
# A header or footer in one of these belongs to that element, not to the page.
_QUOTING_TAGS = frozenset(("blockquote", "figure"))


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block."""
    context = _PageContext(blocks)
    return [context.describe(i) for i in range(len(blocks))]


class _PageContext:
    """Page-level context: the location of the densest *prose* (unlinked text), the title and the landmarks.

    ``body`` is the element containing the densest prose.
    ``core`` indexes the title, else the first block with the best main-content score, else the densest prose.
    """

    def __init__(self, blocks: list[Block]) -> None:
        self.blocks = blocks
        self.sibling_prose = Counter()
        self.of_boxes = {}
        prose_lengths = [len(block.text) * (1 - block.link_share) for block in blocks]
        self.prose_before = list(accumulate(prose_lengths, initial=0))
        self.text_before = list(
            accumulate((len(block.text) for block in blocks), initial=0)
        )
        self.hinted = [
            list(islice(block.box.hinted(), _MAX_HINTED)) for block in blocks
        ]
        self.claims = [_main_content_score(containers) for containers in self.hinted]
        candidate_indices = [
            i
            for i, block in enumerate(blocks)
            if _FRAME_TAGS.isdisjoint(block.box.tags)
        ]
        for i in candidate_indices:
            self.sibling_prose[blocks[i].box.parent] += prose_lengths[i]
        self.most_prose = max(self.sibling_prose.values(), default=0) or 1
        self.densest = [
            i
            for i in candidate_indices
            if self.sibling_prose[blocks[i].box.parent] == self.most_prose
        ] or [0]
        self.body = (
            blocks[self.densest[0]].box.parent if blocks else None
        ) or BlockContainer(stop=len(blocks))
        title_indices = [i for i in candidate_indices if blocks[i].box.tag == "h1"]
        self.title = max(
            (i for i in title_indices if i <= self.densest[0]),
            default=min(title_indices, default=None),
        )
        # A link-only element can't be the main text, regardless of its hints.
        self.best_claim = max(
            (self.claims[i] for i in candidate_indices if prose_lengths[i]), default=0
        )
        best_indices = [
            i for i in candidate_indices if 0 < self.claims[i] == self.best_claim
        ]
        self.core = (
            [*best_indices, *self.densest][0] if self.title is None else self.title
        )
        self.core_words = (
            {
                hint.word
                for container in self.hinted[self.core]
                for hint in container.hints
            }
            if blocks
            else set()
        )

    def describe(self, index: int) -> list[str]:
        text, link_share, container = self.blocks[index]
        block_type = "heading" if container.tag in HEADINGS else container.tag
        relative_to_densest = (
            "before"
            if index < self.densest[0]
            else "after" if index > self.densest[-1] else "among"
        )
        relative_to_title = (
            "none"
            if self.title is None
            else (index > self.title) - (index < self.title)
        )
        score_feature = f"claim={self.claims[index]}/{self.best_claim}"
        is_heading_before_links = block_type == "heading" and any(
            block.link_share > 0.5 for block in self.blocks[index + 1 : index + 2]
        )
        parent = container.parent or container
        prefix_sums = self.prose_before
        has_sibling_prose = (
            prefix_sums[index] > prefix_sums[parent.first]
            or prefix_sums[parent.stop] > prefix_sums[index + 1]
        )
        base_features = [
            "any",
            f"tag={container.tag}",
            f"length={min(len(text).bit_length(), 10)}",
            f"links={round(3 * link_share)}",
            f"siblings={round(4 * self.sibling_prose[container.parent] / self.most_prose)}",
            f"{relative_to_densest}-densest,{block_type}",
            f"in-body={self.body.first <= index < self.body.stop},{block_type},links={round(link_share)}",
            (
                f"link-beside-prose={has_sibling_prose},{block_type}"
                if link_share > 0.5
                else "prose"
            ),
            f"heads-links={is_heading_before_links}",
            f"heads={self._opened_after(index) if block_type == 'heading' else 'nothing'}",
            f"sentence={text[-1] in '.!?。！？'}",
            f"copyright={'©' in text}",
            f"title={relative_to_title}",
            f"leads-densest={index + 1 == self.densest[0]}",
        ]
        features = [
            *base_features,
            *(f"{score_feature},{feature}" for feature in base_features),
            *(f"in=<{tag}>" for tag in sorted(container.tags)),
        ]
        for ancestor in self.hinted[index]:
            if ancestor not in self.of_boxes:
                self.of_boxes[ancestor] = self._describe_box(ancestor)
            scopes, ancestor_features = self.of_boxes[ancestor]
            distance = (
                "opener"
                if index == ancestor.first
                else min(container.depth - ancestor.depth, 3)
            )
            features += [
                *ancestor_features,
                *(f"{scope},up={distance}" for scope in scopes),
            ]
        return features

    def _opened_after(self, index: int) -> str:
        """Describe the outermost hinted element starting right after a non-title heading, or return "text"."""
        next_containers = [
            container
            for containers in self.hinted[index + 1 : index + 2]
            for container in containers
            if container.first == index + 1
        ]
        if not next_containers or index == self.title:
            return "text"
        return f"<{next_containers[-1].tag}>,claim={_main_content_score(next_containers[-1:])}"

    def _describe_box(self, container: BlockContainer) -> tuple[list[str], list[str]]:
        """Return a container's hint scopes and feature names.

        Scopes let a hint be weighted differently around the core, around a lone heading and in a quotation.
        An element with the densest prose counts as wrapping the core if it shares the keyword with one that does.
        """
        total_prose = self.prose_before[-1] or 1
        prose_length, text_length = (
            prefix_sums[container.stop] - prefix_sums[container.first]
            for prefix_sums in (self.prose_before, self.text_before)
        )
        contains_title = (
            "none"
            if self.title is None
            else container.first <= self.title < container.stop
        )
        contains_core, contains_densest = (
            container.first <= i < container.stop for i in (self.core, self.densest[0])
        )
        first_element = self.blocks[container.first].box
        link_feature = f"links={round(4 * (1 - prose_length / text_length))}"
        ancestor_feature = f"within={_main_content_score(list(islice(container.hinted(), 1, _MAX_HINTED))) == self.best_claim}"
        structural_features = [
            link_feature,
            ancestor_feature,
            f"on=<{container.tag}>",
            f"title={contains_title},densest={contains_densest}",
            f"prose={round(4 * prose_length / total_prose)}",
            f"prose-before={min(int(self.prose_before[container.first]).bit_length(), 10)}",
            f"size={min(text_length.bit_length(), 11)}",
            f"opens-with={first_element.tag in HEADINGS},{min(self.blocks[container.stop - 1].box.depth - container.depth, 2)}",
            f"holds={max(self.claims[container.first], self.claims[(container.first + container.stop - 1) // 2])}",
        ]
        heading_words = (
            self.blocks[container.first].text[:_HEADING_CHARACTERS].lower().split()
            if first_element.tag in HEADINGS
            else []
        )
        scopes, features = {}, {}
        for landmark, word, source, position in container.hints:
            wraps_core = contains_core or (contains_densest and word in self.core_words)
            extent = (
                "core"
                if wraps_core
                else (
                    "heading"
                    if heading_words and container.stop == container.first + 1
                    else "part"
                )
            )
            extent = (
                "quoted"
                if source == "tag" and container.parent.tag in _QUOTING_TAGS
                else extent
            )
            scope = f"{extent}:{'content' if landmark in CONTENT else 'furniture'}"
            scopes |= dict.fromkeys(
                [scope, f"{scope},word={word}", f"{scope},{link_feature}"]
            )
            usage_features = [
                f"{source}={position}",
                f"{source},{landmark}",
                f"{source},{ancestor_feature}",
                f"{source},{ancestor_feature},word={word}",
            ]
            in_heading = word in heading_words if heading_words else "none"
            usage_features += [
                f"in-heading={in_heading},{feature}"
                for feature in (
                    f"word={word}",
                    landmark,
                    link_feature,
                    ancestor_feature,
                )
            ]
            features |= dict.fromkeys(
                f"{scope},{feature}"
                for feature in [
                    landmark,
                    f"word={word}",
                    *usage_features,
                    *structural_features,
                ]
            )
        return list(scopes), list(features)


def _main_content_score(containers: list[BlockContainer]) -> int:
    """Score how strongly the containers' hints indicate main content: 2 for article, 1 for main, otherwise 0."""
    landmarks = {
        hint.landmark
        for container in containers
        for hint in container.hints
        if hint.place != "early"
    }
    return 2 if ARTICLE in landmarks else 1 if MAIN in landmarks else 0
