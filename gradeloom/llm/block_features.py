"""Extract features for each block of a page from its ancestors, text and relative position.

Features are purely descriptive; their weights are learned. Positional features let a model find the
article on pages whose tags and class names are uninformative.
"""

import re
from bisect import bisect
from collections import Counter
from itertools import accumulate

from gradeloom.llm.page_blocks import BLOCK_TAGS, Block, Element, Page

# Transition from the previous block: none, same container, deeper, shallower or disjoint container.
FIRST, BESIDE, INTO, OUT_OF, APART = EDGES = range(5)

# Keywords that commonly identify page sections in class names, ids, roles and captions.
_SECTION_KEYWORDS = {
    "advert": "ad ads advert advertisement advertising promo promoted sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "footer": "colophon contentinfo copyright foot footer legal ©",
    "form": "login newsletter search signup subscribe",
    "header": "banner brand header logo masthead tagline topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination skip toolbar",
    "meta": "author byline meta share sharing social tags",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser widget",
    "content": "article content entry main post prose story",
}
_SECTION_BY_KEYWORD = {
    keyword: section
    for section, keywords in _SECTION_KEYWORDS.items()
    for keyword in keywords.split()
}
_MAIN_CONTENT_FEATURES = frozenset({"in:article", "in:main"})
_BOILERPLATE_FEATURES = frozenset(
    {
        f"in:{tag}"
        for tag in "aside button dialog footer form header nav select template".split()
    }
    | {
        f"named:{section}"
        for section in [*_SECTION_KEYWORDS, "hidden"]
        if section != "content"
    }
)
_HEADER_FEATURES = frozenset({"in:header", "named:header"})
_INLINE_TAGS = frozenset("b cite em i small span strong svg time".split())
# Elements that structure blocks within a text, and so do not count as separate containers.
_STRUCTURAL_TAGS = frozenset("blockquote dl figure ol table tbody thead tr ul".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]{2,20}|[A-Z]{2,20}(?![a-z])")
# A modifier class such as "has-sidebar" refers to something other than the element it is on.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD_PATTERN = re.compile(r"\w+|©")
_NAMES_PER_ELEMENT = 8
_CAPTION_CHARS = 200
_LENGTH_BIN_EDGES = (8, 20, 40, 80, 320)
_RATIO_BIN_EDGES = (1e-9, 0.25, 0.55, 0.9)


class PageLayout:
    """Layout statistics for block feature extraction, computed in time linear in the page size.

    A block's *container* (``_holders``) is the nearest enclosing non-structural element with
    multiple blocks. Sibling containers with the same signature form a *sibling group* (``_kin``),
    such as the sections of an article or a list of comments.
    """

    def __init__(self, page: Page):
        self.page, self.blocks = page, page.blocks
        link_elements = set()
        for element in page.elements:
            if element.parent in link_elements or (
                element.tag == "a" and "href" in element.attributes
            ):
                link_elements.add(element)
        self._total = [sum(n for _, n in block.pieces) for block in self.blocks]
        self._plain = [
            sum(n for node, n in b.pieces if node not in link_elements)
            for b in self.blocks
        ]
        self._total_before = [0, *accumulate(self._total)]
        self._plain_before = [0, *accumulate(self._plain)]
        self._h1_before = [
            0,
            *accumulate(block.box.tag == "h1" for block in self.blocks),
        ]
        self._names = {
            element: _extract_name_tokens(element) for element in page.elements
        }

        contexts = {None: frozenset()}
        containers = {}
        self._outermost = {}
        self._depth = {None: 0}
        for element in page.elements:
            parent = element.parent
            own_features = self._traits(element)
            contexts[element] = (
                contexts[parent] | own_features if own_features else contexts[parent]
            )
            is_wrapped = parent is not None and parent.n_blocks == element.n_blocks
            self._outermost[element] = (
                self._outermost[parent] if is_wrapped else element
            )
            is_container = parent is None or (
                element.n_blocks > 1 and element.tag not in _STRUCTURAL_TAGS
            )
            containers[element] = (
                self._outermost[element] if is_container else containers[parent]
            )
            self._depth[element] = self._depth[parent] + (
                is_container and not is_wrapped
            )
        self.contexts = [
            frozenset.intersection(*(contexts[node] for node, _ in b.pieces))
            for b in self.blocks
        ]
        self._holders = [containers[block.box] for block in self.blocks]
        self._kin = [
            (container.parent, _element_signature(container))
            for container in self._holders
        ]
        self._n_kin = Counter(dict(zip(self._holders, self._kin)).values())
        self._captions = [_find_mentioned_sections(block.text) for block in self.blocks]
        self._has_landmark = any(map(self.is_marked_main, range(len(self.blocks))))
        # If a page labels much of its boilerplate, unlabelled blocks are likely to be main content.
        self._candour = bisect(
            (1, 2, 4), len(_BOILERPLATE_FEATURES & frozenset().union(*self.contexts))
        )
        if self.blocks:
            self._prose = self._prose_lengths()
            self._heaviest = _weighted_mode(zip(self._kin, self._prose))
            self._headline = self._find_headline()
            self._lead = self._find_lead()
            self._story, self._usual_dress = (
                self._find_story(),
                self._find_usual_dress(),
            )

    def is_marked_main(self, index: int) -> bool:
        """Return whether the markup places a block in the main content and outside boilerplate."""
        context = self.contexts[index]
        allowed = (
            _HEADER_FEATURES
            if self.blocks[index].box.tag in _HEADING_TAGS
            else frozenset()
        )
        return (
            bool(context & _MAIN_CONTENT_FEATURES)
            and context & _BOILERPLATE_FEATURES <= allowed
        )

    def edge(self, index: int) -> int:
        """Return the type of transition from the previous block, as one of ``EDGES``."""
        if index == 0:
            return FIRST
        previous, current = self._holders[index - 1 : index + 1]
        if previous is current:
            return BESIDE
        return (
            INTO
            if previous.beyond > index
            else OUT_OF if current.first < index else APART
        )

    def features(self, index: int) -> list[str]:
        """Return the names of a block's active features, at most about a hundred."""
        block = self.blocks[index]
        container = self._holders[index]
        context = self.contexts[index]
        tag, article = _get_block_type(block), self._story
        link_density_bin = bisect(
            _RATIO_BIN_EDGES, 1 - self._plain[index] / self._total[index]
        )
        length_bin = bisect(_LENGTH_BIN_EDGES, len(block.text))
        is_boilerplate = bool(context & _BOILERPLATE_FEATURES)
        in_article = article.first <= index < article.beyond
        headline_side = (
            "none"
            if self._headline is None
            else (index > self._headline) - (index < self._headline)
        )
        in_lead_group = self._kin[index] == self._kin[self._lead]
        in_largest_group = self._kin[index] == self._heaviest
        has_body_markup = self._dress(block) == self._usual_dress
        is_named = any(
            self._names[element] for element in (block.box, self._outermost[block.box])
        )
        first_index = container.first
        is_repeated = self._n_kin[self._kin[index]] > 1
        first_block_features = (
            _get_block_type(self.blocks[first_index]),
            self._plain[first_index] < self._total[first_index] / 2,
        )
        relative_depth = max(
            -1, min(2, self._depth[container] - self._depth[self._holders[self._lead]])
        )
        container_link_density = 1 - self._plain_in(container) / _sum_within_element(
            self._total_before, container
        )
        return [
            "bias",
            *sorted(context),
            *(f"name:{name}" for name in self._names[block.box][:_NAMES_PER_ELEMENT]),
            *(f"name:{name}" for name in self._names[container][:_NAMES_PER_ELEMENT]),
            *(f"says:{section}" for section in self._captions[index]),
            *(
                f"under:{section}:{in_lead_group}"
                for section in self._captions[first_index]
            ),
            f"furniture:{is_boilerplate}",
            f"furniture:{bool(context & _BOILERPLATE_FEATURES - _HEADER_FEATURES)}:{index == self._headline}",
            f"landmark:{self._has_landmark}:{bool(context & _MAIN_CONTENT_FEATURES)}",
            f"marked:{self.is_marked_main(index)}:{in_lead_group}:{has_body_markup}",
            f"candour:{self._candour}:{self._has_landmark}:{self._prose[index] > 0}:{has_body_markup}",
            f"odd:{self._candour > 0}:{in_article}:{has_body_markup}:{is_named}:{is_boilerplate}",
            f"text:{headline_side}:{in_lead_group and has_body_markup}:{in_largest_group}:{is_repeated}:{self._prose[index] > 0}",
            f"lead:{index == self._lead}:{headline_side}",
            f"tag:{tag}",
            f"length:{length_bin}",
            f"links:{link_density_bin}",
            f"links:{link_density_bin}:{tag}:{has_body_markup}",
            f"ending:{block.text[-1] in '.!?'}:{tag}",
            f"digits:{length_bin < 4 and any(map(str.isdigit, block.text))}",
            f"title:{self._is_title(block)}:{tag}",
            f"side:{headline_side}:{in_article}",
            f"place:{headline_side}:{in_lead_group}:{in_largest_group}",
            f"usual:{in_lead_group}:{has_body_markup}:{is_named}:{tag}",
            f"deeper:{in_article}:{relative_depth}:{has_body_markup}",
            f"holder:{in_lead_group}:{in_article}:{is_repeated}:{first_block_features}",
            f"holder links:{in_lead_group}:{bisect(_RATIO_BIN_EDGES, container_link_density)}",
            f"ends:{index == 0}:{index == len(self.blocks) - 1}:{in_lead_group}:{has_body_markup}",
        ]

    def _traits(self, element: Element) -> frozenset[str]:
        """Return an element's own tag and attribute features.

        A wrapper around the whole article is not boilerplate, even if it is a form or has a
        boilerplate name.
        """
        features = {
            f"named:{_SECTION_BY_KEYWORD[name]}"
            for name in self._names[element]
            if name in _SECTION_BY_KEYWORD
        }
        if element.tag in BLOCK_TAGS or element.tag in _INLINE_TAGS:
            features.add(f"in:{element.tag}")
        if attributes := element.attributes:
            if attributes.get("role") in ("article", "main"):
                features.add(f"in:{attributes['role']}")
            if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
                attributes.get("style", "")
            ):
                features.add("named:hidden")
        wraps_article = 2 * self._plain_in(element) > self._plain_before[-1] and (
            _sum_within_element(self._h1_before, element)
            or element.n_blocks >= 0.9 * len(self.blocks) > 4
        )
        wraps_article = wraps_article and element.tag not in (
            "aside",
            "footer",
            "header",
            "nav",
        )
        return frozenset(
            features - _BOILERPLATE_FEATURES if wraps_article else features
        )

    def _plain_in(self, element: Element) -> int:
        return _sum_within_element(self._plain_before, element)

    def _dress(self, block: Block) -> tuple:
        return _element_signature(block.box), _element_signature(
            self._outermost[block.box]
        )

    def _is_title(self, block: Block) -> bool:
        title, text = self.page.title, block.text
        return bool(title) and (title.startswith(text) or title.endswith(text))

    def _prose_lengths(self) -> list[int]:
        """Return each block's non-link text length, or 0 if it is boilerplate or mostly links."""
        return [
            (
                0
                if context & _BOILERPLATE_FEATURES or 2 * non_link_length < total_length
                else non_link_length
            )
            for context, non_link_length, total_length in zip(
                self.contexts, self._plain, self._total
            )
        ]

    def _find_headline(self) -> int | None:
        """Return the index of the most likely headline block, or None if none qualifies."""

        def score_headline(index: int) -> tuple[int, int]:
            block = self.blocks[index]
            context = self.contexts[index]
            score = 2 * self._is_title(block) + {"h1": 3, "h2": 1}.get(block.box.tag, 0)
            if score:
                score += (
                    1
                    if context & _MAIN_CONTENT_FEATURES
                    else -2 * bool(context & _HEADER_FEATURES)
                )
                score -= 4 * bool(
                    context & _BOILERPLATE_FEATURES - _HEADER_FEATURES
                ) + 2 * (not self._plain[index])
            return score, len(block.text) * self._is_title(block)

        best_index = max(range(len(self.blocks)), key=score_headline)
        return best_index if score_headline(best_index)[0] >= 2 else None

    def _find_lead(self) -> int:
        """Return the index of the first body text block after the headline.

        Without a headline, use the first prose block of the sibling group with the most prose.
        """
        prose_by_group = Counter()
        start = 0 if self._headline is None else self._headline + 1
        for group, prose_length in zip(self._kin[start:], self._prose[start:]):
            prose_by_group[group] += prose_length
        for index in range(start, len(self.blocks)):
            is_body_text = (
                self.blocks[index].box.tag == "p"
                or prose_by_group[self._kin[index]] > _LENGTH_BIN_EDGES[3]
            )
            is_candidate = (
                self._kin[index] == self._heaviest
                if self._headline is None
                else is_body_text
            )
            if self._prose[index] and is_candidate:
                return index
        return self._headline or 0

    def _find_story(self) -> Element:
        """Return the smallest container enclosing both the headline and the lead block."""
        article = self._holders[self._lead]
        while self._headline is not None and article.first > self._headline:
            article = article.parent
        return article

    def _find_usual_dress(self) -> tuple:
        """Return the dominant markup signature in the lead's sibling group, from the lead on."""
        group_indices = [
            index
            for index, group in enumerate(self._kin)
            if group == self._kin[self._lead]
        ]
        return _weighted_mode(
            (
                self._dress(self.blocks[index]),
                self._prose[index] * (index >= self._lead),
            )
            for index in group_indices
        )


def _extract_name_tokens(element: Element) -> list[str]:
    attribute_values = [
        element.attributes.get(name) for name in ("class", "id", "role", "itemprop")
    ]
    names = " ".join(
        filter(None, [*attribute_values, element.tag * ("-" in element.tag)])
    )
    return (
        [
            name.lower()
            for name in _NAME_TOKEN_PATTERN.findall(
                _MODIFIER_CLASS_PATTERN.sub("", names)
            )
        ]
        if names
        else []
    )


def _find_mentioned_sections(text: str) -> list[str]:
    words = _WORD_PATTERN.findall(text.lower()) if len(text) < _CAPTION_CHARS else []
    return sorted(
        {_SECTION_BY_KEYWORD[word] for word in words if word in _SECTION_BY_KEYWORD}
    )


def _element_signature(element: Element) -> tuple:
    return element.tag, *element.attributes.get("class", "").split(None, 1)[:1]


def _get_block_type(block: Block) -> str:
    tag = block.box.tag
    return "heading" if tag in _HEADING_TAGS else tag if tag in BLOCK_TAGS else "div"


def _sum_within_element(prefix_sums: list[int], element: Element) -> int:
    return prefix_sums[element.beyond] - prefix_sums[element.first]


def _weighted_mode(weighted_keys) -> tuple:
    weights = Counter()
    for key, weight in weighted_keys:
        weights[key] += weight
    return max(weights, key=weights.get)
