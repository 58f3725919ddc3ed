"""Select a page's content region from its dense lines and DOM structure."""

from collections import Counter
from itertools import accumulate, compress

from quotemill.llm.html_lines import HEADING_TAGS, Element, Line

# Block tags that make up body text, as opposed to generic containers.
_PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure header hgroup li ol p pre table tbody tfoot "
    "thead tr ul".split()
)

# Weight multiplier for characters in a dense line, in an article, and below the page title.
_EMPHASIS_WEIGHT = 4

# Boilerplate with a title rarely has this many non-link characters.
_MIN_ARTICLE_CHARS = 200


class PageLayout:
    """A parsed page. ``eligible`` is a mask marking which ``lines`` are content candidates.

    A line's *container* (see ``_boxes``) is its nearest enclosing element that is not paragraph-like.
    """

    def __init__(self, lines: list[Line], blocks: list[Element]):
        self.lines, self._blocks = lines, blocks
        self._articles, self._mains = self._outermost("article"), self._outermost(
            "main"
        )
        self._boxes: dict[Element, Element] = {}
        for block in blocks:
            is_paragraph = block.tag in _PROSE_TAGS or block.end - block.first == 1
            is_container = (
                not is_paragraph or block.parent is None or block.tag == "article"
            )
            self._boxes[block] = block if is_container else self._boxes[block.parent]
        self.eligible = self._eligible_lines()

    def content_region(self, dense_mask: list[bool]) -> list[Line]:
        """Return the eligible lines of the container with the most dense text, or its enclosing article.

        A titled article is treated as the lead if a later container has more dense text; both are kept.
        """
        weights = Counter()
        for line, is_eligible, is_dense in zip(self.lines, self.eligible, dense_mask):
            weights[self._boxes[line.block]] += (
                is_eligible * line.plain_chars * _EMPHASIS_WEIGHT**is_dense
            )
        titled_containers = {
            self._boxes[line.block]
            for prev_line, is_eligible, line in zip(
                self.lines, self.eligible, self.lines[1:]
            )
            if is_eligible and prev_line.block.tag == "h1"
        }

        def score(container: Element) -> int:
            return weights[container] * _EMPHASIS_WEIGHT ** (
                (container in titled_containers) + bool(self._articles[container])
            )

        container = max(weights, key=score)
        article = self._articles[container]
        line_indices = (
            range(article.first, article.end)
            if article
            else self._running_text(container, dense_mask)
        )
        leads = [
            self._articles[title] for title in self._titles() if self._articles[title]
        ]
        if leads and (body := self._body_after(leads[0], dense_mask)):
            if container is body or article is leads[0]:
                lead_indices = range(leads[0].first, leads[0].end)
                line_indices = sorted(
                    {*lead_indices, *self._running_text(body, dense_mask)}
                )
        return [self.lines[idx] for idx in line_indices if self.eligible[idx]]

    def _titles(self) -> list[Element]:
        lines = compress(self.lines, self.eligible)
        return [line.block for line in lines if line.block.tag == "h1"]

    def _body_after(self, lead: Element, dense_mask: list[bool]) -> Element | None:
        """Return the later non-article container with the most dense prose, if it exceeds the lead's."""
        char_counts = Counter({None: 0})
        for idx, line in compress(enumerate(self.lines), dense_mask):
            if lead.first <= idx < lead.end:
                char_counts[None] += line.plain_chars
            elif (
                idx >= lead.end
                and line.block.tag in _PROSE_TAGS
                and not self._articles[line.block]
            ):
                char_counts[self._boxes[line.block]] += line.plain_chars
        return max(char_counts, key=char_counts.get)

    def _outermost(self, tag: str) -> dict[Element, Element | None]:
        """Map each block to its outermost ancestor-or-self with the given ``tag``, if any."""
        ancestors = {}
        for block in self._blocks:
            ancestors[block] = ancestors.get(block.parent) or (
                block if block.tag == tag else None
            )
        return ancestors

    def _eligible_lines(self) -> list[bool]:
        """Return a mask of non-boilerplate lines, restricted to ``main`` if it contains any."""
        roles = self._roles()

        def is_content(block: Element) -> bool:
            is_title = block.tag in HEADING_TAGS and bool(
                self._articles[block] or self._mains[block]
            )
            return not roles[block] or (roles[block] == "header" and is_title)

        blocks = {line.block for line in self.lines if is_content(line.block)}
        blocks = {block for block in blocks if self._mains[block]} or blocks
        return [line.block in blocks for line in self.lines]

    def _roles(self) -> dict[Element | None, str]:
        """Resolve each block's own or inherited role. Nested articles are treated as comments."""
        wrappers, roles = self._wrappers(), {None: ""}
        for block in self._blocks:
            is_comment = (
                block.tag == "article" and self._articles[block].first < block.first
            )
            own_role = (
                "" if block in wrappers else "furniture" if is_comment else block.role
            )
            parent_role = roles[block.parent]
            roles[block] = (
                parent_role if parent_role == "furniture" else own_role or parent_role
            )
        return roles

    def _wrappers(self) -> set[Element]:
        """Find main content wrappers, which are not boilerplate even if their tag or class suggests it."""
        cum_chars = [0, *accumulate(line.plain_chars for line in self.lines)]
        cum_titles = [0, *accumulate(line.block.tag == "h1" for line in self.lines)]
        wrappers = set()
        for block in reversed(self._blocks):
            has_most_text = cum_chars[block.end] - cum_chars[block.first] > max(
                cum_chars[-1] / 2, _MIN_ARTICLE_CHARS
            )
            is_main_content = has_most_text or (
                block.tag == "article" and not block.role
            )
            has_title = cum_titles[block.end] > cum_titles[block.first]
            if block.tag in ("aside", "footer", "header", "nav"):
                wrappers.discard(block)
            elif (
                block in wrappers
                or block.tag == "main"
                or (has_title and is_main_content)
            ):
                wrappers |= {block, block.parent}
        return wrappers

    def _running_text(self, container: Element, dense_mask: list[bool]) -> list[int]:
        """Return content line indices around the best container of a page with no ``article``.

        Includes the span of dense lines in the container and its continuations, their prose before
        and after that span, and the headings directly above. Lines that are mostly links are
        dropped as navigation, unless they are prose within the span.
        """
        containers = self._continuations(container, dense_mask)
        line_indices = sorted(
            idx for block in containers for idx in range(block.first, block.end)
        )
        direct_indices = [
            idx
            for idx in line_indices
            if self._boxes[self.lines[idx].block] in containers
        ]
        prose_indices = {
            idx for idx in direct_indices if self.lines[idx].block.tag in _PROSE_TAGS
        }
        span = [idx for idx in direct_indices if dense_mask[idx]] or direct_indices
        if 2 * len(prose_indices.intersection(span)) >= len(span):
            span = (
                sorted(
                    idx for idx in prose_indices if not self.lines[idx].is_mostly_links
                )
                or span
            )

        def is_content_line(idx: int) -> bool:
            line = self.lines[idx]
            in_span = span[0] <= idx <= span[-1]
            if line.is_mostly_links:
                return in_span and idx in prose_indices
            has_similar_markup = (
                line.block in containers or line.block.kind in span_kinds
            )
            return (
                in_span
                or idx in prose_indices
                or (has_similar_markup and container.tag != "body")
            )

        span_kinds = {self.lines[idx].block.kind for idx in span}
        heading_start = line_indices[0]
        while heading_start and self.lines[heading_start - 1].block.tag in HEADING_TAGS:
            heading_start -= 1
        return [
            *range(heading_start, line_indices[0]),
            *filter(is_content_line, line_indices),
        ]

    def _continuations(
        self, container: Element, dense_mask: list[bool]
    ) -> set[Element]:
        """Return the container and same-kind siblings; classless non-sections must continue its text."""

        def is_continuation(first: Element, second: Element) -> bool:
            boundary = range(second.first - 1, second.first + 1)
            is_text = all(
                dense_mask[idx] and self.lines[idx].block.tag == "p" for idx in boundary
            )
            return (
                first.end == second.first and is_text and container.parent.tag != "body"
            )

        siblings = [
            x for x in self._blocks if x.kind == container.kind and x.end > x.first
        ]
        if container.css_class or container.tag == "section":
            return set(siblings)
        low = high = siblings.index(container)
        while low > 0 and is_continuation(siblings[low - 1], siblings[low]):
            low -= 1
        while high + 1 < len(siblings) and is_continuation(
            siblings[high], siblings[high + 1]
        ):
            high += 1
        return set(siblings[low : high + 1])
