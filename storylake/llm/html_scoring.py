"""Score a page's containers by how likely they are to hold the main article."""

from collections import Counter, defaultdict
from collections.abc import Iterable

from storylake.llm.html_outline import (
    ARTICLE_WORDS,
    BOILERPLATE_WORDS,
    CONTAINER_TAGS,
    DISCUSSION_WORDS,
    HEADING_TAGS,
    BOILERPLATE_TAGS,
    PARAGRAPH_TAGS,
    Element,
    parse_outline,
)

MAX_PATH_DEPTH = 6
LANDMARK_TAGS = ("article", "main")
ARTICLE_HEADER_WORDS = {"article", "entry", "post", "story"}
MENU_LINK_THRESHOLD = 3
MENU_LINK_DENSITY = 0.7

# Character weights for text outside any paragraph and for each level of container nesting.
LOOSE_TEXT_WEIGHT = 0.25
NESTING_WEIGHT = 0.5
# Score multipliers for containers with a landmark tag, an article keyword or the title.
LANDMARK_FACTORS = {"article": 16.0, "main": 4.0}
NAME_FACTOR = 1.25
TITLE_FACTOR = 3.0


class Page:
    """A parsed page with boilerplate removed, whose containers are scored by generalized path.

    A path lists a container and its nearest ancestor containers by tag and class. Numbers are
    wildcarded so that the path is stable across pages that share a template, unless they are needed
    to disambiguate siblings such as "col-8" and "col-4". Containers with the same path, such as the
    sections of an article, are scored and extracted together.
    """

    def __init__(self, html: str):
        outline = parse_outline(html)
        self._elements = outline.elements
        self._blocks = outline.blocks
        boilerplate = self._find_clutter()
        self._elements = [
            element for element in self._elements if element not in boilerplate
        ]
        self._blocks = [
            block for block in self._blocks if block.element not in boilerplate
        ]

        self._container_of = {}
        for element in self._elements:
            is_container = element.tag in CONTAINER_TAGS or element.parent is None
            self._container_of[element] = (
                element if is_container else self._container_of[element.parent]
            )
        self._paths = self._name_paths(outline.elements)

    def best_path(self) -> str | None:
        """Return the page's highest-scoring path, or ``None`` if it has no text outside links."""
        weights, title_containers = Counter(), set()
        for element, text, link_chars in self._blocks:
            weight = 1 if element.tag in PARAGRAPH_TAGS else LOOSE_TEXT_WEIGHT
            weights[self._container_of[element]] += weight * (len(text) - link_chars)
            if element.tag == "h1":
                title_containers.add(self._container_of[element])
        scores = Counter()
        for container, path in reversed(self._paths.items()):
            factor = LANDMARK_FACTORS.get(container.tag, 1)
            factor *= NAME_FACTOR if container.traits.words & ARTICLE_WORDS else 1
            factor *= TITLE_FACTOR if container in title_containers else 1
            scores[path] += factor * weights[container]
            if container.parent:
                weights[self._container_of[container.parent]] += (
                    NESTING_WEIGHT * weights[container]
                )
        return max(+scores, key=scores.get, default=None)

    def first_present(self, paths: Iterable[str]) -> str | None:
        """Return the first of ``paths`` that occurs in the page, or ``None``."""
        page_paths = set(self._paths.values())
        return next((path for path in paths if path in page_paths), None)

    def text(self, path: str | None) -> str:
        """Return the text of all containers matching ``path``, in document order."""
        selected = set()
        for element in self._elements:
            if element.parent in selected or self._paths.get(element, "") == path:
                selected.add(element)
        return " ".join(
            block.text for block in self._blocks if block.element in selected
        )

    def _name_paths(self, all_elements: list[Element]) -> dict[Element, str]:
        sibling_steps = defaultdict(set)
        tags_by_container = defaultdict(set)
        for element in all_elements:
            sibling_steps[element.parent, element.traits.pattern].add(
                element.traits.step
            )
            tags_by_container[self._container_of.get(element)].add(element.tag)
        steps, paths = {None: ()}, {}
        for container in dict.fromkeys(self._container_of.values()):
            step, pattern, *_ = container.traits
            is_ambiguous = len(sibling_steps[container.parent, pattern]) > 1
            step = step if is_ambiguous and container.tag != "section" else pattern
            parent_container = self._container_of.get(container.parent)
            steps[container] = (*steps[parent_container], step)[-MAX_PATH_DEPTH:]
            # Containers with no class or id would share a path, so disambiguate them by content.
            content_tags = [
                tag for tag in ("h1", "p") if tag in tags_by_container[container]
            ]
            suffix = (
                f":has({content_tags[0]})"
                if content_tags and step in ("div", "td")
                else ""
            )
            paths[container] = ">".join(steps[container]) + suffix
        return paths

    def _find_clutter(self) -> set[Element]:
        """Return boilerplate elements (page chrome, ads, menus, comments) and their descendants."""
        chars = Counter()
        link_chars = Counter()
        links = Counter()
        heading_chars = Counter()
        for element, text, block_link_chars in self._blocks:
            chars[element] += len(text)
            link_chars[element] += block_link_chars
            heading_chars[element] += len(text) * (element.tag in HEADING_TAGS)
        article_ancestors = set()
        for element in reversed(self._elements):
            links[element] += element.links
            for counter in (chars, link_chars, links, heading_chars):
                counter[element.parent] += counter[element]
            is_article = element.tag in (*LANDMARK_TAGS, "h1")
            if (
                element in article_ancestors
                or is_article
                and not element.traits.words & BOILERPLATE_WORDS
            ):
                article_ancestors.add(element.parent)

        def wraps_article(element: Element) -> bool:
            """Check for a page-wide wrapper (a form or "sidebar-layout"), which must be kept."""
            prose_chars, total_prose_chars = (
                chars[e] - link_chars[e] for e in (element, None)
            )
            may_wrap = (
                element.tag in (*CONTAINER_TAGS, "form")
                and element in article_ancestors
            )
            is_discussion = element.traits.words & DISCUSSION_WORDS
            has_most_prose = (
                2 * (prose_chars - heading_chars[element]) > total_prose_chars
            )
            return may_wrap and has_most_prose and not is_discussion

        boilerplate = set()
        in_article = set()
        article_headers = set()
        for element in self._elements[1:]:
            tag, parent = element.tag, element.parent
            if parent.tag in LANDMARK_TAGS or parent in in_article:
                in_article.add(element)
            markers = element.traits.words & BOILERPLATE_WORDS | BOILERPLATE_TAGS & {
                tag
            }
            is_menu = (
                (tag != "p" or element not in in_article)
                and tag not in LANDMARK_TAGS
                and element not in article_ancestors
                and links[element] >= MENU_LINK_THRESHOLD
                and link_chars[element] >= MENU_LINK_DENSITY * chars[element]
            )
            is_article_header = markers == {"header"} and (
                element in in_article
                or tag in HEADING_TAGS
                or element.traits.words & ARTICLE_HEADER_WORDS
            )
            if parent in boilerplate:
                boilerplate.add(element)
            elif parent in article_headers or is_article_header:
                # In an article header, keep the headings and drop bylines and buttons.
                (article_headers if heading_chars[element] else boilerplate).add(
                    element
                )
            elif is_menu or markers and tag != "main" and not wraps_article(element):
                boilerplate.add(element)
        return boilerplate
