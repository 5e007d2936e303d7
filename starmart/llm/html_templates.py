"""Main-text extraction using per-host template inference (Arasu and Garcia-Molina, 2003).

Tokens generated by the same template fragment have matching counts on every page, so they share an
occurrence vector and form an equivalence class. Frequent classes that contain markup are nested by
their parent elements to form the host's template. Text in these classes is static template text;
all other text fills a slot. The article is the region whose slots have the most unique text across
the host, so it is found even on pages where a sidebar or the comments are longer.

Occurrence vectors are compared by summing per-page hashes, so a host's pages never have to be
collected in one place, regardless of its size.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

from starmart.llm.html_tokens import Block, Element, Page, parse_page
from starmart.llm.tasks import map_rows, sanitize_text
from starmart.operators.lookup import lookup_join
from starmart.operators.narrowing import broadcast_if_small
from starmart.sources.scratch import materialize_as_parquet

_ROOT = 0
_REGION_TAGS = frozenset(
    ["article", "body", "center", "div", "form", "main", "section", "td"]
)
_RECORD_TAGS = frozenset(["article", "div", "li"])
# Text weight multipliers for scoring regions, by type of enclosing element.
_ARTICLE_FACTOR = 100.0
_RECORD_FACTOR = 0.1
_FURNITURE_FACTOR = 1e-6
# Text sharing a role with other text needs this multiple of `min_pages` to count as template text.
_SHARED_ROLE_EVIDENCE = 3
_MENU_LINK_DENSITY = 0.7
# A region next to the body is kept if it has at least this fraction of the body's weight.
_EXTRA_REGION_RATIO = 0.3


class TemplateToken(NamedTuple):
    """A token in a valid equivalence class.

    `place` is the sort key within the class. For elements, `repeats` indicates whether it can occur
    multiple times on a page, and `fresh` is the average non-link text length per page, counting
    duplicate blocks only once.
    """

    token: int
    token_class: int
    place: int
    is_text: bool
    repeats: bool
    fresh: float


def infer_templates(
    pages: DataFrame, min_pages: int = 3, min_page_fraction: float = 0.1
) -> DataFrame:
    """Infer a `template` (a list of `TemplateToken`) for each hashed `host` that has one.

    An equivalence class is valid if it occurs on at least `min_pages` and `min_page_fraction` of
    its host's pages, those pages are not all duplicates of one article, and it contains an element.
    Template size is bounded by 1 / `min_page_fraction` times the average token count per page.
    """
    schema = (
        "host long, page long, content long, "
        "tokens array<struct<token: long, role: long, times: int, place: int, chars: int>>"
    )
    occurrences = map_rows(
        pages.select(_hash_host(), sanitize_text("html")).filter("host IS NOT NULL"),
        _list_tokens,
        schema,
    ).select("host", "page", "content", F.inline("tokens"))
    token_stats = materialize_as_parquet(
        occurrences.groupBy("host", "role", "token").agg(
            F.sum(F.hash("page", "times")).alias("vector"),
            F.count("*").alias("pages"),
            F.sum("times").alias("times"),
            F.sum("place").alias("place"),
            F.max("chars").alias("chars"),
            (F.min("content") != F.max("content")).alias("varied"),
        )
    )
    frequent_tokens = token_stats.filter(
        (F.col("pages") >= min_pages) & F.col("varied")
    )
    host_page_counts = frequent_tokens.filter(F.col("token") == _ROOT).selectExpr(
        "host", "pages AS host_pages"
    )
    chars_by_role = token_stats.groupBy("host", "role").agg(
        F.sum("chars").alias("fresh")
    )

    is_text = F.col("token") != F.col("role")
    class_keys = ("host", "vector", "pages", "times")
    has_element = F.bool_or(~is_text).over(Window.partitionBy(*class_keys))
    has_same_role_element = F.bool_or(~is_text).over(
        Window.partitionBy(*class_keys, "role")
    )
    has_high_support = F.col("pages") >= _SHARED_ROLE_EVIDENCE * min_pages
    template_token = F.struct(
        "token",
        F.xxhash64(*class_keys).alias("token_class"),
        "place",
        is_text.alias("is_text"),
        (F.col("times") > F.col("pages")).alias("repeats"),
        (F.col("fresh") / F.col("pages")).alias("fresh"),
    )
    return materialize_as_parquet(
        frequent_tokens.join(broadcast_if_small(host_page_counts), "host")
        .filter(F.col("pages") >= min_page_fraction * F.col("host_pages"))
        .withColumn("valid", has_same_role_element | (has_element & has_high_support))
        .filter("valid")
        .join(chars_by_role, ["host", "role"])
        .groupBy("host")
        .agg(F.collect_list(template_token).alias("template"))
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Extract the article from each row's `html`, returning `page_id`, `url` and `text`.

    Templates are inferred from `pages` unless provided. Character references are decoded,
    whitespace is collapsed, and blocks are joined with a space. Null or empty HTML produces empty
    text. Extraction falls back to the page's own markup if its URL is null or has no host, or if
    the host has too few distinct pages. Pages are not truncated, and ties go to the first region.
    Duplicate rows are preserved, extra columns are ignored, and empty input produces no rows.
    """
    templates = infer_templates(pages) if templates is None else templates
    pages_with_host = pages.select(
        F.col("page_id").cast("long"), "url", "html", _hash_host()
    )
    return map_rows(
        lookup_join(pages_with_host, templates, "host").select(
            "page_id", F.make_valid_utf8("url"), sanitize_text("html"), "template"
        ),
        _extract,
        "page_id long, url string, text string",
    )


def extract_page_text(source: str, template: Sequence[TemplateToken] = ()) -> str:
    """Extract the article text from a single page, excluding static template text."""
    page = parse_page(source)
    layout = _Layout(page, _match_template_tokens(page, template))
    return " ".join(block.text for block in layout.article())


def _hash_host() -> Column:
    hostname = F.regexp_extract(
        F.lower("url"), r"^\s*(?:[a-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1
    )
    return F.when(hostname != "", F.xxhash64(hostname)).alias("host")


def _count_page_tokens(page: Page) -> Counter[int]:
    """Count element tokens, then block tokens, each in order of first occurrence."""
    return Counter(
        [*(x.role for x in page.elements), *(block.token for block in page.blocks)]
    )


def _list_tokens(host: int, source: str) -> Iterator[tuple]:
    page = parse_page(source)
    if not page.blocks:
        return
    # Exclude boilerplate from the content hash: duplicate articles differ at most in their ads
    # and provide no evidence about the template.
    boilerplate = set()
    for element in page.elements:
        if element.furniture or element.parent in boilerplate:
            boilerplate.add(element)
    content_blocks = [
        block for block in page.blocks if block.element not in boilerplate
    ] or page.blocks
    article_text = " ".join(block.text for block in content_blocks)
    text_token_info = {
        x.token: (x.element.role, len(x.text) - x.linked) for x in page.blocks
    }
    tokens = []
    for position, (token, count) in enumerate(_count_page_tokens(page).items()):
        role, num_chars = text_token_info.get(token, (token, 0))
        tokens.append((token, role, count, position, num_chars))
    yield host, xxh3_64_intdigest(source.encode()) >> 1, xxh32_intdigest(
        article_text.encode()
    ), tokens


def _extract(
    page_id: int, url: str, source: str, template: list[dict] | None
) -> Iterator[tuple]:
    yield page_id, url, extract_page_text(
        source, [TemplateToken(**token) for token in template or ()]
    )


def _match_template_tokens(
    page: Page, template: Sequence[TemplateToken]
) -> dict[int, TemplateToken]:
    """Return template tokens whose class appears in order on the page and whose ancestors match."""
    template_by_token = {
        template_token.token: template_token for template_token in template
    }
    positions_by_class = defaultdict(list)
    for token in _count_page_tokens(page):
        if template_token := template_by_token.get(token):
            positions_by_class[template_token.token_class].append(template_token.place)
    ordered_classes = {
        key
        for key, positions in positions_by_class.items()
        if all(a < b for a, b in pairwise(positions))
    }
    token_parent_pairs = [
        (x.role, x.parent.role if x.parent else None) for x in page.elements
    ]
    token_parent_pairs += [(block.token, block.element.role) for block in page.blocks]
    matched: dict[int, TemplateToken] = {}
    for token, parent in token_parent_pairs:
        template_token = template_by_token.get(token)
        if (
            template_token
            and template_token.token_class in ordered_classes
            and (parent is None or parent in matched)
        ):
            matched[token] = template_token
    return matched


class _Layout:
    """A page's regions (non-repeating containers). Each slot belongs to its innermost region."""

    def __init__(self, page: Page, template: dict[int, TemplateToken]):
        self._elements = page.elements
        self._template = template
        self._times = Counter(element.role for element in page.elements)
        self._slots = [block for block in page.blocks if block.token not in template]
        root = page.elements[0]
        self._regions = {root: root}
        self._factors = {root: 1.0}
        for element in page.elements[1:]:
            parent = element.parent
            self._regions[element] = (
                element if self._is_region(element) else self._regions[parent]
            )
            self._factors[element] = self._factors[parent] * self._factor(element)
        self._weights = self._weigh_regions()

    def article(self) -> list[Block]:
        body = max(self._weights, key=self._weights.get)
        path = list(_ancestors(body))
        # Reject boilerplate unless it looks like an article: some sites wrap the page in a form.
        has_semantic_tag = any(element.tag in ("article", "main") for element in path)
        has_article_structure = body.has_headline and "p" in (body.children or ())
        if any(element.furniture for element in path) and not (
            has_semantic_tag or has_article_structure
        ):
            return []

        # The headline, lead paragraph and other sections are often outside the body region.
        headline = self._headline()
        container = self._enclosing(path, headline)
        excluded = self._unnamed_furniture(body)
        if container.tag != "article":
            excluded |= self._beside_the_story(path, headline)
        included = {container}
        for element in self._elements:
            is_title = element.has_headline and container.parent is not None
            is_content = is_title or not (element.furniture or element in excluded)
            if element.parent in included and (is_content or element in path):
                included.add(element)
        if not container.has_headline:
            included.add(headline)
        return [block for block in self._slots if block.element in included]

    def _headline(self) -> Element | None:
        """Return the first `h1` that is neither static template text nor inside boilerplate."""
        headings = (block.element for block in self._slots if block.element.tag == "h1")
        return next(
            (x for x in headings if not any(y.furniture for y in _ancestors(x))), None
        )

    def _enclosing(self, path: list[Element], headline: Element | None) -> Element:
        """Find the article container by semantic tag or as an ancestor of both body and headline."""
        headline_ancestors = set(_ancestors(headline)) - {path[-1]}
        candidates = chain(
            (element for element in path if element.tag == "article"),
            (element for element in path if element.tag == "main"),
            (
                element
                for element in path
                if element in headline_ancestors and element.tag != "section"
            ),
        )
        return next(candidates, path[0])

    def _beside_the_story(
        self, path: list[Element], headline: Element | None
    ) -> set[Element]:
        """Return the low-weight regions that precede the headline or follow the body."""
        body, index_of = path[0], self._elements.index
        lead_range = range(index_of(headline or body), index_of(body))
        return {
            element
            for position, element in enumerate(self._elements)
            if element.parent in path[1:]
            and element.tag != "section"
            and self._regions[element] is element
            and position not in lead_range
            and self._weights[element] < _EXTRA_REGION_RATIO * self._weights[body]
        }

    def _weigh_regions(self) -> Counter[Element]:
        """Score regions by host-wide unique text, using this page's text for unmatched elements."""
        chars_by_role: Counter[int] = Counter()
        for block in self._slots:
            chars_by_role[block.element.role] += len(block.text) - block.linked + 1
        weights: Counter[Element] = Counter()
        for element in self._elements:
            template_token = self._template.get(element.role)
            num_chars = (
                template_token.fresh if template_token else chars_by_role[element.role]
            )
            num_chars += element.tag in ("article", "main")
            multiplier = self._factors[element] / self._times[element.role]
            weights[self._regions[element]] += multiplier * num_chars
        return weights

    def _unnamed_furniture(self, body: Element) -> set[Element]:
        """Find unlabelled boilerplate: link-heavy divs and record lists scoring far below the body."""
        prose_elements = set()
        for block in self._slots:
            if block.linked < _MENU_LINK_DENSITY * len(block.text):
                prose_elements.update(_ancestors(block.element))
        menus = {
            x for x in self._elements if x.tag == "div" and x not in prose_elements
        }
        record_lists = {
            self._regions[element]
            for element in self._elements
            if self._is_record(element)
        }
        weight_threshold = _RECORD_FACTOR * self._weights[body]
        return menus | {
            region
            for region in record_lists
            if self._weights[region] < weight_threshold
        }

    def _factor(self, element: Element) -> float:
        if element.furniture:
            return _FURNITURE_FACTOR
        if self._is_record(element):
            return _RECORD_FACTOR
        return _ARTICLE_FACTOR if element.tag in ("article", "main") else 1.0

    def _is_region(self, element: Element) -> bool:
        is_paragraph = element.tag == "div" and not (element.children or element.named)
        return (
            element.tag in _REGION_TAGS
            and not is_paragraph
            and not self._repeats(element)
        )

    def _is_record(self, element: Element) -> bool:
        """Return whether the element is a repeated container with children, such as a comment."""
        return (
            element.tag in _RECORD_TAGS
            and bool(element.children)
            and self._repeats(element)
        )

    def _repeats(self, element: Element) -> bool:
        template_token = self._template.get(element.role)
        return (
            template_token.repeats if template_token else self._times[element.role] > 1
        )


def _ancestors(element: Element | None) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element is not None:
        yield element
        element = element.parent
