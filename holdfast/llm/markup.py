"""Split an HTML page into text blocks, dropping those that its markup identifies as boilerplate."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
# Matches comments, elements whose content is never rendered as text, tags and declarations. Any may be truncated.
_MARKUP_PATTERN = re.compile(
    r"<(?:!--(?:-?>|.*?(?:-->|\Z))"
    rf"|(script|style|title|textarea|noscript|iframe)(?![\w-]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?|[!?][^>]*+>?)",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SELF_CLOSING_SUFFIXES = ("/", " /", '"/', "'/")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# HTML element categories.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = dict.fromkeys(_BLOCK_TAGS, {"p"}) | {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Boilerplate markers in a class, id or role: substrings that match anywhere in a name, then whole words.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"advert|banner|breadcrumb|comment(?!ary)|consent|cookie|copyright|disqus|footer|masthead|menu|navbar|navigation"
    r"|newsletter|pagination|popup|promo|sidebar|sponsor|subscribe|widget|nav\b"
    r"|\b(ads?(box|bygoogle|slot|unit)?|alert|aside|complementary|contentinfo|dialog|discussion|foot|gdpr|header|login"
    r"|modal|notice|pager|recommended|related|replies|reply|respond|search|share|sharing|side|signup|social|toolbar"
    r"|topbar)\b"
)
# Names that only describe an element's surrounding layout or topic, such as "has-sidebar".
_LAYOUT_NAME_PATTERN = re.compile(r"\b(category|has|no|tag|with|without)\b")

# A DOM path (the ``slot`` field) lists the enclosing block elements, each as "tag.class/".
_MAX_DOM_PATH_LENGTH = 1_000


class Page(NamedTuple):
    """Candidate main text, the word count and DOM path of each block, and whether the text is from an article."""

    text: str
    sizes: list[int]
    slots: list[str]
    is_article: bool


class _Element(NamedTuple):
    """An open element. ``furniture`` and ``article`` are the enclosing boilerplate and article element ids, or 0."""

    tag: str
    slot: str
    furniture: int
    article: int
    in_main: bool
    in_link: bool
    block_tag: str


class _TextRun(NamedTuple):
    """Text between two tags."""

    text: str
    block: int
    inside: _Element


class PageReader:
    """HTML page parser that caches element classifications across pages."""

    def __init__(self):
        self._kinds: dict[tuple[str, str], tuple[str, str]] = {}

    def read(self, page: str) -> Page:
        """Extract a page's candidate main text blocks in document order."""
        content = _drop_link_lists(_select_main_content(*self._runs(page)))
        words, word_counts, dom_paths = [], [], []
        for _, block in groupby(content, attrgetter("block")):
            runs = list(block)
            if block_words := "".join(run.text for run in runs).split():
                words += block_words
                word_counts.append(len(block_words))
                dom_paths.append(runs[0].inside.slot)
        return Page(
            " ".join(words),
            word_counts,
            dom_paths,
            all(run.inside.article for run in content),
        )

    def _runs(self, page: str) -> tuple[list[_TextRun], dict[int, int]]:
        """Parse a page into text runs and a map from each article id to its enclosing boilerplate element id."""
        page = _OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", page.removeprefix("\ufeff"))
        parts = iter([None, None, None, None, *_MARKUP_PATTERN.split(page)])
        stack = [_Element("", "", 0, 0, False, False, "")]
        open_tags = Counter()
        block_depths = [0]
        runs = []
        wrappers = {}
        block_id = 0

        def pop_to_depth(depth: int) -> None:
            while len(stack) > depth:
                open_tags[stack.pop().tag] -= 1
            while block_depths[-1] >= depth:
                block_depths.pop()

        for element_id, (_, closing, tag, attributes, text) in enumerate(
            zip(*[parts] * 5)
        ):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                block_id = element_id
            if tag == "br":
                text = " " + text
            elif closing and open_tags[tag]:
                pop_to_depth(
                    next(
                        depth
                        for depth in reversed(range(len(stack)))
                        if stack[depth].tag == tag
                    )
                )
            elif (
                tag
                and not closing
                and tag not in _VOID_TAGS
                and (
                    tag in _BLOCK_TAGS or attributes[-2:] not in _SELF_CLOSING_SUFFIXES
                )
            ):
                if tag in _BLOCK_TAGS:
                    while stack[block_depths[-1]].tag in _IMPLIED_END_TAGS[tag]:
                        pop_to_depth(block_depths[-1])
                    block_depths.append(len(stack))
                stack.append(self._open(stack[-1], tag, attributes, element_id))
                open_tags[tag] += 1
                if stack[-1].article == element_id:
                    wrappers[element_id] = stack[-1].furniture
            if text:
                runs.append(_TextRun(html.unescape(text), block_id, stack[-1]))
        return runs, wrappers

    def _open(
        self, parent: _Element, tag: str, attributes: str, element_id: int
    ) -> _Element:
        if (tag, attributes) not in self._kinds:
            self._kinds[tag, attributes] = _classify_element(tag, attributes)
        kind, class_name = self._kinds[tag, attributes]
        _, dom_path, boilerplate_id, article_id, in_main, in_link, block_tag = parent
        if kind == "main":
            boilerplate_id, in_main = 0, True
        elif kind == "article" and not article_id:
            article_id = element_id
        elif tag == "article" or (
            kind == "furniture" and parent.tag not in ("code", "pre")
        ):
            boilerplate_id = element_id
        elif tag == "h1" and article_id and parent.tag == "header":
            boilerplate_id = -1
        if tag in _BLOCK_TAGS:
            dom_path += (
                f"{tag}.{class_name}/" if len(dom_path) < _MAX_DOM_PATH_LENGTH else ""
            )
            block_tag = tag
        return _Element(
            tag,
            dom_path,
            boilerplate_id,
            article_id,
            in_main,
            in_link or tag == "a",
            block_tag,
        )


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's kind ("furniture" for boilerplate, "article", "main" or "") and normalised class name."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    normalised = [" ".join(_NAME_PART.findall(name)).lower() for name in names]
    has_boilerplate_name = any(
        _BOILERPLATE_NAME_PATTERN.search(name) and not _LAYOUT_NAME_PATTERN.search(name)
        for name in normalised
    )
    is_hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    if tag == "main" or values.get("role") == "main":
        kind = "main"
    elif tag not in ("html", "body") and (
        tag in _BOILERPLATE_TAGS
        or is_hidden
        or (has_boilerplate_name and tag not in _HEADING_TAGS)
    ):
        kind = "furniture"
    else:
        kind = "article" if "article" in (tag, values.get("role")) else ""
    return kind, " ".join(
        _NAME_PART.findall(values.get("class") or values.get("id", ""))
    )


def _select_main_content(
    runs: list[_TextRun], wrappers: dict[int, int]
) -> list[_TextRun]:
    """Select the non-boilerplate text of the page's article, falling back to its main area, then the whole page.

    Articles are ranked by whether they have a headline, then by length. If an article has a headline, boilerplate
    around it is treated as a wrapper, and the headline is kept even inside the article's own header. An article
    with no headline and under a third of the text may be a teaser, so the fallback is used instead.
    """
    ids_with_headline = {
        run.inside.article for run in runs if run.inside.block_tag == "h1"
    }
    articles: dict[int, list[_TextRun]] = {}
    for run in runs:
        if (article_id := run.inside.article) and run.inside.furniture in (
            wrappers[article_id],
            -1,
        ):
            if article_id in ids_with_headline or not wrappers[article_id]:
                articles.setdefault(article_id, []).append(run)
    best_id = max(
        articles,
        key=lambda key: (key in ids_with_headline, _length(articles[key])),
        default=None,
    )
    if best_id in ids_with_headline:
        return articles[best_id]
    has_main = any(run.inside.in_main for run in runs)
    allowed_ids = {0, _find_page_wrapper(runs)}
    fallback_runs = [
        run
        for run in runs
        if run.inside.furniture in allowed_ids and run.inside.in_main == has_main
    ]
    return (
        articles[best_id]
        if best_id and 3 * _length(articles[best_id]) >= _length(fallback_runs)
        else fallback_runs
    )


def _find_page_wrapper(runs: list[_TextRun]) -> int:
    """Return the id of the boilerplate element (e.g. a form) that wraps the headline and most of the text, or 0."""
    wrapper_id = next(
        (run.inside.furniture for run in runs if run.inside.block_tag == "h1"), 0
    )
    prose = [
        run
        for run in runs
        if run.inside.block_tag not in _HEADING_TAGS and not run.inside.in_link
    ]
    return (
        wrapper_id
        if 2 * _length(run for run in prose if run.inside.furniture == wrapper_id)
        > _length(runs)
        else 0
    )


def _length(runs: Iterable[_TextRun]) -> int:
    return sum(len(run.text.strip()) for run in runs)


def _drop_link_lists(runs: list[_TextRun]) -> list[_TextRun]:
    """Drop DOM paths whose text is mostly links. Links in headings and article paragraphs count as prose."""
    excess_link_chars = Counter()
    for run in runs:
        is_prose = run.inside.block_tag in _HEADING_TAGS or (
            run.inside.article and run.inside.block_tag == "p"
        )
        is_link = run.inside.in_link and not is_prose
        excess_link_chars[run.inside.slot] += len(run.text.strip()) * (
            1 if is_link else -1
        )
    return [run for run in runs if excess_link_chars[run.inside.slot] <= 0]
