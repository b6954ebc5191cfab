"""Extracts the main text of web pages as a maximum-scoring run of words and tags.

A page is read as a sequence in which words score and tags cost.  How much depends on
where they stand: a word in a link or a list item scores less than one in a paragraph,
and tags that surround menus cost more than those of an article.  Both weights are
learned from pages whose own markup says what the article is.  One linear scan finds the
contiguous run with the highest sum; its text blocks are the main text.

Elements whose name, role or class marks them as menus, adverts, comments and the like
are left out of the text wherever they stand.  A name alone proves little, though: sites put
whole pages into forms and into wrappers that are named after their sidebar or header.  So an
element that only its name or role marks, or a form, stays if it holds an article or most of
the page's running text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote only matters after an equals sign. Markup cut off by the end of the page is still markup.
_MARKUP = re.compile(
    r"""<!--(?:.*?--!?>|.*)|<[!?][^>]*(?:>|\Z)|</?\Z"""
    r"""|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*|))*+)(?:>|\Z)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)

#: Elements whose content is never text of the page.
UNREAD = frozenset("script style noscript template textarea title iframe object svg math".split())
#: Elements that never hold main text.
ASIDE = frozenset("head nav footer aside button select dialog menu".split())
#: Elements that pages use to mark their article.
MARKS = frozenset("article main".split())
#: Words outside links from which a form or an element named as aside may be part of the page.
RUNNING_WORDS = 50
#: Share of the page's words outside links that only a wrapper of the whole page holds.
WRAPPED = 0.8
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag pages often omit; they nest in nothing that matters here.
LOOSE = frozenset("p li dt dd option tr td th thead tbody tfoot".split())

ASIDE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split())
ASIDE_NAMES = re.compile(
    r"(?:(?:site|page|main|top|left|right|global|primary|secondary|post|article|user|reader)[-_])?"
    r"(?:ad|ads|advert\w*|adsense|banner|breadcrumbs?|captcha|comments?|commentlist|consent|cookies?|disclaimer|disqus|footer|gdpr|header|login"
    r"|masthead|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|pagination|popup|promos?|promoted|recommended|related|replies|respond"
    r"|search|share|sharing|side-?bar|signup|skip-link|social|sponsor\w*|subscribe|toolbar|widgets?)(?:[-_].*)?",
    re.IGNORECASE,
)

COMMENT_NAMES = re.compile(r"(?:[a-z]+[-_])?(?:comment|disqus|repl|respond)", re.IGNORECASE)
#: The heading of an article, which is no header of the page.
HEADING_NAMES = re.compile(r"(?:post|article|entry|story)[-_]header(?:[-_].*)?", re.IGNORECASE)

#: Words that a tag costs which labelled pages only show outside their article.
TAG_COST = 5.0


class Run(NamedTuple):
    """A tag (``words`` is 0), or neighbouring words that stand in the same kind of element."""

    kind: str
    words: int
    block: int
    marked: bool
    aside: bool


def _named_aside(attributes: str, marked: bool) -> str:
    """The name or role that marks an element as aside; empty without one."""
    for key, *values in _ATTRIBUTE.findall(attributes):
        value = "".join(values)
        if key.lower() == "role":
            if value.lower() in ASIDE_ROLES:
                return value
            continue
        for part in value.split():
            heading = HEADING_NAMES.fullmatch(part) or marked and "header" in part.lower()
            if ASIDE_NAMES.fullmatch(part) and not heading:
                return part
    return ""


class _Doubtful(NamedTuple):
    """An element that a name or a form marks as aside: its runs, and its name."""

    first: int
    end: int
    name: str


def _leave_out(runs: list[Run], doubtful: list[_Doubtful]) -> None:
    """Mark the runs of doubtful elements as aside, unless the element holds the page's text.

    It does if nearly all running text stands in it, or much of it together with the page's
    heading, main or article element.  Readers' comments may be long and articles of their own,
    so those only stay if nothing else does, or with a main element or heading.
    """
    words = list(accumulate((r.words if r.kind != "word:a" and not r.aside else 0 for r in runs), initial=0))
    left = 0
    for first, end, name in sorted(doubtful, key=lambda d: (d.first, -d.end)):
        if first < left:
            continue  # inside an element that is left out
        held = words[end] - words[first]
        comments = COMMENT_NAMES.match(name)
        tags = {r.kind.removeprefix("tag:") for r in runs[first:end] if not r.words and not r.aside}
        held_by_name = tags & ({"main", "h1"} if comments else {"main", "h1", "article"}) and held >= RUNNING_WORDS
        whole = held >= RUNNING_WORDS if name == "form" else held and held >= (1 if comments else WRAPPED) * words[-1]
        if not held_by_name and not whole and not (name == "form" and tags & MARKS):
            runs[first:end] = [r._replace(aside=True) for r in runs[first:end]]
            left = end


def read_page(html: str) -> tuple[list[Run], list[str]]:
    """The runs of a page in order, and the text of its blocks with white space put right.

    ``Run.block`` is the index of the text block that holds a run's words.
    """
    runs: list[Run] = []
    blocks: list[list[str]] = [[]]
    open_elements: list[tuple[str, bool, bool, int, str]] = []  # name, marked, aside, first run, doubtful name
    opened: Counter = Counter()
    doubtful: list[_Doubtful] = []
    marked = aside = in_link = False
    within = "body"
    at = 0

    def add_text(raw: str) -> None:
        text = unescape(raw) if "&" in raw else raw
        if words := len(text.split()):
            runs.append(Run(f"word:{'a' if in_link else within}", words, len(blocks) - 1, marked, aside))
        if text and not aside:
            blocks[-1].append(text)

    def close() -> str:
        name, _, _, first, doubt = open_elements.pop()
        opened[name] -= 1
        if doubt:
            doubtful.append(_Doubtful(first, len(runs), doubt))
        return name

    while at < len(html):
        tag = _MARKUP.search(html, at)
        if tag is None:
            add_text(html[at:])
            break
        if tag.start() > at:
            add_text(html[at : tag.start()])
        at = tag.end()
        if tag["name"] is None:
            continue
        name = tag["name"].lower()
        if name == "br":
            blocks[-1].append(" ")
            continue
        if name in INLINE:
            in_link = not tag["close"] if name == "a" else in_link
            continue
        in_link = False
        if blocks[-1]:
            blocks.append([])
        if tag["close"]:
            if opened[name]:
                while close() != name:
                    pass
                marked, aside = open_elements[-1][1:3] if open_elements else (False, False)
            within = "body"
            continue
        runs.append(Run(f"tag:{name}", 0, len(blocks) - 1, marked, aside))
        within = name
        if name in UNREAD:
            end = re.compile(rf"</{re.escape(name)}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
            continue
        left_out = name in ASIDE or name == "header" and not marked
        certain = left_out or name in MARKS and not marked or name in ("html", "body")
        doubt = "" if certain else "form" if name == "form" else _named_aside(tag["attributes"], marked)
        if name not in VOID and (name not in LOOSE or left_out or doubt):
            marked, aside = marked or name in MARKS and not aside, aside or left_out
            open_elements.append((name, marked, aside, len(runs), "" if aside else doubt))
            opened[name] += 1
    while open_elements:
        close()
    _leave_out(runs, doubtful)
    return runs, [" ".join("".join(parts).split()) for parts in blocks]


class Weights(NamedTuple):
    """Share of each kind of word or tag that labelled pages hold in their article."""

    inside: dict[str, float]

    def of(self, run: Run) -> float:
        """What a run adds to the sum: at least 0 for words, at most 0 for a tag."""
        share = 1.0 if run.marked and not run.aside else self.inside.get(run.kind, 0.5)
        if run.words:
            return 0.0 if run.aside else run.words * share
        return -TAG_COST * (1.0 - share)


def best_run(scores: list[float]) -> tuple[int, int]:
    """Start and exclusive end of the contiguous run with the highest sum, empty if none is above 0.

    Of runs with equal sums, the first wins, and of those the shortest.
    """
    best, found, total, start = 0.0, (0, 0), 0.0, 0
    for i, score in enumerate(scores):
        if total <= 0.0:
            total, start = 0.0, i
        total += score
        if total > best:
            best, found = total, (start, i + 1)
    return found


def main_text(html: str, weights: Weights) -> str:
    """The main text of one page; empty if it has none."""
    runs, blocks = read_page(html)
    start, end = best_run([weights.of(r) for r in runs])
    wanted = dict.fromkeys(r.block for r in runs[start:end] if r.words and not r.aside)
    return " ".join(blocks[i] for i in wanted if blocks[i])


def learn_weights(pages: DataFrame) -> Weights:
    """Learn from the pages that mark their article with an element of ``MARKS``.

    Only sums for each kind of element reach the driver; elements that HTML doesn't know
    count as one kind.  Without such pages every word and tag weighs half.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for html in batch["html"]:
                runs, _ = read_page(html.as_py())
                if any(r.marked and not r.aside for r in runs):
                    for r in runs:
                        kind = r.kind if re.fullmatch(r"\w+:[a-z]{1,10}[1-6]?", r.kind) else r.kind.partition(":")[0]
                        sums[kind][r.marked and not r.aside] += r.words or 1
        yield pa.RecordBatch.from_pydict(
            {"kind": list(sums), "outside": [v[0] for v in sums.values()], "inside": [v[1] for v in sums.values()]},
            schema=pa.schema([("kind", pa.string()), ("outside", pa.int64()), ("inside", pa.int64())]),
        )

    marked = pages.select("html").where(F.col("html").rlike("(?i)<(?:" + "|".join(sorted(MARKS)) + r")[\s>]"))
    sums = marked.mapInArrow(counted, "kind string, outside bigint, inside bigint").groupBy("kind").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
    top = sums.orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(1000).collect()
    return Weights({r["kind"]: (r["inside"] + 1) / (r["inside"] + r["outside"] + 2) for r in top})


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined by one space in page order.  Null, empty and text-free pages give an
    empty text.
    """

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html.as_py(), weights) for html in part["html"]]
                lengths = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string()), lengths], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    id_type = pages.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(extracted, f"page_id {id_type}, url string, text string, n_chars bigint")
