"""Main text of web pages, by two passes over their blocks.

First, each block of text between block-level tags is judged by itself.  Blocks inside
elements that hold no article text (menus, footers, forms, adverts, comments) are boilerplate,
as are blocks made of links.  Of the others, blocks with enough stop words are main text.  On a page
in another language, its own most frequent short words are the stop words.  Second, short blocks and
blocks without stop words take the label of the nearest decided block, first of all one in the same
section.  If a page has no block that is clearly main text, all that isn't boilerplate is.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.rows import map_column

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she so that the their they this to was we were which who will with you "
    "aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat ich im in ist mit nicht noch nur sich sie sind so über um und von war wie wird zu zum zur "
    "à au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses son sont sur un une vous "
    "al como con de del el ella en es esta este ha la las lo los más me no o para pero por que se ser si sin son su sus un una y ya".split()
)

# Elements whose content is never shown as text, those of them that hold code, elements that hold no article text, and tags that don't end a block.
HIDDEN = frozenset("script style noscript template textarea select svg iframe object head title".split())
CODE = frozenset(("script", "style"))
ASIDE = frozenset("nav footer aside form button menu dialog".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNCLOSED = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
# Elements that hold the whole text; their class often names what else is on the page, as in "right-sidebar".
WHOLE = ARTICLE | {"html", "body"}

# Words in class, id or role that name such parts of a page.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer footer menu nav navbar navigation newsletter notice popup promo "
    "promotion related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*)(?:>|\Z)", re.DOTALL)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
# What ends a drawing or formula: its end tag or an element that can't be in one, except inside the parts that may hold HTML.
FOREIGN_END = re.compile(
    r"<!--.*?(?:-->|\Z)|<(foreignobject|annotation-xml|desc|title|mtext|mi|mo|mn|ms)\b[^>]*(?:(?<!/)>|\Z)(?:(?!</(?:\1|svg|math)\b).)*|(</(?:svg|math)\b[^>]*(?:>|\Z))"
    r"|(<(?:article|aside|blockquote|body|br|center|dd|div|dl|dt|em|footer|form|h[1-6]|header|hr|img|li|main|nav|ol|p|pre|section|span|strong|table|ul)(?=[\s/>]))",
    re.DOTALL | re.IGNORECASE,
)
HEAD_END = re.compile(r"(</head\b[^>]*(?:>|\Z))|<body(?=[\s/>])", re.IGNORECASE)
WORD_PARTS = re.compile(r"[a-z]+")
HEADING = re.compile(r"h[1-6]")
LETTERS = re.compile(r"[^\W\d_]+")

# Share of a block's characters inside links that makes it a menu; share of stop words that makes it prose; words that make it long enough to judge.
MOST_LINKED, LEAST_STOP_WORDS, LEAST_WORDS = 0.5, 0.12, 8
# What a page's own stop words are: so many of its most frequent words, of so few letters, if they occur so often.
OWN_WORDS, OWN_LETTERS, OWN_TIMES = 20, 4, 3


class Block:
    """A run of text between block-level tags. ``label``: True for main text, None while undecided."""

    def __init__(self, text: str, linked: int, section: int, in_article: bool, aside: bool):
        self.text, self.section, self.in_article = text, section, in_article
        self.words = LETTERS.findall(text.lower())
        self.label: bool | None = None
        if aside or linked > MOST_LINKED * len(text):
            self.label = False
        else:
            self.judge(STOP_WORDS)

    def judge(self, stop_words: frozenset[str] | set[str]) -> None:
        if self.label is None and len(self.words) >= LEAST_WORDS and sum(w in stop_words for w in self.words) >= LEAST_STOP_WORDS * len(self.words):
            self.label = True


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds no article text, by its tag or name.

    A name may say so in any of its words, as "cookie-notice" does.  Inside an article only whole names
    of classes and roles count: there, an id like "related-work" is the anchor of a chapter.
    """
    if tag in ASIDE or tag == "header" and not in_article:
        return True
    if not attributes or tag in WHOLE or HEADING.fullmatch(tag):
        return False
    for kind, value in NAMES.findall(attributes):
        names = value.strip("\"'").lower().split()
        if in_article and kind.lower() == "id":
            continue
        if any(name in ASIDE_WORDS or not in_article and not ASIDE_WORDS.isdisjoint(WORD_PARTS.findall(name)) for name in names):
            return True
    return False


def _hidden_end(html: str, at: int, tag: str, attributes: str) -> int | None:
    """Where a hidden element ends whose start tag ends ``at``; None if it never does."""
    if tag == "svg":
        if attributes.endswith("/"):
            return at
        end = next((m for m in FOREIGN_END.finditer(html, at) if m[2] or m[3]), None)
        return end and (end.end() if end[2] else end.start())
    if tag == "head":
        end = HEAD_END.search(html, at)
        return end.end() if end and end[1] else None
    early = r"|(?=<body[\s/>])" if tag == "title" else ""
    end = re.compile(rf"</{tag}\b[^>]*(?:>|\Z){early}", re.IGNORECASE).search(html, at)
    return end and end.end()


def page_blocks(html: str) -> list[Block]:
    """The non-empty blocks of a page in order. Unclosed and stray tags are forgiven, as in browsers."""
    blocks: list[Block] = []
    stack: list[tuple[str, bool, int, bool]] = []  # tag, in an aside, section, in an article
    is_open: Counter[str] = Counter()
    aside, section, article, sections = False, 0, False, 0
    parts: list[str] = []
    linked, in_link, at = 0, False, 0
    endless: set[str] = set()

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(unescape("".join(parts)).split()):
            blocks.append(Block(text, linked, section, article, aside))
        parts.clear()
        linked = 0

    while at < len(html):
        token = TOKEN.search(html, at)
        piece = html[at : token.start() if token else len(html)]
        if piece:
            parts.append(piece)
            linked += len(piece.strip()) * in_link
        if token is None:
            break
        at = token.end()
        closing, tag, attributes = token[1], (token[2] or "").lower(), token[3]
        if tag == "a":
            in_link = not closing
        if not tag or tag in INLINE and not attributes and not is_open[tag]:
            continue
        if tag in HIDDEN and not closing:
            # One that never ends hides nothing, unless it is code; so the parts of an unclosed head are read one by one.
            end = None if tag in endless else _hidden_end(html, at, tag, attributes)
            if end is None:
                endless.add(tag)
                end = len(html) if tag in CODE else at
            at = end
            continue
        # Inline elements matter only from one that is no article text to its end.
        if tag in INLINE and not is_open[tag] and (closing or tag in VOID or not _is_aside(tag, attributes, article)):
            continue
        end_block()
        if tag in VOID:
            continue
        if closing:
            while is_open[tag]:
                ended, aside, section, article = stack.pop()
                is_open[ended] -= 1
                if ended == tag:
                    break
        elif tag not in UNCLOSED or _is_aside(tag, attributes, article):
            stack.append((tag, aside, section, article))
            is_open[tag] += 1
            aside = aside or _is_aside(tag, attributes, article)
            if tag in ARTICLE or tag in ("section", "div", "body"):
                sections += 1
                section = sections
            article = article or tag in ARTICLE
    end_block()
    return blocks


def _settle(blocks: list[Block]) -> None:
    """Undecided blocks take the label of the nearest decided one of their section, else of the page; the earlier one if two are as near."""
    for same_section in (True, False):
        last: dict[int, tuple[int, bool]] = {}
        found: dict[int, tuple[int, bool]] = {}
        for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
            last.clear()
            for i in order:
                b = blocks[i]
                group = b.section if same_section else 0
                if b.label is not None:
                    last[group] = (i, b.label)
                elif group in last and (i not in found or abs(last[group][0] - i) < abs(found[i][0] - i)):
                    found[i] = last[group]
        for i, (_, label) in found.items():
            blocks[i].label = label
        if same_section:
            for b in blocks:
                if b.label is None and b.in_article:
                    b.label = True


def main_text(html: str | None) -> str:
    """Main text of a page: its blocks joined by single spaces; empty for a null or empty page, or one that is all boilerplate."""
    blocks = page_blocks(html or "")
    if not any(b.label for b in blocks):
        counts = Counter(w for b in blocks if b.label is None for w in b.words if len(w) <= OWN_LETTERS)
        own = {w for w, n in counts.most_common(OWN_WORDS) if n >= OWN_TIMES}
        for b in blocks:
            b.judge(own)
    if any(b.label for b in blocks):
        _settle(blocks)
    return " ".join(b.text for b in blocks if b.label is not False)


def extract_text(df: DataFrame, html: str, text: str = "text") -> DataFrame:
    """``df`` with its column ``html`` replaced by ``text``, the main text of each page; every row stays, repeated or not."""
    return map_column(df, html, text, "string", lambda pages: pa.array([main_text(page.as_py()) for page in pages], pa.string()))
