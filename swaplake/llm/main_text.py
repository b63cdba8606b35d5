"""The main text of web pages by tag-path ratios.

Article text and page furniture sit at different places of a page's tree. The
text blocks of a page are grouped by their tag path from the root to the leaf.
Each path gets a ratio: its text outside links times its punctuation, both per
block. Ratios are smoothed over neighbouring blocks in page order and fused over
the paths that share a container. The containers well above the rest show where
the article's root is, and everything below it is taken, short lists and tables
too. Blocks whose path says what they are, such as ``nav`` or a class ``cookie``,
and containers that hold mostly links never count as content. A name that only may
say so, such as ``legal-history``, leaves it to the ratio of the text below it.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

#: Elements that hold no article text.
FURNITURE_TAGS = frozenset(
    "head nav footer aside form button select textarea dialog menu script style noscript "
    "template svg iframe object canvas".split())
#: Words in class, id or role that mark page furniture.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright disqus footer gdpr header legal login masthead menu modal nav navbar "
    "navigation newsletter notice notices pagination popup promo related replies reply respond "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Names that are furniture whatever word is joined to them, as in ``user-comments``.
ALWAYS_FURNITURE = frozenset(
    "ad ads advert adverts advertisement comment comments consent cookie cookies disqus footer nav "
    "navbar newsletter pagination related replies respond sponsored subscribe".split())
#: Words that say where or how large a part is, not what it holds.
PLACES = frozenset(
    "area bar block bottom box container content global holder inner item left list main outer page "
    "panel primary right secondary section site slot sticky top unit wrap wrapper".split())
#: Words before the name of another part, as in ``has-sidebar``.
ABOUT_OTHERS = frozenset("has no with without".split())
ARTICLE_NAMES = frozenset("article entry post story".split())
#: Elements that run inside a line of text and so neither end a block nor join its path.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp "
    "small span strike strong sub sup time tt u var wbr br img".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: A new element of this kind ends an open one of the listed kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
        "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that are a part of an article, never all of it.
PARTS = frozenset("section blockquote ul ol li dl dd table thead tbody tfoot tr td figure details "
                  "p pre".split())
MARKS = re.compile(r"[.,;:!?…。，；：！？]")
#: A container is content if its score or ratio is at least this share of the best one's.
SHARE_OF_BEST = 0.25


def furniture_by_name(names: str) -> bool | None:
    """Whether class, id and role name page furniture; None if they only may."""
    doubt = False
    for name in names.split():
        words = [w for w in re.split(r"[^a-z]+", name) if w]
        known = FURNITURE_NAMES.intersection(words)
        if not known or not ABOUT_OTHERS.isdisjoint(words):
            continue
        others = set(words) - known - PLACES
        if not others or known & ALWAYS_FURNITURE:
            return True
        doubt |= not (known == {"header"} and others <= ARTICLE_NAMES)
    return None if doubt else False


class _Blocks(HTMLParser):
    """Collects text blocks as [container path, leaf tag, text parts, link characters, doubt].

    Paths are numbered, parents before children; 0 is the empty one. ``doubt`` is the
    number of the outermost element around a block that may be furniture, else 0.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, bool, int]] = []  # tag, path, furniture, in article, doubt
        self.counts: Counter[str] = Counter()
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents, self.tags = [0], [""]
        self.blocks: list[list] = []
        self.links, self.fresh, self.doubts = 0, True, 0

    def path(self, parent: int, name: str) -> int:
        number = self.numbers.setdefault((parent, name), len(self.parents))
        if number == len(self.parents):
            self.parents.append(parent)
            self.tags.append(name.split(".")[0])
        return number

    def close_from(self, k: int):
        self.counts.subtract(tag for tag, *_ in self.open[k:])
        del self.open[k:]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE_TAGS:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        self.fresh = True
        if tag in VOID_TAGS:
            return
        if self.open and (self.open[-1][0] == "p" or self.open[-1][0] in ENDS.get(tag, ())):
            self.close_from(len(self.open) - 1)
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
        _, parent, inside, article, doubt = self.open[-1] if self.open else ("", 0, False, False, 0)
        own = tag in FURNITURE_TAGS or tag == "header" and not article
        if names and tag not in ("html", "body", "article", "main"):
            named = furniture_by_name(names)
            own = own or named is True
            if named is None and not doubt:
                self.doubts += 1
                doubt = self.doubts
        self.open.append((tag, self.path(parent, f"{tag}.{names}" if names else tag), inside or own,
                          article or tag in ("article", "main"), doubt))
        self.counts[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in INLINE_TAGS:
            self.links -= tag == "a" and self.links > 0
            return
        self.fresh = True
        if self.counts[tag] > 0:
            k = len(self.open) - 1
            while self.open[k][0] != tag:
                k -= 1
            self.close_from(k)
            self.links = 0

    def handle_data(self, data):
        if self.open and self.open[-1][2]:
            return
        if self.fresh:
            if data.isspace():
                return
            leaf, _, _, _, doubt = self.open[-1] if self.open else ("", 0, False, False, 0)
            where = self.open[-2][1] if len(self.open) > 1 else 0
            if leaf not in HEADINGS and leaf not in ("p", "li", "td", "th", "dt", "dd", "pre"):
                where = self.path(where, leaf)  # text that stands in its container directly
            self.blocks.append([where, leaf, [], 0, doubt])
            self.fresh = False
        self.blocks[-1][2].append(data)
        if self.links:
            self.blocks[-1][3] += len(data)


def _ratios(blocks: list[tuple], keys: list) -> dict:
    """Text outside links times punctuation, both per block, for the blocks of each key."""
    totals: dict = {}
    for key, (_, _, text, links, _) in zip(keys, blocks, strict=True):
        total = totals.setdefault(key, [0, 0, 0])
        total[0] += max(0, len(text) - links)
        total[1] += len(MARKS.findall(text))
        total[2] += 1
    return {key: (size / n) * (1 + marks / n) for key, (size, marks, n) in totals.items()}


def main_text(html: str | None) -> str:
    """The article text of one page, a line for each block; empty if there is none."""
    if not html:
        return ""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parents, tags = parser.parents, parser.tags
    blocks = [(where, leaf, text, links, doubt) for where, leaf, parts, links, doubt in parser.blocks
              if (text := " ".join("".join(parts).split()))]
    if parser.doubts:
        sure = _ratios(blocks, [(b[4], b[0], b[1]) for b in blocks])
        level = SHARE_OF_BEST * max((r for (doubt, _, _), r in sure.items() if not doubt), default=0)
        like = {doubt for (doubt, _, _), r in sure.items() if not doubt or r >= level}
        blocks = [b for b in blocks if b[4] in like]
    ratio = _ratios(blocks, [b[:2] for b in blocks])
    raw = [ratio[b[:2]] for b in blocks]
    smooth = [(2 * r + raw[max(0, i - 1)] + raw[min(len(raw) - 1, i + 1)]) / 4
              for i, r in enumerate(raw)]
    fused: dict[int, float] = {}
    linked: dict[int, int] = {}
    for (where, _, text, links, _), value in zip(blocks, smooth, strict=True):
        fused[where] = fused.get(where, 0) + value * max(0, len(text) - links)
        linked[where] = linked.get(where, 0) + 2 * links - len(text)
    best = max(fused.values(), default=0)
    chosen = {w for w, score in fused.items() if score and score >= SHARE_OF_BEST * best}

    def below(paths: set[int]) -> list[int]:
        """How many of the paths are each path or lie below it."""
        count = [0] * len(parents)
        for k in paths:
            count[k] = 1
        for k in range(len(parents) - 1, 0, -1):
            count[parents[k]] += count[k]
        return count

    # an article's heading or intro may stand a level above or below its paragraphs
    roots = {k for k, n in enumerate(below(chosen)) if n and tags[k] in ("article", "main")}
    if chosen and not roots:
        top = max(fused, key=fused.get)
        level = max(r for (where, _), r in ratio.items() if where == top)
        like = chosen | {where for (where, _), r in ratio.items() if r >= SHARE_OF_BEST * level}
        root = max(k for k, n in enumerate(below(like)) if n == len(like))
        while root and tags[root] in PARTS:
            root = parents[root]
        roots = {root}
    inside = [0 in roots]
    for k in range(1, len(parents)):
        inside.append(inside[parents[k]] or k in roots)
    return "\n".join(text for where, _, text, _, _ in blocks
                     if linked[where] <= 0 and (where in chosen or inside[where]))


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text, and ``n_chars``, its length.

    Each page is judged by itself and read whole. A null or empty page, or one
    without article text, has an empty text. Repeated rows stay, and columns
    named ``text`` or ``n_chars`` are replaced.
    """
    kept = pages.select(*[f"`{c}`" for c in pages.columns
                          if c not in ("text", "n_chars") or c == html_column])

    def run(batches):
        for batch in batches:
            texts = [main_text(h) for h in batch[html_column]]
            out = batch.drop(columns=[html_column])
            yield out.assign(text=texts, n_chars=[len(t) for t in texts])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields
              if f.name != html_column]
    return kept.mapInPandas(run, ", ".join([*fields, "text string, n_chars long"]))
