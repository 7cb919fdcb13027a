"""Main text of web pages, by markup and by differencing with the nearest page.

The markup rules out what it names as menu, advert, form and the like, and
everything outside the articles (``article`` or ``main``) of a page that marks
them. The lines that remain are aligned with those of a page nearby by a longest
common subsequence, and what both pages share is deleted as the site's own frame:

* single lines of a page that marks no article;
* whole articles of a page that marks them, such as the teasers that a site
  repeats on every page. An article with a line of its own stays complete, since
  its other lines may be passages that two articles quote. A page whose articles
  all stand on the other page as well keeps them.

The page nearby is one in the same folder of the same host or, where all pages of
the folder are copies, one elsewhere on the host. It marks articles if the page
does, and always has other lines, so copies never delete each other's text.

Every folder offers two pages with different lines, found by a combined
aggregate, so the result does not depend on how the pages are partitioned. Only
digests of their lines are sent to the other pages.
"""

import html
import os
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rupeelens.llm.url_filter import host_of, path_of
from rupeelens.sources.warehouse import checkpoint_root

#: Comments, elements without text, tags and declarations. An unclosed tag ends at the next ``<``.
_token = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|template|noscript|textarea|title|svg|math|iframe)\b(?:[^\"'<>]+|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^\"'<>]+|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^<>]*>",
    re.I | re.S,
)
#: Elements that stand inside a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
_FRAME = frozenset("aside button dialog footer form head menu nav object select".split())
#: Words of class, id and role that name a part of the frame, alone or with words of layout.
_FRAME_WORDS = frozenset(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice notices pagination"
    " popup promo related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area bar block body bottom box center col column container content desktop fixed form global group header icons inner item"
    " items left link links list main mobile outer page panel post posts primary reader right row secondary section site slot"
    " sticky stories text top unit user wrap wrapper".split()
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_named = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I).findall
_hidden = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I).search
_word = re.compile(r"[a-z]+").findall


def _names_frame(name: str) -> bool:
    words = set(_word(name.lower()))
    return not words.isdisjoint(_FRAME_WORDS) and words <= _FRAME_WORDS | _LAYOUT_WORDS


def _is_frame(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _FRAME or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body"):
        return False
    if _hidden(attributes):
        return True
    # The id of a heading is an anchor made from its words.
    return tag not in _HEADINGS and any(_names_frame(name) for names in _named(attributes) for name in names.strip("\"'").split())


def read_blocks(page: str) -> tuple[list[str], list[str], list[int]]:
    """Text blocks of a page in order: those of its articles, and those outside them that no markup rules out.

    The third list numbers the article that each of the first blocks stands in.
    """
    article: list[str] = []
    numbers: list[int] = []
    loose: list[str] = []
    pieces: list[str] = []
    inside: list[int] = []  # numbers of the open article and main elements
    opened = 0
    skipped, depth = "", 0  # the frame element being left out, and how often it is nested
    at = 0

    def close_block() -> None:
        block = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if block and inside:
            article.append(block)
            numbers.append(inside[-1])
        elif block:
            loose.append(block)

    for found in _token.finditer(page):
        if not skipped:
            pieces.append(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        closing, attributes = bool(found[2]), found[4]
        if skipped:
            if tag in ("article", "main") and not closing and not article and not inside:
                skipped = ""  # the frame element was never closed
            else:
                if tag == skipped:
                    depth += -1 if closing else 1
                    if not depth:
                        skipped = ""
                continue
        if tag in _INLINE:
            if tag == "br":
                pieces.append(" ")
            if closing or tag in _VOID or not _is_frame(tag, attributes, bool(inside)):
                continue
        else:
            close_block()
        if tag in ("article", "main") and closing:
            del inside[-1:]
        elif not closing and tag not in _VOID and _is_frame(tag, attributes, bool(inside)):
            skipped, depth = tag, 1
        elif tag in ("article", "main"):
            inside.append(opened)
            opened += 1
    if not skipped:
        pieces.append(page[at:])
    close_block()
    return article, loose, numbers


def shared_lines(lines: list, others: list) -> set[int]:
    """Places in ``lines`` that belong to a longest common subsequence with ``others``."""
    head = len(os.path.commonprefix([lines, others]))
    tail = len(os.path.commonprefix([lines[head:][::-1], others[head:][::-1]]))
    shared = {*range(head), *range(len(lines) - tail, len(lines))}
    others = others[: len(others) - tail]
    places = defaultdict(list)
    for j in range(len(others) - 1, head - 1, -1):
        places[others[j]].append(j)
    ends: list[int] = []  # the earliest place in others that ends a common subsequence of each length
    links: list[tuple] = []
    for i in range(head, len(lines) - tail):
        for j in places.get(lines[i], ()):
            n = bisect_left(ends, j)
            link = (i, links[n - 1] if n else None)
            if n == len(ends):
                ends.append(j)
                links.append(link)
            elif j < ends[n]:
                ends[n], links[n] = j, link
    link = links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return shared


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each page its lines, whether they are its articles, and the part of the page that each line belongs to."""
    for batch in batches:
        marked, lines, parts = [], [], []
        for source in batch["html"]:
            article, loose, numbers = read_blocks(source.as_py() or "")
            marked.append(bool(article))
            lines.append(article or loose)
            parts.append(numbers or list(range(len(loose))))
        columns = [batch[c] for c in ("page_id", "url", "host", "folder")]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(marked, pa.bool_()), pa.array(lines, pa.list_(pa.string())), pa.array(parts, pa.list_(pa.int32()))],
            ["page_id", "url", "host", "folder", "marked", "lines", "parts"],
        )


def own_lines(lines: list[str], parts: list[int], shared: set[int], marked: bool) -> list[str]:
    """The lines of all parts that are not shared as a whole; a page that marks its articles keeps at least these."""
    own = {part for i, part in enumerate(parts) if i not in shared}
    return lines if marked and not own else [line for line, part in zip(lines, parts) if part in own]


def _without_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each page's text without the parts that it shares with the page nearby."""
    for batch in batches:
        text = []
        for marked, lines, parts, digests, others in zip(*(batch[c].to_pylist() for c in ("marked", "lines", "parts", "digests", "others"))):
            text.append("\n".join(own_lines(lines, parts, shared_lines(digests, others or []), marked)))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(text, pa.string())], ["page_id", "url", "text"])


def _with_page_nearby(pages: DataFrame, stored_at: str) -> DataFrame:
    """``pages`` (host, folder, marked, digests, ...) with ``others``, the digests of a page nearby that differs; null if there is none.

    The pages that the folders offer are written to ``stored_at``: then their
    size is known, and while it is small the pages themselves need not be moved.
    """
    own = F.struct(F.xxhash64("digests").alias("digest"), "digests")
    folders = pages.where(F.size("digests") > 0).groupBy("host", "folder", "marked").agg(F.min(own).alias("a"), F.max(own).alias("b"))
    hosts = folders.groupBy("host", "marked").agg(F.min("a").alias("host_a"), F.max("b").alias("host_b"))
    copies = F.col("a.digest") == F.col("b.digest")
    elsewhere = folders.where(copies).join(hosts, ["host", "marked"])
    nearby = folders.where(~copies).unionByName(
        elsewhere.select("host", "folder", "marked", F.col("host_a").alias("a"), F.col("host_b").alias("b"))
    )
    nearby.write.parquet(stored_at)
    nearby = pages.sparkSession.read.schema(nearby.schema).parquet(stored_at)
    digest = F.xxhash64("digests")
    others = F.when(F.col("a.digest") != digest, F.col("a.digests")).when(F.col("b.digest") != digest, F.col("b.digests"))
    return pages.join(nearby, ["host", "folder", "marked"], "left").withColumn("others", others)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    ``text`` holds the blocks in page order, one per line, with character
    references decoded and white space made single; null html, and a page
    without text of its own, give an empty text. Pages without a host count as
    one host. Repeated rows give repeated results. The lines read from the pages
    are kept as a table in the checkpoint folder.
    """
    spark = pages.sparkSession
    folder = F.regexp_extract(path_of(F.col("url")), r"(?s)^(.*/)", 1)
    addressed = pages.select(F.col("page_id").cast("long"), "url", "html", host_of(F.col("url")).alias("host"), folder.alias("folder"))
    stored_at = os.path.join(checkpoint_root(spark), f"pages-{uuid.uuid4().hex}")
    schema = "page_id long, url string, host string, folder string, marked boolean, lines array<string>, parts array<int>"
    addressed.mapInArrow(_read, schema).write.parquet(stored_at)
    read = spark.read.schema(schema).parquet(stored_at).withColumn("digests", F.transform("lines", lambda line: F.xxhash64(line)))
    compared = _with_page_nearby(read, f"{stored_at}-nearby").select("page_id", "url", "marked", "lines", "parts", "digests", "others")
    return compared.mapInArrow(_without_shared, "page_id long, url string, text string")
