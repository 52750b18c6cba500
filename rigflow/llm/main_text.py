"""Main text of web pages as the best-scoring run of words and tags.

Words raise the score of a run, tags lower it; a linear scan finds the run with the highest
sum. The weights of words and of each kind of tag are learned from pages that mark their own
article: wherever the best run differs from the marked one, the weights move towards it.
Tags inside the article or main element with most of the words cost next to nothing, so that
long lists, tables and code don't break an article apart. As many pages have no such element,
the weights are also learned with these marks taken off.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigflow.sources.tables import read_table

LABELLED_PAGES = 400  # marked pages from which the weights are learned
TURNS = 20

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.IGNORECASE | re.DOTALL)
# Elements that are beside the main text, and words in a class, id or role that say so.
_BESIDE = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
_ASIDE = {"form", *_BESIDE}
# Whole names only: "related" and "site-footer", but not "related-work" or "footer-notes-of-the-editor".
_PLACES = r"(?:list|area|section|wrap(?:per)?|container|inner|box|block|bar|unit|slot|left|right|top|bottom|primary|secondary|main|links?|form|[0-9]+)"
_ASIDE_NAMES = re.compile(
    r"""\b(?:class|id|role)\s*+=\s*+(?:"[^">]*?(?<=["\s])|'[^'>]*?(?<=['\s])|(?=[^"'\s]))"""
    r"""(?:(?:[\w-]{0,40}[-_])?(?:ads?|advert\w*|banner|cookies?|comments?|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer)(?:[-_]+""" + _PLACES + r""")*"""
    r"""|sponsor\w*|promo\w*|consent|notice|alert|replies|respond|disqus\w*|share|sharing|social|related|recommended|newsletter|subscribe"""
    r"""|subscription|signup|popup|modal|complementary|contentinfo)(?=["'\s>]|$)""", re.IGNORECASE)
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
           "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that end without an end tag: what a start tag closes, and the elements it doesn't look beyond.
_CELLS = {"td", "th", "caption"}
_TABLE = {"table", "thead", "tbody", "tfoot", "tr", *_CELLS}
_ROWS = {"thead", "tbody", "tfoot", "caption", "colgroup", "tr"}
_CLOSES = {"li": ({"li"}, {"ul", "ol", "menu", "table", *_CELLS}), "option": ({"option"}, {"select", "datalist"}), "optgroup": ({"option", "optgroup"}, {"select"}),
           **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl", "table", *_CELLS})), **dict.fromkeys(("td", "th"), (_CELLS, {"table", "tr"})),
           "tr": ({"tr", "caption", "colgroup"}, {"table"}), **dict.fromkeys(("thead", "tbody", "tfoot"), (_ROWS, {"table"}))}
_END_OPTIONAL = {"p", "li", "dt", "dd", "option", "optgroup", "head", "colgroup", *_TABLE} - {"table"}
_ENDS_P = {"address", "article", "aside", "blockquote", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt", "fieldset", "figcaption", "figure",
           "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "li", "main", "menu", "nav", "ol", "p", "pre", "search",
           "section", "summary", "table", "ul"}

# Kinds of tags with a weight of their own, and where learning starts. Others are boxes.
_KINDS = {"-": "beside", "a": "link", **dict.fromkeys(_INLINE - {"a"}, "inline"),
          **dict.fromkeys(("ul", "ol", "li", "dl", "dt", "dd"), "list"), **dict.fromkeys((*_TABLE, "colgroup", "col"), "table"),
          **dict.fromkeys(("p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "figure", "figcaption", "hr"), "text")}
_START = {"word": 1.0, "inside": 0.0, "inline": -0.1, "list": -0.3, "table": -0.3, "text": -1.0, "link": -2.0, "box": -3.0, "beside": -3.0}

Token = tuple[str, str]  # a tag like "<p" or "</p" and "", or "" and the text between tags


def page_tokens(html: str) -> list[Token]:
    """Tags and texts in page order. An element beside the main text is a single tag, "<-"."""
    tokens: list[Token] = []
    done, beside = 0, set()
    for match in _TOKEN.finditer(html):
        if match.start() > done:
            tokens.append(("", html[done:match.start()]))
        done = match.end()
        if match[3] and not match[0].endswith(">"):  # never ends, so it isn't a tag
            tokens.append(("", re.sub("<[^<>]*+>", " ", match[0])))
            continue
        name = (match[3] or "").lower()
        if not name:
            continue
        if not match[2] and name not in _VOID and name not in ("html", "body") and (name in _ASIDE or match[4] and _ASIDE_NAMES.search(match[4])):
            beside.add(len(tokens))
        tokens.append((f"<{match[2]}{name}", ""))
    if done < len(html):
        tokens.append(("", html[done:]))
    return _without(tokens, beside) if beside else tokens


def element_ends(tokens: list[Token]) -> dict[int, int]:
    """Where the element of each start tag ends, by the place of the tag.

    A paragraph, list item, table cell or the like without an end tag ends at a tag that closes
    it by HTML's rules, or with its parent. Other elements without one are left out.
    """
    ends: dict[int, int] = {}
    opened: list[tuple[str, int]] = []
    count: Counter[str] = Counter()  # of the names in ``opened``

    def close(first: int, at: int) -> None:
        for name, start in opened[first:]:
            if name in _END_OPTIONAL:
                ends[start] = at
            count[name] -= 1
        del opened[first:]

    for at, (tag, text) in enumerate(tokens):
        name = tag.lstrip("</")
        if opened and opened[-1][0] == "head" and (text.strip() if not tag else tag[1] != "/" and name not in _VOID):
            close(len(opened) - 1, at)
        if not tag or name in _VOID and name != "hr":
            continue
        if name in ("html", "body"):
            if tag[1] == "/":
                ends.update((start, at) for other, start in opened if other in _END_OPTIONAL)
        elif tag[1] != "/":
            closed, within = _CLOSES.get(name, ((), ()))
            if any(count[other] for other in closed):
                first = len(opened)
                for i in range(len(opened) - 1, -1, -1):
                    if opened[i][0] in within:
                        break
                    if opened[i][0] in closed:
                        first = i
                close(first, at)
            if name in _ENDS_P and count["p"]:
                i = len(opened) - 1
                while i > 0 and opened[i][0] in _INLINE:
                    i -= 1
                if opened[i][0] == "p":
                    close(i, at)
            if name != "hr":
                opened.append((name, at))
                count[name] += 1
        elif count[name]:
            for i in range(len(opened) - 1, -1, -1):
                other = opened[i][0]
                if other == name:
                    if name != "form":  # whose end tag closes nothing else
                        close(i + 1, at)
                    ends[opened.pop(i)[1]] = at + 1
                    count[name] -= 1
                    break
                if name in _INLINE and other not in _INLINE or other in _CELLS and name not in _TABLE or other == "table":
                    break
    return ends


def _without(tokens: list[Token], beside: set[int]) -> list[Token]:
    """``tokens`` with the elements that start at ``beside`` as single tags, but for those around the main text.

    These hold a main element or an article, or most of the words of the article that they are in.
    An article within another, or named like what is beside the main text, is a comment or a
    teaser, unless it is the page's first. An element outside articles that has most of the page's
    words is kept too if articles hold less than a tenth of them; a footer and the like, which
    HTML has beside the main text, only if they hold none.
    """
    ends = element_ends(tokens)
    words = [0, *accumulate(len(text.split()) for _, text in tokens)]
    marked, articles, inside = [], {}, 0
    for at, (tag, _) in enumerate(tokens):
        if at >= inside and tag == "<article" and (at not in beside or not articles):
            articles[at] = inside = ends.get(at, len(tokens))
            marked.append(at)
        elif tag == "<main":
            marked.append(at)
    in_articles = sum(words[end] - words[at] for at, end in articles.items())
    out, at, inside, size = [], 0, 0, 0
    while at < len(tokens):
        if at in articles:
            inside, size = articles[at], words[articles[at]] - words[at]
        end = ends.get(at) if at in beside and tokens[at][0] not in ("<article", "<main") else None
        if end is not None:
            held, n = bisect(marked, at), 2 * (words[end] - words[at])
            if held < len(marked) and marked[held] < end or (
                    n > size if at < inside else n > words[-1] > in_articles * (words[-1] if tokens[at][0][1:] in _BESIDE else 10)):
                end = None
        out.append(tokens[at] if end is None else ("<-", ""))
        at = at + 1 if end is None else end
    return out


def main_element(tokens: list[Token], words: list[int]) -> tuple[int, int]:
    """Start and end of the article or main element with most words; of one within another, the inner
    one if it has more than half of them. (0, 0) without such elements."""
    total, opened, found = [0, *accumulate(words)], [], []
    for at, (tag, _) in enumerate(tokens):
        if tag in ("<article", "<main"):
            opened.append(at)
        elif tag in ("</article", "</main") and any(tokens[start][0][1:] == tag[2:] for start in opened):
            while tokens[opened[-1]][0][1:] != tag[2:]:
                found.append((opened.pop(), at))
            found.append((opened.pop(), at))
    found += [(start, len(tokens)) for start in reversed(opened)]
    size = lambda run: total[run[1]] - total[run[0]]
    best = (0, 0)
    for run in sorted(found, key=lambda run: (run[0], -run[1])):
        if 2 * size(run) > size(best) if run[1] <= best[1] else size(run) > size(best):
            best = run
    return best


def token_kinds(tokens: list[Token]) -> list[tuple[str, int]]:
    """What each token counts as, and how often: "word" for each word of a text, or the kind of a tag."""
    words = [0 if tag else len(text.split()) for tag, text in tokens]
    start, end = main_element(tokens, words)
    return [("word", n) if not tag else ("inside" if start < at < end else _KINDS.get(tag.lstrip("</"), "box"), 1)
            for at, ((tag, _), n) in enumerate(zip(tokens, words, strict=True))]


def best_run(tokens: list[Token], weights: dict[str, float]) -> tuple[int, int]:
    """Start and end of the run with the highest sum; the first of equals, (0, 0) if none is above 0."""
    best, run, total, start = 0.0, (0, 0), 0.0, 0
    for at, (kind, n) in enumerate(token_kinds(tokens)):
        if total <= 0:
            total, start = 0.0, at
        total += weights[kind] * n
        if total > best:
            best, run = total, (start, at + 1)
    return run


def run_text(tokens: list[Token]) -> str:
    """Text of a run: character references decoded, white space in a block made one space, blocks apart by an empty line."""
    blocks, parts = [], []
    for tag, text in [*tokens, ("<p", "")]:
        if not tag:
            parts.append(unescape(text))
        elif tag.lstrip("</") == "br":
            parts.append(" ")
        elif tag.lstrip("</") not in _INLINE:
            blocks.append(" ".join("".join(parts).split()))
            parts = []
    return "\n\n".join(filter(None, blocks))


def learn_weights(pages: list[str], turns: int = TURNS) -> dict[str, float]:
    """Weights under which the best run of a page is its article element, as far as ``pages`` allow.

    Averaged over all steps. Each page is learned from twice, with and without the tags that
    mark the article. Without pages the weights are those that learning starts from.
    """
    weights = dict(_START)
    examples = []
    for tokens in map(page_tokens, pages):
        tags = [tag for tag, _ in tokens]
        if "<article" in tags and "</article" in tags:
            inside = range(tags.index("<article") + 1, tags.index("</article"))
            plain = [token for token in tokens if token[0].lstrip("</") not in ("article", "main")]
            marks = sum(tag.lstrip("</") in ("article", "main") for tag in tags[:inside.start])
            for own, shift in ((tokens, 0), (plain, marks)):
                texts = [i - shift for i in inside if not tokens[i][0] and tokens[i][1].strip()]
                if texts and (not shift or own[texts[-1]] == tokens[texts[-1] + shift]):
                    examples.append((own, token_kinds(own), (texts[0], texts[-1] + 1)))
    total, steps = Counter(), 0
    for _ in range(turns):
        wrong = 0
        for tokens, kinds, marked in examples:
            found = best_run(tokens, weights)
            if run_text(tokens[slice(*found)]) != run_text(tokens[slice(*marked)]):
                wrong += 1
                size = sum(n for kind, n in kinds if kind == "word") or 1
                for run, sign in ((marked, 1), (found, -1)):
                    for kind, n in kinds[slice(*run)]:
                        weights[kind] += sign * n / (size if kind == "word" else len(kinds))
                weights["word"] = max(weights["word"], 0.1)
                for kind in weights.keys() - {"word"}:
                    weights[kind] = min(weights[kind], 0.0 if kind == "inside" else -0.01)
            total.update(weights)
            steps += 1
        if not wrong:
            return dict(weights)
    return {k: v / steps for k, v in total.items()} if steps else dict(weights)


def main_text(html, weights: dict[str, float]):
    """Column of the main text of a column of pages; a null page has an empty one."""
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pages in batches:
            for i in range(0, max(len(pages), 1), 256):
                texts = []
                for page in pages.slice(i, 256).to_pylist():
                    tokens = page_tokens(page or "")
                    texts.append(run_text(tokens[slice(*best_run(tokens, weights))]))
                yield pa.array(texts, pa.string())

    extract.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(extract, "string")(html)


def extract_main_text(pages: DataFrame, html: str = "html", labelled: int = LABELLED_PAGES) -> DataFrame:
    """``pages`` with the column ``text``, replacing one of that name; it is empty for null and empty pages.

    The weights come from ``labelled`` different pages that have an article element. They are
    chosen by their hashes, so only these pages reach the driver.
    """
    marked = pages.where(F.contains(F.col(html), F.lit("<article"))).select(F.col(html).alias("page"), F.xxhash64(html).alias("hash"))
    chosen = [row.hash for row in marked.select("hash").distinct().orderBy("hash").limit(labelled).collect()]
    found = marked.where(F.col("hash").isin(chosen)).groupBy("hash").agg(F.min("page").alias("page")).orderBy("hash") if chosen else None
    return pages.withColumn("text", main_text(F.col(html), learn_weights([row.page for row in found.collect()] if chosen else [])))


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
