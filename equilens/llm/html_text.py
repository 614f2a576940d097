"""The main text of web pages, chosen block by block by a bidirectional recurrent network."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equilens.llm.shared import with_fields
from equilens.llm.tokens import LETTERS, words

#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, classes and ids that hold the article, or anything but the article.
MAIN = frozenset("article main content post entry story articlebody maintext".split())
OTHER = frozenset(
    "head nav header footer aside form button select menu dialog ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer login modal navbar newsletter notice popup promo recommended related share sidebar social sponsored subscribe toolbar widget".split())

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?=[\s/>])(?:[^>"']|"[^"]*"|'[^']*')*/>|<(script|style|noscript|template|textarea|svg|iframe|object)(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""",
    re.S | re.I)
_ATTRIBUTE = re.compile(r"""([^\s=>"'/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NAMING = ("class", "id", "role")  # attributes whose words name a part of the page
_DEPTH = 8  # innermost elements of a path whose names are all read; of the others, those in MAIN and OTHER are

Block = tuple[tuple[str, ...], str, float]  # names on the path, text, share of the text in links


def blocks(page: str) -> list[Block]:
    """Leaf blocks of a page in reading order, with character references decoded.

    White space inside a block is one space. Comments, scripts, styles and
    empty blocks are left out. Unclosed and misplaced tags are tolerated.
    """
    out: list[Block] = []
    open_tags: list[tuple[str, tuple[str, ...], tuple[str, ...]]] = []  # element, its names, names in MAIN and OTHER up to it
    parts: list[str] = []
    linked = 0

    def end() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            outer = open_tags[-_DEPTH - 1][2] if len(open_tags) > _DEPTH else ()
            path = (*outer, *(name for _, names, _ in open_tags[-_DEPTH:] for name in names))
            out.append((path, text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(html.unescape(raw) if "&" in raw else raw)
            if any(tag == "a" for tag, _, _ in open_tags[-3:]):
                linked += len(parts[-1])

    at = 0
    for found in _TAG.finditer(page):
        add(page[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            end()
        elif tag == "br":
            parts.append(" ")
        if found[2]:
            place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == tag), None)
            if place is not None:
                del open_tags[place:]
        elif tag not in VOID:
            if tag not in INLINE:  # a new block ends an open paragraph, an item the item before, and the body the head
                closes = {"p", tag} if tag in ("li", "td", "th", "tr", "dt", "dd", "option") else {"p", "head"} if tag == "body" else {"p"}
                place = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] not in INLINE), None)
                if place is not None and open_tags[place][0] in closes:
                    del open_tags[place:]
            named = (m[1:] for m in _ATTRIBUTE.findall(found[4]) if m[0].lower() in _NAMING) if "=" in found[4] else ()
            names = [x for m in named for x in re.split(r"[\s_-]+", "".join(m).lower()) if x]
            held = open_tags[-1][2] if open_tags else ()
            new = [x for x in dict.fromkeys((tag, *names)) if (x in MAIN or x in OTHER) and x not in held]
            open_tags.append((tag, (tag, *names), (*held, *new) if new else held))
    add(page[at:])
    end()
    return out


SLOTS = 128
INPUTS = 2 * SLOTS + 3


def features(pages: list[list[Block]]) -> np.ndarray:
    """One row per block: hashed names of its path, hashed words, length, links and position."""
    flat = [b for page in pages for b in page]
    out = np.zeros((len(flat), INPUTS), np.float32)
    for column, texts in ((0, [" ".join(path) for path, _, _ in flat]), (SLOTS, [text for _, text, _ in flat])):
        for found in words(pa.array(texts, pa.string()), LETTERS):
            slot = (found.hash % np.uint64(SLOTS)).astype(np.int64)
            count = np.bincount(found.row * SLOTS + slot, minlength=found.n_rows * SLOTS).reshape(-1, SLOTS)
            if column:
                count = count / np.sqrt(np.maximum((count**2).sum(1, keepdims=True), 1))
            out[found.first_row : found.first_row + found.n_rows, column : column + SLOTS] = np.minimum(count, 2)
    out[:, -3] = np.log1p([len(text) for _, text, _ in flat]) / 5
    out[:, -2] = [links for _, _, links in flat]
    out[:, -1] = np.concatenate([np.zeros(0), *(np.arange(len(page)) / len(page) for page in pages)])
    return out


@dataclass
class Layer:
    """A long short-term memory; columns are input, forget and output gate and the new value."""

    read: np.ndarray  # (inputs + 1, 4h)
    state: np.ndarray  # (h, 4h)

    @classmethod
    def start(cls, rng: np.random.Generator, h: int) -> Layer:
        return cls(rng.normal(0, 0.1, (INPUTS + 1, 4 * h)).astype(np.float32), rng.normal(0, h**-0.5, (h, 4 * h)).astype(np.float32))

    def run(self, x: np.ndarray, inside: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (time, pages, h); where `inside` is 0 the state stays."""
        h = len(self.state)
        now, cell = (np.zeros((x.shape[1], h), np.float32) for _ in range(2))
        out = np.empty((*x.shape[:2], h), np.float32)
        own = x @ self.read[:-1] + self.read[-1]
        for t in range(len(x)):
            sums = own[t] + now @ self.state
            gates = 0.5 + 0.5 * np.tanh(0.5 * sums[:, : 3 * h])
            value = np.tanh(sums[:, 3 * h :])
            i, f, o = gates[:, :h], gates[:, h : 2 * h], gates[:, 2 * h :]
            new = f * cell + i * value
            bent = np.tanh(new)
            if keep is not None:
                keep.append((now, cell, i, f, o, value, bent))
            cell = np.where(inside[t], new, cell)
            now = np.where(inside[t], o * bent, now)
            out[t] = now
        return out

    def learn(self, x: np.ndarray, inside: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of `read` and `state`, by backpropagation through time."""
        d_read, d_state = np.zeros_like(self.read), np.zeros_like(self.state)
        d_now, d_cell = np.zeros_like(kept[0][0]), np.zeros_like(kept[0][0])
        for t in range(len(x) - 1, -1, -1):
            now, cell, i, f, o, value, bent = kept[t]
            d_now = d_now + d_out[t]
            on = inside[t]
            d_new = d_cell * on + d_now * on * o * (1 - bent**2)
            d_sums = np.concatenate([d_new * value * i * (1 - i), d_new * cell * f * (1 - f), d_now * on * bent * o * (1 - o), d_new * i * (1 - value**2)], 1)
            d_read[:-1] += x[t].T @ d_sums
            d_read[-1] += d_sums.sum(0)
            d_state += now.T @ d_sums
            d_now = d_now * (1 - on) + d_sums @ self.state.T
            d_cell = d_cell * (1 - on) + d_new * f
        return d_read, d_state


def _padded(values: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of consecutive pages as (time, pages, columns), and which places are filled."""
    out = np.zeros((max(sizes), len(sizes), values.shape[1]), np.float32)
    inside = np.zeros((max(sizes), len(sizes), 1), np.float32)
    at = 0
    for k, n in enumerate(sizes):
        out[:n, k], inside[:n, k] = values[at : at + n], 1
        at += n
    return out, inside


@dataclass
class BlockLabeller:
    """Reads all blocks of a page in both directions and scores each as main text."""

    ahead: Layer
    back: Layer
    out: np.ndarray  # (2h + 1)

    def scores(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """Log-odds of every block of every page."""
        result: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
        group: list[int] = []
        for place, k in enumerate(order):
            group.append(k)
            if place + 1 == len(order) or len(group) == 256 or len(group) * len(pages[order[place + 1]]) > 20_000:
                x, inside = _padded(features([pages[g] for g in group]), [len(pages[g]) for g in group])
                score = self._read(x, inside)[0]
                for column, g in enumerate(group):
                    result[g] = score[: len(pages[g]), column]
                group = []
        return result

    def _read(self, x: np.ndarray, inside: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        f = self.ahead.run(x, inside, keep and keep[0])
        b = self.back.run(x[::-1], inside[::-1], keep and keep[1])[::-1]
        both = np.concatenate([f, b], 2)
        return both @ self.out[:-1] + self.out[-1], both


def expected(path: tuple[str, ...], text: str) -> int:
    """Label of a training block by the names on its path; pages without a named article count long blocks."""
    if OTHER.intersection(path):
        return 0
    return int(bool(MAIN.intersection(path)) or len(text) > 200)


#: How other sites name the same parts of a page, and parts that a page may have besides.
RENAMED = {
    "article": (("article",), ("main",), ("div", "content"), ("div", "post"), ("section", "entry", "content"), ("div", "article")),
    "nav": (("nav",), ("div", "menu"), ("div", "navbar"), ("header",)),
    "footer": (("footer",), ("div", "footer"), ("div", "site", "footer")),
    "ad": (("ad",), ("ads",), ("sponsored",), ("banner",), ("promo",)),
}
ADDED = (("aside", "p"), ("div", "sidebar", "p"), ("section", "comments", "div", "comment", "p"), ("section", "comments", "h2"), ("div", "comments", "h3"), ("div", "comments", "ul", "li"), ("div", "cookie", "notice", "p"), ("form", "p"), ("div", "related", "ul", "li"), ("header", "div", "p"), ("div", "newsletter", "p"))


#: Blocks of an article besides paragraphs.
INNER = (("ul", "li"), ("ol", "li"), ("table", "tr", "td"), ("table", "tbody", "tr", "th"), ("dl", "dd"), ("blockquote", "p"), ("pre",), ("h2",), ("figure", "figcaption"), ("div",), ("section", "p"))


def varied(page: list[Block], rng: np.random.Generator) -> list[Block]:
    """The page as another site might build it.

    Parts are renamed or left out, paragraphs become items of lists and tables,
    texts are cut short, and the page's own texts come again in added parts around or inside
    the article.
    """
    names = {k: v[rng.integers(len(v))] for k, v in RENAMED.items()}
    rebuilt, left_out = rng.random() * 0.6, max(0.0, rng.random() - 0.5)
    out = []
    for path, text, links in page:
        main = expected(path, text)
        if not main and rng.random() < left_out:
            continue
        if main and rng.random() < rebuilt:
            if path[-1] == "p":
                path = (*path[:-1], *INNER[rng.integers(len(INNER))])
            text = " ".join(text.split()[: int(rng.choice([2, 5, 12, 1000]))])
        out.append((tuple(x for name in path for x in names.get(name, (name,))), text, links))
    for _ in range(rng.integers(0, 4)):
        part, text = ADDED[rng.integers(len(ADDED))], page[rng.integers(len(page))][1]
        at = len(out) if rng.random() < 0.5 else rng.integers(0, len(out) + 1)
        around = names["article"] if rng.random() < 0.5 else ()
        text = " ".join(text.split()[: int(rng.choice([1, 3, 9, 1000]))])
        out[at:at] = [(("html", "body", *around, *part), text, 0.0)] * int(rng.integers(1, 4))
    return out


def fit(pages: list[list[Block]], units: int = 12, steps: int = 500, seed: int = 9) -> BlockLabeller:
    """Train on pages and on variations of them, labelled by the names on the paths."""
    rng = np.random.default_rng(seed)
    model = BlockLabeller(Layer.start(rng, units), Layer.start(rng, units), rng.normal(0, 0.1, 2 * units + 1).astype(np.float32))
    pages = [page for page in pages if page]
    weights = [model.ahead.read, model.ahead.state, model.back.read, model.back.state, model.out]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if pages else 1):
        picked = [pages[k] for k in rng.integers(0, len(pages), 48)]
        picked = [page if k % 3 == 0 else varied(page, rng) for k, page in enumerate(picked)]
        starts = [int(rng.integers(0, max(1, len(page) - 80))) for page in picked]
        picked = [page[s : s + 80] for s, page in zip(starts, picked)]
        sizes = [len(page) for page in picked]
        x, inside = _padded(features(picked), sizes)
        target = _padded(np.array([[expected(path, text)] for page in picked for path, text, _ in page], np.float32), sizes)[0][:, :, 0]
        kept: tuple[list, list] = ([], [])
        score, both = model._read(x, inside, kept)
        error = (0.5 + 0.5 * np.tanh(0.5 * score) - target) * inside[:, :, 0] / inside.sum()
        spread = error[:, :, None] * model.out[:-1]
        grads = [*model.ahead.learn(x, inside, kept[0], spread[:, :, :units]), *model.back.learn(x[::-1], inside[::-1], kept[1], spread[::-1, :, units:]),
                 np.append(np.einsum("tn,tnh->h", error, both), error.sum())]
        for w, g, m, s in zip(weights, grads, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.02 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def train_block_labeller(pages: DataFrame, most: int = 400) -> BlockLabeller:
    """Fit on up to `most` pages of `pages` (page_id, html), those with the smallest hash of page_id."""
    pages = pages.where("html is not null")
    chance = min(1.0, 2 * most / max(1, pages.count()))  # so that few pages are sorted and sent, however many there are
    order = F.pmod(F.xxhash64("page_id"), F.lit(1 << 40))
    sample = pages.where(order <= int(chance * (1 << 40))).select("page_id", F.substring("html", 1, 200_000).alias("html"), order.alias("place"))
    found = sample.orderBy("place", "page_id").limit(most).collect()
    return fit([blocks(r.html) for r in found])


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The columns of `pages`, plus text: the main text of the whole `html`.

    Blocks that the network takes for the article are joined by line feeds in
    page order. A null, empty or text-free page gives an empty text, and so
    does one without an article. An existing column called text is replaced.
    """
    pages = pages.drop("text")
    shared = pages.sparkSession.sparkContext.broadcast(model)
    place = pages.columns.index("html")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, len(whole), 500):
                batch = whole.slice(k, 500)
                found = [blocks(x.as_py() or "") for x in batch.column(place)]
                texts = ["\n".join(b[1] for b, score in zip(page, scores) if score > 0) for page, scores in zip(found, shared.value.scores(found))]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return pages.mapInArrow(read, with_fields(pages, "text string"))
