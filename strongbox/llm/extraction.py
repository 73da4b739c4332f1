"""Main text of web pages by a linear-chain conditional random field over their blocks."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strongbox.llm.common import rows, with_bytes
from strongbox.llm.labelled_pages import page

#: Elements that stand inside a line of text; all others begin and end a block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr "
    # Formulas
    "math maction merror mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms mspace msqrt mstyle msub "
    "msubsup msup mtable mtd mtext mtr munder munderover semantics annotation annotation-xml".split()
)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose text is never shown.
HIDDEN = set("script style noscript template svg annotation annotation-xml iframe object canvas".split())
#: Elements that an equal one ends, up to the elements that may hold both.
SIBLINGS = {
    "p": {"div", "article", "section", "td", "li", "body"}, "li": {"ul", "ol", "menu"}, "tr": {"table"}, "td": {"tr", "table"},
    "th": {"tr", "table"}, "option": {"select"}, "dt": {"dl"}, "dd": {"dl"},
}
NAMES = re.compile("[a-z]+")


@dataclass
class Block:
    """Text of a leaf of the page, the names around it, its own element, and how much of it is link text."""

    text: str
    around: frozenset[str]
    tag: str
    linked: int


class BlockParser(HTMLParser):
    """Cuts a page into blocks; broken and missing end tags are allowed."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.around: Counter = Counter()
        self.tags: Counter = Counter()
        self.pieces: list[str] = []
        self.linked = 0

    def flush(self) -> None:
        text = " ".join("".join(self.pieces).split())
        if text:
            tag = next((t for t, _ in reversed(self.open) if t not in INLINE), "")
            self.blocks.append(Block(text, frozenset(self.around), tag, self.linked))
        self.pieces, self.linked = [], 0

    def drop(self, tag: str) -> None:
        """End the innermost element of that name and everything in it."""
        while self.open:
            name, names = self.open.pop()
            self.tags[name] -= 1
            for n in names:
                self.around[n] -= 1
                if not self.around[n]:
                    del self.around[n]
            if name == tag:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.flush()
        elif tag == "br":
            self.pieces.append(" ")
        if tag in VOID:
            return
        if self.tags[tag] and tag in SIBLINGS:
            for name, _ in reversed(self.open):
                if name == tag:
                    self.drop(tag)
                if name == tag or name in SIBLINGS[tag]:
                    break
        given = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        names = (f"<{tag}>", *{f".{n}" for n in NAMES.findall(given)})
        self.open.append((tag, names))
        self.tags[tag] += 1
        self.around.update(names)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.flush()
        if self.tags[tag]:
            self.drop(tag)

    def handle_data(self, data: str) -> None:
        if any(self.tags[h] for h in HIDDEN):
            return
        self.pieces.append(data)
        if self.tags["a"]:
            self.linked += len(data)


def blocks(html: str) -> list[Block]:
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.blocks


def features(block: Block) -> list[str]:
    """Names of ancestors and of the text's properties."""
    words = block.text.count(" ") + 1
    linked = 2 * block.linked > len(block.text)
    return [
        "",
        *block.around,
        f"in {block.tag}",
        f"{min(6, words.bit_length())} words",
        "linked" if linked else "plain",
        "ends a sentence" if block.text[-1] in ".!?:;\"'" else "ends openly",
        "rights" if "©" in block.text else "no rights",
    ]


@dataclass
class Field:
    """``weights`` has the log potentials of a feature in other and in main text, ``steps`` those of neighbours."""

    weights: dict[str, tuple[float, float]] = field(default_factory=dict)
    steps: tuple[tuple[float, float], tuple[float, float]] = ((0.0, 0.0), (0.0, 0.0))

    def decode(self, page_blocks: list[Block]) -> list[bool]:
        """The most likely labels (True: main text) by Viterbi's algorithm."""
        best, back = (0.0, 0.0), []
        for i, block in enumerate(page_blocks):
            found = [self.weights[f] for f in features(block) if f in self.weights]
            own = (math.fsum(w[0] for w in found), math.fsum(w[1] for w in found))
            if i:
                come = [max((0, 1), key=lambda a: best[a] + self.steps[a][b]) for b in (0, 1)]
                back.append(come)
                best = tuple(best[come[b]] + self.steps[come[b]][b] + own[b] for b in (0, 1))
            else:
                best = own
        labels = [int(best[1] > best[0])] if page_blocks else []
        for come in reversed(back):
            labels.append(come[labels[-1]])
        return [bool(x) for x in reversed(labels)]


def labelled(seed: int) -> tuple[list[Block], list[bool]]:
    """Blocks of a made page and their labels."""
    parser, labels = BlockParser(), []
    for html, main in page(seed):
        parser.feed(html)
        parser.flush()
        labels += [bool(main)] * (len(parser.blocks) - len(labels))
    return parser.blocks, labels


def train(pages: list[tuple[list[Block], list[bool]]], steps: int = 150, rate: float = 0.3, decay: float = 1e-3) -> Field:
    """Maximise the likelihood of whole label sequences; features of fewer than three pages are left out."""
    seen = Counter(f for page_blocks, _ in pages for f in {f for b in page_blocks for f in features(b)})
    index = {f: i for i, f in enumerate(sorted(f for f, n in seen.items() if n >= 3))}
    longest = max(len(b) for b, _ in pages)
    x = np.zeros((len(pages), longest, len(index)), np.float32)
    y = np.zeros((len(pages), longest), int)
    mask = np.zeros((len(pages), longest), bool)
    for i, (page_blocks, labels) in enumerate(pages):
        mask[i, : len(labels)] = True
        y[i, : len(labels)] = labels
        for j, block in enumerate(page_blocks):
            x[i, j, [index[f] for f in features(block) if f in index]] = 1
    truth = np.eye(2)[y] * mask[..., None]
    pairs = np.einsum("pta,ptb->ab", truth[:, :-1], truth[:, 1:])
    weights, moves = np.zeros((len(index), 2)), np.zeros((2, 2))
    past = [np.full(weights.shape, 1e-8), np.full(moves.shape, 1e-8)]
    for _ in range(steps):
        own = (x @ weights) * mask[..., None]
        ahead, behind = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + moves, axis=1) + own[:, t]
            ahead[:, t] = np.where(mask[:, t, None], step, ahead[:, t - 1])
            s = longest - 1 - t
            step = np.logaddexp.reduce(moves + (own[:, s + 1] + behind[:, s + 1])[:, None, :], axis=2)
            behind[:, s] = np.where(mask[:, s + 1, None], step, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)
        each = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        both = ahead[:, :-1, :, None] + moves + (own + behind)[:, 1:, None, :] - total[:, None, None, None]
        both = (np.exp(np.minimum(both, 0)) * mask[:, 1:, None, None]).sum(axis=(0, 1))
        slopes = [np.einsum("ptf,pta->fa", x, truth - each) / len(pages) - decay * weights, (pairs - both) / len(pages) - decay * moves]
        for value, slope, square in zip((weights, moves), slopes, past):
            square += slope * slope
            value += rate * slope / np.sqrt(square)
    return Field({f: tuple(map(float, weights[i])) for f, i in index.items()}, tuple(tuple(map(float, m)) for m in moves))


def main_text(html: str, model: Field) -> str:
    found = blocks(html)
    return "\n".join(b.text for b, main in zip(found, model.decode(found)) if main)


def extract(pages: DataFrame, key: str = "page_id", html: str = "html", model: Field | None = None) -> DataFrame:
    """``key`` and ``text``, the article's blocks joined by line ends, of every page.

    Without a ``model`` one is trained on 300 made pages. NULL and empty pages
    and pages without an article have an empty text; every row gives one row.
    """
    field_ = model or train([labelled(seed) for seed in range(300)])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in rows(batches):
            found = [main_text(t.decode("utf-8", "replace"), field_) for t in texts]
            yield pa.RecordBatch.from_arrays([keys, pa.array(found, pa.string())], schema.names)

    schema = T.StructType([T.StructField("key", pages.schema[key].dataType), T.StructField("text", T.StringType())])
    return with_bytes(pages, key, html).mapInArrow(apply, schema).withColumnRenamed("key", key)
