"""Extracts the main text of web pages with a conditional random field.

A page is read as its leaf blocks: runs of text without a block element inside. Each block
is main text or not. The evidence is its ancestors (elements, and the words of their classes
and ids) and its text (length, links, punctuation); a linear chain ties neighbours together,
more strongly if they stand in the same element.
The weights are learned from labelled pages by maximum likelihood, and the most likely
labelling of a page is found by the Viterbi algorithm.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from harborline.llm.workers import ship, slices

_BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form frameset h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li main menu nav ol optgroup
option p pre section select summary table tbody td textarea tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text no reader sees on the page.
_HIDDEN = frozenset("head title script style template noscript iframe object svg math datalist".split())
#: An element that starts ends the open ones named here, up to the nearest container.
_ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
         "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
         "option": ({"option"}, {"select", "datalist"})}
_NAME = re.compile(r"[A-Z]?[a-z]+")
_CLOSING = frozenset(".!?…:;\"”»。！？")


@dataclass(frozen=True)
class _Element:
    tag: str
    hidden: bool
    linked: bool
    evidence: frozenset[str]
    block: object = None  # stands for the innermost block element, and for the one around it
    around: object = None


class Blocks(HTMLParser):
    """Reads a page into ``found``: (text, evidence, whether it has the element around it in common
    with the block before) for each leaf block, in page order.

    White space in a text is one space, character references are decoded. Only evidence in
    ``known`` is kept, if given, so what an element holds does not grow with the depth of a page.
    """

    def __init__(self, html: str, known: frozenset[str] | None = None) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[str, list[str], bool]] = []
        self._last: object = None
        self._known = known
        self._open = [_Element("", False, False, frozenset())]
        self._count: Counter[str] = Counter()
        self._text: list[str] = []
        self._in_links = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            element = self._open[-1]
            self.found.append((text, [*element.evidence, *_evidence(text, self._in_links)], element.around is self._last))
            self._last = element.around
        self._text, self._in_links = [], 0

    def _end(self, tags: set[str], within: set[str] | frozenset[str]) -> None:
        """Close the innermost open element of ``tags``, if it is inside the nearest one of ``within``."""
        if not any(self._count[t] for t in tags):
            return
        for i in range(len(self._open) - 1, 0, -1):
            tag = self._open[i].tag
            if tag in tags:
                for element in self._open[i:]:
                    self._count[element.tag] -= 1
                del self._open[i:]
                return
            if tag in within:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self._flush()
            self._end({"p"}, _BLOCKS)
        if tag == "body":
            self._end({"head"}, frozenset())
        if tag in _ENDS:
            self._end(*_ENDS[tag])
        if tag == "br":
            self._text.append(" ")
        if tag in _VOID:
            return
        above = self._open[-1]
        own = {f"in {tag}"}
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                own.update(f"named {w.lower().removesuffix('s')}" for w in _NAME.findall(value))
        if self._known is not None:
            own &= self._known
        evidence = above.evidence if own <= above.evidence else above.evidence | own
        block, around = (object(), above.block) if tag in _BLOCKS else (above.block, above.around)
        self._open.append(_Element(tag, above.hidden or tag in _HIDDEN, above.linked or tag == "a", evidence, block, around))
        self._count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # browsers ignore the slash

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._flush()
        # An inline element does not end beyond the block it stands in.
        self._end({tag}, frozenset() if tag in _BLOCKS or tag in _HIDDEN else _BLOCKS)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            self._text.append(data)
            if element.linked:
                self._in_links += len(data.strip())


def _evidence(text: str, in_links: int) -> Iterator[str]:
    words = text.count(" ") + 1
    yield f"words {min(words.bit_length(), 8)}"
    yield f"links {min(4, round(4 * in_links / len(text)))}"
    yield "closed" if text[-1] in _CLOSING else "open"
    if words > 3:
        yield f"commas {min(3, text.count(','))}"
    if "©" in text:
        yield "copyright"


@dataclass(frozen=True)
class Model:
    """Weights of a chain with the labels 0 (other) and 1 (main text).

    ``steps`` has those of each pair of labels, for neighbours in different elements and in the same.
    """

    weights: dict[str, float]
    steps: list[list[list[float]]]

    def label(self, blocks: Sequence[tuple[str, Sequence[str], bool]]) -> list[bool]:
        """The most likely labels of a page's blocks."""
        weight = self.weights.get
        other = main = 0.0
        came = []
        for i, (_, features, joined) in enumerate(blocks):
            own = sum([weight(f, 0.0) for f in features])
            if i:
                (stay, begin), (stop, go_on) = self.steps[joined]
                from_main = (main + stop > other + stay, main + go_on > other + begin)
                came.append(from_main)
                other, main = max(other + stay, main + stop), max(other + begin, main + go_on)
            main += own
        labels = [main > other]
        for from_main in reversed(came):
            labels.append(from_main[labels[-1]])
        return labels[::-1] if blocks else []

    def extract(self, html: str) -> str:
        """The main text of a page, one line for each of its blocks."""
        found = Blocks(html, frozenset(self.weights)).found
        return "\n".join([text for (text, *_), main in zip(found, self.label(found), strict=True) if main])


def fit(pages: Sequence[tuple[str, str]], rounds: int = 300, prior: float = 0.001, least: int = 5) -> Model:
    """Learn from labelled pages: pairs (html, main text with one line for each block).

    Meant for a bounded sample of some thousand pages at most, which is held in memory.
    Evidence that stands in fewer than ``least`` blocks is left out; ``prior`` pulls weights towards zero.
    """
    read = [(Blocks(html).found, set(text.split("\n"))) for html, text in pages]
    read = [(found, lines) for found, lines in read if found]
    counts = Counter(f for found, _ in read for _, evidence, _ in found for f in evidence)
    number = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= least))}
    longest = max(len(found) for found, _ in read)
    truth = np.full((longest, len(read)), -1)
    joined = np.zeros((longest, len(read)), int)
    cells, features = [], []
    for p, (found, lines) in enumerate(read):
        for t, (text, evidence, same) in enumerate(found):
            truth[t, p], joined[t, p] = text in lines, same
            mine = [number[f] for f in evidence if f in number]
            features += mine
            cells += [t * len(read) + p] * len(mine)
    cells, features = np.array(cells), np.array(features)
    there = truth >= 0
    seen = np.zeros((2, 2, 2))
    np.add.at(seen, tuple(x[there[1:]] for x in (joined[1:], truth[:-1], truth[1:])), 1)
    weights = np.zeros(len(number) + 8)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for n in range(1, rounds + 1):
        own = np.bincount(cells, weights[features], minlength=truth.size).reshape(truth.shape)
        main, steps = _expected(own, there, joined, weights[-8:].reshape(2, 2, 2))
        slope = np.bincount(features, ((truth == 1) - main).ravel()[cells], minlength=len(number))
        slope = np.concatenate([slope, (seen - steps).ravel()]) / len(read) - prior * weights / np.sqrt(len(read))
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights += 0.1 * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-8)
    return Model({f: float(weights[i]) for f, i in number.items()}, weights[-8:].reshape(2, 2, 2).tolist())


def _expected(own: np.ndarray, there: np.ndarray, joined: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each block the probability of main text, and the expected number of each step, by forward and backward sums.

    Rows are places in a page, columns pages; shorter pages end earlier.
    """
    score = np.stack([np.zeros_like(own), own], axis=2)
    ahead, behind = np.zeros_like(score), np.zeros_like(score)
    ahead[0] = score[0]
    step = steps[joined]
    for t in range(1, len(own)):
        moved = np.logaddexp(ahead[t - 1, :, :1] + step[t, :, 0], ahead[t - 1, :, 1:] + step[t, :, 1]) + score[t]
        ahead[t] = np.where(there[t, :, None], moved, ahead[t - 1])
    for t in range(len(own) - 2, -1, -1):
        after = behind[t + 1] + score[t + 1]
        moved = np.logaddexp(after[:, :1] + step[t + 1, :, :, 0], after[:, 1:] + step[t + 1, :, :, 1])
        behind[t] = np.where(there[t + 1, :, None], moved, 0)
    total = np.logaddexp(ahead[-1, :, 0], ahead[-1, :, 1])
    main = np.where(there, np.exp(ahead[:, :, 1] + behind[:, :, 1] - total), 0)
    expected = np.empty((2, 2, 2))
    for i in (0, 1):
        for j in (0, 1):
            chance = np.exp(ahead[:-1, :, i] + step[1:, :, i, j] + score[1:, :, j] + behind[1:, :, j] - total)
            expected[:, i, j] = np.bincount(joined[1:][there[1:]], chance[there[1:]], minlength=2)
    return main, expected


def extractor(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function from a page's HTML to its main text.

    Null and empty pages, and pages without main text, give an empty text.
    """
    ship(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        for pages in batches:
            yield pa.array([model.extract(html) for part in slices(pages) for html in part], pa.string())

    return extract
