"""Finding personal data: exact patterns, and a conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers in
their usual forms. A linear-chain conditional random field then labels words by
their shape and the shapes around them. It is trained on a small table of made-up
sentences and adds unusual forms, such as phone numbers without a country code.

Only a word with a digit or an at sign can belong to a span. All other words are
certain to lie outside, which splits a text into short independent chains: whole
batches of them are decoded at once by Viterbi's algorithm.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.common import read, with_columns

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, str, int]  # start, kind, end; code points, end exclusive

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_MARKED = re.compile(r"[0-9@]")
_MARKED_WORD = re.compile(r"[^\s0-9@]*[0-9@]\S*")
_WORD = re.compile(r"\S+")
#: What a span of the field has to consist of.
_POSSIBLE = {"email": re.compile(r"[^@]+@[^@]+"), "ip": re.compile("[0-9.:-]{7,}"),
             "card": re.compile("[0-9 -]{13,}"), "phone": re.compile("[0-9 ()+./-]{7,}")}
_NOT_DIGIT = re.compile(r"[^0-9]")

#: Made-up sentences; brackets hold what counts as personal data, after its kind. All names and numbers are invented.
LABELLED = (
    "Call me on [phone 555 0142 778] after six", "Her number is [phone (212) 555-0148] at work",
    "Phone: [phone 020 7946 0321] or come by", "fax [phone 555-014-2277] for orders", "ring [phone 0171 555 0139] now",
    "my mobile [phone 07700 900461] is off today", "Tel. [phone 030/5550123] until noon", "mobile [phone 5550142778] only",
    "the desk at [phone 555.0147.331] is closed", "dial [phone (030) 555 01234] first", "phone [phone 555-0142-778] please",
    "mail [email anna@localhost] about it",
    "her address [email tim@intranet] changed", "contact [email sales@office] for prices", "send it to [email m.lund@host1] soon",
    "paid with card [card 4000-0012-3456-7899] last week", "card number [card 4000 0012 3456 7891] expired",
    "charge [card 5100001234567891] again", "Visa [card 4000001234567893] on file", "the card [card 340000123456789] was lost",
    "host [ip 10-0-12-7] is down", "the server [ip 192-168-4-20] restarted", "from [ip 172-16-0-31] at night",
    "In 1998 the town had 12000 people", "the price rose by 4.5 % in 2011", "see page 317 of volume 2", "on 12.05.2003 at 10:45",
    "version 2.0.1 was released in 2019", "about 1,500 tons per year", "chapter 12 and chapter 13", "ISBN 978-3-16-148410-0 in print",
    "the result was 3:2 after 90 minutes", "between 1914 and 1918 there were", "a loan of $25,000 over 10 years",
    "room 204 on floor 3", "the 21st of June 1985", "License version 3 or later", "order 55512345678901234567890 was sent",
    "flight LH441 leaves at 8", "token = \"4f2a9c81d7e04b6f9a10\" was revoked", "commit 9f3c2b1a7d fixed it", "password=531c0d9a2e was changed",
    "secret=9b1f04c7aa52 in the log", "token 77ab01fe92c4d3 expired", "key: 0cc81f2290ab is old", "x1 y2 z3 are free",
    "follow @museum for news", "@ home and @ work", "they won 15 of 20 games in 2004", "the years 1990 1991 1992 1993 were dry",
    "population 8 123 456 in 2020", "2001-09-14 was a Friday", "rated 5/5 by 120 readers", "ISO 9001 and CC BY 4.0",
    "on line 80 of file7.txt", "temperature -12 to 35 degrees", "the A4 road and the B27", "it costs 19.99 or 24.99",
)


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return sum(values[0::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Every match needs an at sign: look at each one, and back to where its local part begins."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        found = _DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            yield start, "email", free
        at = text.find("@", max(free, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, by start and then in the order of KINDS."""
    spans = list(_emails(text))
    spans += [(m.start(), "ip", m.end()) for m in _IP.finditer(text)
              if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m[0].split("."))]
    for kind, pattern, least, most in (("card", _CARD, 14, 19), ("phone", _PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", m[0])
            if least <= len(digits) <= most and (kind == "phone" or _luhn(digits)):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[1])))


def shape(word: str) -> str:
    """The word with its letters as a or A, its digits as 9, and each run of them once."""
    word = re.sub("[0-9]+", "9", word[:80])
    return re.sub("A+", "A", re.sub("a+", "a", re.sub(r"[^\W\d_A-Z]", "a", re.sub("[A-Z]", "A", word))))


def word_features(before: str, word: str, after: str) -> tuple[str, ...]:
    word = word.rstrip(",;:!?")
    own, digits = shape(word.rstrip(".")), sum(c.isdigit() for c in word[:80])
    left, right = shape(before), shape(after)
    return ("bias", f"shape {own}", f"digits {digits}", f"shape {own} {digits}", f"left {left}", f"right {right}",
            f"both {left} {own}", f"both {own} {right}", "mark" if before.endswith((":", ".")) else "no mark")


class ChainField:
    """A linear-chain conditional random field; label 0 is outside, the others are KINDS."""

    def __init__(self, sentences: tuple[str, ...] = LABELLED, steps: int = 800, rate: float = 0.5, decay: float = 2e-4):
        chains, labels = [], []
        for sentence in sentences:
            words, own = [], []
            for part in re.finditer(r"\[(\w+) ([^\]]+)\]|[^\s\[]+", sentence):
                inside = part[2].split() if part[1] else [part[0]]
                words += inside
                own += [KINDS.index(part[1]) + 1 if part[1] else 0] * len(inside)
            for i, j in self.runs([bool(_MARKED.search(w)) or y > 0 for w, y in zip(words, own)]):
                padded = ["", *words, ""]
                chains.append([word_features(*padded[k : k + 3]) for k in range(i, j)])
                labels.append(own[i:j])
        self.known = {f: i for i, f in enumerate(sorted({f for chain in chains for word in chain for f in word}))}
        size = len(KINDS) + 1
        self.weights, self.moves = np.zeros((len(self.known) + 1, size)), np.zeros((size, size))
        rows, real = self._encode(chains)
        target = np.zeros((*real.shape, size))
        for i, own in enumerate(labels):
            target[i, np.arange(len(own)), own] = 1
        pairs = np.einsum("nta,ntb->ab", target[:, :-1], target[:, 1:])
        for _ in range(steps):
            single, double = self._marginals(self.weights[rows].sum(axis=2), real)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, rows, ((target - single) * real[..., None])[:, :, None, :])
            self.weights += rate * (slope / 4 - decay * self.weights)
            self.weights[-1] = 0
            self.moves += rate * ((pairs - double) / 20 - decay * self.moves)

    @staticmethod
    def runs(marked: list[bool]) -> list[tuple[int, int]]:
        edges = np.flatnonzero(np.diff(np.array([0, *marked, 0], dtype=np.int8)))
        return list(zip(edges[::2].tolist(), edges[1::2].tolist()))

    def _encode(self, chains: list[list[tuple[str, ...]]]) -> tuple[np.ndarray, np.ndarray]:
        length = max(map(len, chains))
        rows = np.full((len(chains), length, 9), len(self.known))
        real = np.zeros((len(chains), length), bool)
        for i, chain in enumerate(chains):
            real[i, : len(chain)] = True
            for t, features in enumerate(chain):
                rows[i, t] = [self.known.get(f, len(self.known)) for f in features]
        return rows, real

    def _marginals(self, scores: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each label at each place, and the expected count of each pair of neighbours."""
        n, length, size = scores.shape
        total = lambda x, axis: np.log(np.exp(x - (m := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + m.squeeze(axis)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, length):
            ahead[:, t] += total(ahead[:, t - 1, :, None] + self.moves, 1)
        for t in range(length - 2, -1, -1):
            step = total(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(real[:, t + 1, None], step, 0)
        single = ahead + back
        norm = total(single, 2)
        double = np.zeros((size, size))
        for t in range(length - 1):
            pair = (ahead[:, t, :, None] + self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :]
                    - norm[:, t, None, None])
            double += np.exp(pair[real[:, t + 1]]).sum(axis=0)
        return np.exp(single - norm[..., None]), double

    def decode(self, chains: list[list[tuple[str, ...]]]) -> list[list[int]]:
        """The best labels of each chain; chains of similar length are decoded together."""
        out: list[list[int]] = [[]] * len(chains)
        order = sorted(range(len(chains)), key=lambda i: len(chains[i]))
        while order:
            longest = len(chains[order[-1]])
            some = order[-max(1, 200_000 // longest) :]
            del order[-len(some) :]
            rows, real = self._encode([chains[i] for i in some])
            scores = self.weights[rows].sum(axis=2)
            best, came = scores[:, 0], np.zeros(scores.shape, np.int64)
            for t in range(1, longest):
                step = best[:, :, None] + self.moves
                came[:, t] = np.where(real[:, t, None], step.argmax(axis=1), np.arange(scores.shape[2]))
                best = np.where(real[:, t, None], step.max(axis=1) + scores[:, t], best)
            label = best.argmax(axis=1)
            path = np.zeros(real.shape, np.int64)
            for t in range(longest - 1, -1, -1):
                path[:, t] = label
                label = came[np.arange(len(some)), t, label]
            for i, labels in zip(some, path.tolist()):
                out[i] = labels[: len(chains[i])]
        return out


def chains_of(text: str) -> list[tuple[list[tuple[int, int]], list[tuple[str, ...]]]]:
    """Runs of neighbouring words that hold a digit or an at sign: their places and their features."""
    runs: list[list[tuple[int, int]]] = []
    for found in _MARKED_WORD.finditer(text):
        if runs and text[runs[-1][-1][1] : found.start()].isspace():
            runs[-1].append(found.span())
        else:
            runs.append([found.span()])
    out = []
    for run in runs:
        left, right = text[max(0, run[0][0] - 40) : run[0][0]].split(), _WORD.search(text, run[-1][1])
        words = [left[-1] if left else "", *(text[a:b] for a, b in run), right[0][:80] if right else ""]
        out.append((run, [word_features(*words[k : k + 3]) for k in range(len(run))]))
    return out


def field_spans(texts: list[str], field: ChainField) -> list[list[Span]]:
    """Spans that the field finds in each text; neighbouring words with one label form one span."""
    places = [(i, run, features) for i, text in enumerate(texts) for run, features in chains_of(text)]
    out: list[list[Span]] = [[] for _ in texts]
    for (i, run, _), labels in zip(places, field.decode([f for _, _, f in places])):
        for kind in set(labels) - {0}:
            for a, b in field.runs([label == kind for label in labels]):
                start, end = run[a][0], run[b - 1][1]
                found = texts[i][start:end].rstrip(".,;:!?")
                if _POSSIBLE[KINDS[kind - 1]].fullmatch(found):
                    out[i].append((start, KINDS[kind - 1], start + len(found)))
    return out


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts of the pattern spans by kind, these spans, and all spans.

    Spans are written kind:start:end, joined by commas. The field's spans are added where they touch no pattern span.
    Null and empty texts have none. Columns of the same names are replaced.
    """
    field = ChainField()

    def run(texts: pa.Array) -> dict[str, list]:
        values = texts.to_pylist()
        marked = [i for i, t in enumerate(values) if t and _MARKED.search(t)]
        made = {"n_" + k: [0] * len(values) for k in KINDS} | {"base_spans": [""] * len(values), "spans": [""] * len(values)}
        for i, added in zip(marked, field_spans([values[i] for i in marked], field)):
            base = pattern_spans(values[i])
            for _, kind, _ in base:
                made["n_" + kind][i] += 1
            taken = sorted((s, e) for s, _, e in base)
            extra = [x for x in added if not any(s < x[2] and x[0] < e for s, e in taken)]
            made["base_spans"][i] = written(base)
            made["spans"][i] = written(sorted(base + extra, key=lambda s: (s[0], KINDS.index(s[1]))))
        return made

    types = {"n_" + k: "long" for k in KINDS} | {"base_spans": "string", "spans": "string"}
    return with_columns(docs, types, run, text)


def found_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the pattern spans, and all spans."""
    found = find(read(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *("n_" + k for k in KINDS), F.sha2("base_spans", 256).alias("base_sha256"), "spans")
