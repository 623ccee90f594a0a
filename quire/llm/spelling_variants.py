"""Grouping spelling variants: words that differ by one letter, found by an index of variable-length grams.

1. The gram dictionary: of all stretches of letters in the vocabulary, those that
   more than ``threshold`` stretches equal are too common to tell words apart. They are
   pruned, and only longer grams that begin with them are used.
2. Every place of a word gives one gram: the shortest one there that is not
   pruned. An edit of one letter changes only the grams that cover it, so the most
   grams that cover one letter bound how many grams such an edit can affect.
3. Two near words thus share a gram among the rarest of each, one more than
   the bound of that word. Words are listed under these grams; the lists are merged and
   each pair in a list is verified letter by letter.

Words meet in classes of length: class m compares words of m letters with each
other and with those of m + 1. Grams of a class have less than m letters, marks
for begin and end included, so an edit always leaves one gram as it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.common import stored
from quire.llm.text_arrays import LOWER, Chunk, SpanHasher, chunks, mix

SHORTEST = 6  # letters of a word
LEAST = 5  # occurrences of a word
LEADS = 5  # times as often as a word must the word occur that is taken for its right form
GRAM = 3  # letters of the shortest grams
COMMON = 100  # equal stretches that a gram may have at least
PRUNED_GRAMS = 1_000_000  # the pruned grams, of 8 bytes each, never number more
WORDS_TOGETHER = 20_000
PAIRS_TOGETHER = 1_000_000
BUCKET_ROWS = 250_000
TASK_LETTERS = 500_000

CHUNK_BYTES = 2 << 20

_MARKS = np.full(256, ord(" "), np.uint8)
_MARKS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = ord("a")

FACTOR = 0x9E3779B97F4A7C15
LISTED = "bucket int, class int, gram long, word string, n long"
NEAR = "word string, other string, other_n long"


def letter_runs(chunk: Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of Latin letters up to U+00FF, and where each document's runs start in these."""
    marked = _MARKS[chunk.data]
    two = np.flatnonzero(chunk.data == 0xC3)  # U+00C0 to U+00FF are this byte and the one after it
    marked[two] = marked[two + 1] = ord("a")
    return Chunk(marked, chunk.starts, chunk.first).words()


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of UTF-8 bytes."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    taken = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(taken))


def vocabulary(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n): the words of at least ``shortest`` letters that occur ``least`` times in all texts together.

    A word is a whole run of Latin letters up to U+00FF; only A to Z are lower-cased. Null texts have no words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], CHUNK_BYTES):
                starts, ends, _ = letter_runs(chunk)
                data = LOWER[chunk.data]
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # bytes that begin a letter
                long = letters[ends] - letters[starts] >= shortest
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([_strings(data, starts[first], ends[first]), pa.array(n)], names=["word", "n"])

    counted = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def gram_lengths(longest: int) -> list[int]:
    """Lengths that grams may have: each up to 8, then half as long again each time."""
    lengths = [GRAM]
    while (new := max(lengths[-1] + 1, lengths[-1] * 3 // 2 if lengths[-1] >= 8 else 0)) <= longest:
        lengths.append(new)
    return lengths


def _letters(words: list[str], length: int) -> np.ndarray:
    """One row of code points for each word; all have ``length`` letters."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


class Spans:
    """Hashes of stretches of words of one length, with a mark before and after each word."""

    def __init__(self, words: list[str], length: int):
        marked = np.full((len(words), length + 2), 1, np.uint64)
        marked[:, 1:-1] = _letters(words, length)
        marked[:, -1] = 2
        self.length = length + 2
        self._sums = np.zeros((len(words), self.length + 1), np.uint64)
        np.cumsum(mix(marked) * _powers(FACTOR, self.length), axis=1, out=self._sums[:, 1:])
        self._align = _powers(pow(FACTOR, -1, 1 << 64), self.length)

    def __call__(self, size: int) -> np.ndarray:
        """A column for each stretch of ``size`` letters; those that would reach beyond the end mark end there."""
        starts = np.arange(self.length - GRAM + 1)
        ends = np.minimum(starts + size, self.length)
        return mix((self._sums[:, ends] - self._sums[:, starts]) * self._align[starts] + (ends - starts).astype(np.uint64))


def _powers(factor: int, count: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, factor, np.uint64)), dtype=np.uint64)


def by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str], np.ndarray]]:
    """The words of each length in a batch, and their rows; few enough at a time that their stretches fit in memory."""
    words = batch["word"].to_pylist()
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths):
        rows, together = np.flatnonzero(lengths == length), max(1, WORDS_TOGETHER * 10 // int(length))
        for first in range(0, len(rows), together):
            some = rows[first : first + together]
            yield int(length), [words[i] for i in some], some


def pruned_grams(words: DataFrame) -> np.ndarray:
    """Hashes of the grams that are too common, in ascending order.

    ``threshold`` is COMMON, or what it takes to have at most PRUNED_GRAMS of them, however large the vocabulary.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, _ in by_length(batch):
                spans = Spans(some, length)
                for size in gram_lengths(length):
                    grams, counts = np.unique(spans(size)[:, : max(1, length + 3 - size)], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], names=["gram", "n"])

    counted = stored(words.select("word").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
                     .where(F.col("n") > COMMON), "gram-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    threshold = max(COMMON, math.ceil(total / PRUNED_GRAMS))
    common = counted.where(F.col("n") > threshold).select("gram").toArrow()["gram"].to_numpy()
    return np.sort(common.astype(np.int64).view(np.uint64))


def signatures(words: list[str], length: int, longest: int, pruned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word, gram) for the grams under which to list words of one length, as rows of ``words`` and hashes."""
    spans = Spans(words, length)
    grams = spans(GRAM)
    places = grams.shape[1]
    starts = np.arange(places)
    ends = np.broadcast_to(starts + GRAM, grams.shape).copy()
    common = _contained(grams, pruned)
    for size in gram_lengths(longest)[1:]:
        common &= ends < spans.length
        if not common.any():
            break
        grams = np.where(common, spans(size), grams)
        ends = np.where(common, np.minimum(starts + size, spans.length), ends)
        common &= _contained(grams, pruned)
    covering = np.zeros((len(words), spans.length + 1), np.int32)
    covering[:, :places] += 1
    np.subtract.at(covering, (np.arange(len(words))[:, None], ends), 1)
    affected = np.cumsum(covering, axis=1).max(axis=1)
    # Rare grams first: those that are not pruned, the longest of them first; equal grams stand in equal order everywhere.
    size = (ends - starts).astype(np.uint64)
    order = np.lexsort((grams, np.uint64(1 << 32) - size, _contained(grams, pruned)), axis=1)
    rank = np.arange(places) <= affected[:, None]
    row = np.broadcast_to(np.arange(len(words))[:, None], grams.shape)[rank]
    return row, np.take_along_axis(grams, order, 1)[rank]


def _contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    if not len(among):
        return np.zeros(values.shape, bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def pairs(lists: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with equal values in the sorted array ``lists``, some at a time."""
    ends = np.searchsorted(lists, lists, "right")
    after = ends - np.arange(len(lists)) - 1
    total = np.concatenate([[0], np.cumsum(after)])
    first = 0
    while first < len(lists):
        last = max(first + 1, int(np.searchsorted(total, total[first] + PAIRS_TOGETHER, "right")) - 1)
        count = after[first:last]
        one = np.repeat(np.arange(first, last), count)
        yield one, one + 1 + np.arange(len(one)) - np.repeat(total[first:last] - total[first], count)
        first = last


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by one edit; those of ``b`` are as long as those of ``a``, or longer by one."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_before = np.cumprod(a == b[:, :-1], axis=1, dtype=np.int32).sum(axis=1)
    same_after = np.cumprod((a == b[:, 1:])[:, ::-1], axis=1, dtype=np.int32).sum(axis=1)
    return same_before + same_after >= a.shape[1]


def _letter_sets(letters: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(np.uint64(1) << (letters.astype(np.uint64) & np.uint64(63)), axis=1)


def near_pairs(words: list[str], grams: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of near words among those listed under equal grams, each pair once for every gram that they share.

    ``words`` have ``length`` letters or one more, and at least one of each pair has ``length``.
    """
    longer = np.array([len(w) for w in words]) > length
    order = np.lexsort((longer, grams))
    longer, grams = longer[order], grams[order]
    place = np.where(longer, np.cumsum(longer), np.cumsum(~longer)) - 1
    letters = [_letters([words[i] for i in order[longer == x]], length + x) for x in (False, True)]
    sets = np.zeros(len(words), np.uint64)
    for x in (False, True):
        sets[longer == x] = _letter_sets(letters[x])
    for a, b in pairs(grams):
        likely = ~longer[a] & (np.bitwise_count(sets[a] ^ sets[b]) <= 2)
        a, b = a[likely], b[likely]
        for x in (False, True):
            one, other = a[longer[b] == x], b[longer[b] == x]
            near = one_edit_apart(letters[0][place[one]], letters[x][place[other]])
            yield order[one[near]], order[other[near]]


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n): every two words of (word, n) that one inserted, deleted or replaced letter turns into each other."""
    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    words = words.repartition(math.ceil((letters + 1) / TASK_LETTERS))  # little to read, much to compute
    pruned = pruned_grams(words)
    buckets = math.ceil((2 * letters + 1) / BUCKET_ROWS)

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, some, rows in by_length(batch):
                for shorter in (length - 1, length):
                    row, grams = signatures(some, length, max(GRAM, shorter - 1), pruned)
                    bucket = mix(grams + np.uint64(shorter)) % np.uint64(buckets)
                    own = batch.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.astype(np.int32)), pa.array(np.full(len(row), shorter, np.int32)),
                         pa.array(grams.view(np.int64)), own["word"], own["n"]],
                        names=["bucket", "class", "gram", "word", "n"])

    def merge_lists(bucket: pa.Table) -> pa.Table:
        classes, found = bucket["class"].to_numpy(), []
        for length in np.unique(classes):
            own = bucket.filter(pa.array(classes == length))
            words = own["word"].combine_chunks()
            known = words.dictionary_encode()
            code, count = known.indices.to_numpy().astype(np.int64), len(known.dictionary)
            near = [np.unique(code[a] * count + code[b]) for a, b in
                    near_pairs(words.to_pylist(), own["gram"].to_numpy(), int(length))]
            near = np.unique(np.concatenate(near or [np.zeros(0, np.int64)]))
            n = np.zeros(count, np.int64)
            n[code] = own["n"].to_numpy()
            for a, b in ((near // count, near % count), (near % count, near // count)):
                found.append(pa.table({"word": known.dictionary.take(pa.array(a)), "other": known.dictionary.take(pa.array(b)),
                                       "other_n": n[b]}))
        return pa.concat_tables(found)

    listed = words.select("word", "n").mapInArrow(list_words, LISTED)
    return listed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(merge_lists, NEAR).distinct()


def group_variants(words: DataFrame, leads: int = LEADS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a vocabulary of (word, n).

    ``form`` is the near word with the largest n (ties: the first in code-point order), if it occurs at least ``leads``
    times as often, else null. ``root`` follows the forms to the last one. Words of less than SHORTEST letters, null words
    and words without a count are left out, as are other columns; of rows with equal words the largest n is used. An empty
    vocabulary gives an empty result.
    """
    words = stored(words.where((F.length("word") >= SHORTEST) & F.col("n").isNotNull())
                   .groupBy("word").agg(F.max("n").cast("long").alias("n")), "vocabulary")
    best = F.min_by("other", F.struct(-F.col("other_n"), "other"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("form"),
                                                 F.max("other_n").alias("form_n"))
    known = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                                                    "form", "form_n")
    right = F.col("form_n") >= leads * F.col("n")
    known = stored(known.withColumns({"form": F.when(right, F.col("form")), "form_n": F.when(right, F.col("form_n"))}),
                   "spelling-forms")
    # Each form occurs ``leads`` times as often as the one before it, so that a few doublings reach the end of every chain.
    most = known.agg(F.max("n")).first()[0] or 1
    steps = max(0, math.ceil(math.log2(1 + math.log(most, leads))))
    forms = known.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps):
        ahead = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = stored(forms.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return (known.join(forms, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
