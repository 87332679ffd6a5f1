"""Phrases of two to five words that occur together far more often than their parts would by chance.

Words are told apart by a 64-bit hash of language and word, so all languages
are worked off at once and texts are tokenised twice only.

1. Word counts; what is too rare can't be part of a frequent phrase.
2. Candidates, length by length: a phrase counts only where both phrases that
   are one word shorter are frequent.  Which these are is told by a bitmap of
   fixed size, which may let too many through but never too few.
3. Candidates go into double-array tries of bounded size.  A task moves all
   positions of its texts through a trie at once, word by word, and counts the
   states reached; the sums over all tasks are the exact counts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlens.llm.storage import stored
from freightlens.llm.texts import slices
from freightlens.sources.tables import read_table

MIN_COUNT = 100
MAX_WORDS = 5
TOP_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"

# Separators of pieces become a byte that no UTF-8 text holds; A-Z become a-z.
_PIECE_END = b"\xff"
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(65, 91))
_PLAIN = bytes.maketrans(_LETTERS + _SEPARATORS, _LETTERS.lower() + _PIECE_END * len(_SEPARATORS))

BITS = 1 << 26
# Distinct words that a task counts, or frequent ones that it remembers, before it starts afresh.
WORDS_AT_ONCE = 200_000
# Words that a task works on at once, and phrases whose counts it holds before it sends them.
POSITIONS_AT_ONCE = 1_000_000
# Ranges of 32-bit numbers that are added up together have two to this power.
RANGE_BITS = 22
SPREAD = 2654435769
# Numbers of frequent phrases that a task remembers; more of them take further passes over the stored words.
NUMBERS_AT_ONCE = 4_000_000
# Candidates in one trie; each further trie is one more pass over the stored words.
TRIE_PHRASES = 1_000_000
# A longer candidate as frequent as a phrase inside it, in percent, makes that phrase redundant.
COVERED_PERCENT = 100


def words_of(text: str) -> list[bytes]:
    """The words of a text, with ``_PIECE_END`` between pieces."""
    return text.encode().translate(_PLAIN).replace(_PIECE_END, b" \xff ").split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str]]:
    for batch in batches:
        for at, texts in slices(batch.column(1)):
            yield from zip(batch.column(0).slice(at, len(texts)).to_pylist(), (t or "" for t in texts))


def word_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``word``, ``n`` of frequent words; the row without a word has the number of all words of a language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                total = found.total() - found.pop(_PIECE_END, 0)
                words = pa.array([None, *found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(words)), words, pa.array([total, *found.values()], pa.int64())], ["lang", "word", "n"]
                )
            counts.clear()

        counts: dict[str, Counter] = defaultdict(Counter)
        for lang, text in _texts(batches):
            counts[lang].update(words_of(text))
            if sum(map(len, counts.values())) > WORDS_AT_ONCE:
                yield from rows()
        yield from rows()

    sums = docs.mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return sums.where(F.col("word").isNull() | (F.col("n") >= min_count))


def bitmap(ids: DataFrame) -> np.ndarray:
    """A bit for every value of ``id``; at most BITS bits reach the driver, however many ids there are."""
    bit = F.col("id").bitwiseAND(F.lit(BITS - 1))
    parts = ids.select(F.shiftright(bit, 6).cast("int").alias("part"), F.expr("shiftleft(1L, cast(id & 63 AS int))").alias("bits"))
    found = parts.groupBy("part").agg(F.bit_or("bits").alias("bits")).toPandas()
    bits = np.zeros(BITS >> 6, "uint64")
    bits[found["part"].to_numpy("int64")] = found["bits"].to_numpy("int64").view("uint64")
    return bits


def among(bits: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """True where an id may be in the bitmap."""
    found = bits[(ids & np.uint64(BITS - 1)) >> np.uint64(6)]
    return (found >> (ids & np.uint64(63)) & np.uint64(1)).astype(bool)


def hashed_words(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Every text as its word hashes; 0 stands for the end of a piece and for rare words."""
    known = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        class Hashes(dict):
            def __init__(self, lang: str):
                super().__init__({_PIECE_END: 0})
                self.seed = xxh64_intdigest(lang.encode(), 42)

            def __missing__(self, word: bytes) -> int:
                code = xxh64_intdigest(word, self.seed)
                if not int(bits[code % BITS >> 6]) >> code % 64 & 1:
                    return 0
                if len(self) * len(hashes) >= WORDS_AT_ONCE:
                    self.clear()
                    self[_PIECE_END] = 0
                self[word] = code
                return code

        bits, hashes = known.value, {}

        def rows(texts: list[np.ndarray]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([t.tobytes() for t in texts], pa.binary())], ["codes"])

        held, size = [], 0
        for lang, text in _texts(batches):
            if lang not in hashes:
                hashes[lang] = Hashes(lang)
            words = words_of(text)
            codes = np.fromiter(chain(map(hashes[lang].__getitem__, words), [0]), "uint64", len(words) + 1)
            # Of several zeros the last one stays, also at the end, where another text may follow.
            held.append(codes[(codes != 0) | np.append(codes[1:] != 0, True)])
            size += len(held[-1])
            if size > POSITIONS_AT_ONCE:
                yield rows(held)
                held, size = [], 0
        if held:
            yield rows(held)

    return docs.mapInArrow(run, "codes binary")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The words of several texts at a time. Texts follow each other in one buffer, which is cut where a text ends."""
    for batch in batches:
        column = batch.column(0)
        _, ends, codes = column.buffers()
        ends = np.frombuffer(ends, "int32")[column.offset : column.offset + len(column) + 1]
        cuts = np.flatnonzero(np.diff(ends // (8 * POSITIONS_AT_ONCE), append=-1))
        for start, end in zip(np.append(0, cuts), cuts):
            if ends[end] > ends[start]:
                yield np.frombuffer(codes, "uint64", (ends[end] - ends[start]) // 8, ends[start])


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes first, then their second ones, and so on, which compresses well."""
    return numbers.astype("uint32").view("uint8").reshape(-1, 4).T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "uint8").reshape(4, -1).T.copy().view("uint32").ravel()


def summed(hashed: DataFrame, count: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], min_count: int) -> DataFrame:
    """``id`` and ``n`` of 32-bit numbers that ``count`` finds at least ``min_count`` times in all texts.

    ``count`` gives distinct numbers and how often each occurs in some words.
    They travel packed by range; a range has a fixed number of them, and so has what a task holds.
    ``task`` is one of the tasks over ``hashed`` that found the number.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for words in _chunks(batches):
            keys, n = count(words)
            # An odd factor deals the numbers evenly over the ranges and can be undone.
            keys = keys.astype("uint32") * np.uint32(SPREAD)
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
            parts = keys >> np.uint32(RANGE_BITS)
            cuts = np.flatnonzero(np.diff(parts.astype("int64"), prepend=-1, append=-1))
            pieces = list(zip(cuts, cuts[1:]))
            columns = (
                parts[cuts[:-1]].astype("int32"), [task] * len(pieces),
                [_packed(keys[a:b]) for a, b in pieces], [_packed(n[a:b]) for a, b in pieces],
            )
            types = pa.int32(), pa.int32(), pa.binary(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "task", "keys", "n"])

    def merged(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        keys, n, tasks = map(np.concatenate, zip(*held))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys.astype("int64"), prepend=-1))
        return keys[first], np.add.reduceat(n[order].astype("int64"), first), tasks[order[first]]

    def frequent(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, n, tasks = merged(held)
        often = n >= min_count
        keys = keys[often] * np.uint32(pow(SPREAD, -1, 1 << 32))
        return pa.RecordBatch.from_arrays([pa.array(keys.astype("int64")), pa.array(n[often]), pa.array(tasks[often])], ["id", "n", "task"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, size = None, [], 0
        for batch in batches:
            for part, task, keys, n in zip(*(c.to_pylist() for c in batch.columns)):
                if held and (part != current or size > 2 << RANGE_BITS):
                    if part != current:
                        yield frequent(held)
                    held = [merged(held)] if part == current else []
                    size = len(held[0][0]) if held else 0
                current = part
                held.append((_unpacked(keys), _unpacked(n), np.full(len(keys) // 4, task, "int32")))
                size += len(held[-1][0])
        if held:
            yield frequent(held)

    packed = hashed.mapInArrow(pack, "part int, task int, keys binary, n binary")
    # The first task to have a number is named; it is another one in each range, so that all get their share.
    return packed.repartition("part").sortWithinPartitions("part", F.xxhash64("part", "task")).mapInArrow(add, "id long, n long, task int")


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Id of a phrase from the id of its first words and the hash of the last; EXTENDED_ID says the same in SQL."""
    return (prefix << np.uint64(7) | prefix >> np.uint64(57)) ^ word


EXTENDED_ID = "(shiftleft(prefix, 7) | shiftrightunsigned(prefix, 57)) ^ word"


def _longer(words: np.ndarray, length: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(id of the first words, last word, short number) wherever ``length`` words stand whose shorter phrases are frequent."""
    if len(words) < length:
        return words[:0], words[:0], words[:0]
    ids, there = words, words != 0
    for step in range(1, length - 1):
        ids, there = _extended(ids[:-1], words[step:]), there[:-1] & (words[step:] != 0)
    if shorter is not None:
        there &= among(shorter, ids)
    at = np.flatnonzero(there[:-1] & there[1:])
    prefix, word = ids[at], words[at + length - 1]
    return prefix, word, _extended(prefix, word) >> np.uint64(32)


def _added_up(counts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each phrase (id of the first words, last word, count) of several counts once, with the sum of its counts."""
    prefix, word, n = map(np.concatenate, zip(*counts))
    _, first, same = np.unique(_extended(prefix, word), return_index=True, return_inverse=True)
    return prefix[first], word[first], np.bincount(same, n, len(first)).astype("int64")


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """True for values that are in an ordered array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def counts_by_task(
    hashed: DataFrame, length: int, shorter: Broadcast, numbers: Broadcast, wanted: Callable[[np.ndarray], np.ndarray] | None = None
) -> DataFrame:
    """``prefix``, ``word`` and ``n`` of phrases whose short number is in the bitmap ``numbers`` and whose id is ``wanted``.

    A task adds up the counts of all its texts, so that it sends a phrase once,
    not once for every stretch of text that has it.
    """

    def rows(prefix: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (prefix.view("int64"), word.view("int64"), n)], ["prefix", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for words in _chunks(batches):
            prefix, word, number = _longer(words, length, shorter.value)
            at = np.flatnonzero(among(numbers.value, number))
            if wanted:
                at = at[wanted(_extended(prefix[at], word[at]))]
            held.append(_added_up([(prefix[at], word[at], np.ones(len(at), "int64"))]))
            size += len(held[-1][0])
            if size > POSITIONS_AT_ONCE:
                held = [_added_up(held)]
                size = len(held[0][0])
                # Where adding up no longer helps much, the counts make room for others.
                if size > POSITIONS_AT_ONCE // 2:
                    yield rows(*held[0])
                    held, size = [], 0
        if held:
            yield rows(*_added_up(held))

    return hashed.mapInArrow(run, "prefix long, word long, n long")


def with_numbers(hashed: DataFrame, length: int, shorter: Broadcast, numbers: DataFrame, min_count: int) -> DataFrame:
    """``prefix`` and ``word`` of all frequent phrases that have one of the short ``numbers``, and of few others.

    Only the task named with a number sends its phrases.  Another phrase may
    have the same number and be missing in that task, so in a second pass all
    tasks count the phrases with these numbers that were not sent yet.
    """
    share = hashed.sparkSession.sparkContext.broadcast
    rows = numbers.select("id", "task").toPandas().sort_values("id")
    bits, known = share(bitmap(numbers)), share((rows["id"].to_numpy("uint64"), rows["task"].to_numpy("int32")))

    def own(ids: np.ndarray) -> np.ndarray:
        every, tasks = known.value
        return _within(ids >> np.uint64(32), every[tasks == TaskContext.get().partitionId()])

    first = stored(counts_by_task(hashed, length, shorter, bits, own).select("prefix", "word").distinct(), "phrases")
    sent = share(np.sort(first.selectExpr(f"{EXTENDED_ID} AS id").toPandas()["id"].to_numpy("int64").view("uint64")))

    def missing(ids: np.ndarray) -> np.ndarray:
        return ~_within(ids, sent.value) & _within(ids >> np.uint64(32), known.value[0])

    others = counts_by_task(hashed, length, shorter, bits, missing).groupBy("prefix", "word").agg(F.sum("n").alias("n"))
    return first.union(others.where(F.col("n") >= min_count).drop("n"))


def longer_by_one(hashed: DataFrame, length: int, shorter: np.ndarray | None, min_count: int) -> DataFrame:
    """``prefix`` (id of the first words) and ``word`` of phrases of ``length`` words that may be frequent.

    Most phrases are rare.  They are first counted under a 32-bit number, and
    only those whose number is frequent are sent with their words.
    """
    known = hashed.sparkSession.sparkContext.broadcast(shorter)
    numbers = stored(summed(hashed, lambda words: np.unique(_longer(words, length, known.value)[2], return_counts=True), min_count), "numbers")
    passes = max(1, -(-numbers.count() // NUMBERS_AT_ONCE))
    return reduce(DataFrame.union, [with_numbers(hashed, length, known, numbers.where(F.col("id") % passes == i), min_count) for i in range(passes)])


class Trie:
    """A double-array trie over phrases of numbered words: state s goes on with word w to base[s] + w if check says s."""

    def __init__(self, phrases: list[np.ndarray]):
        """``phrases`` holds, for each length from two on, a table of word hashes; every beginning of a phrase is there too."""
        # The greatest number stands at the end, so that there always is a word to compare with.
        self.words = np.unique(np.concatenate([*(p.ravel() for p in phrases), np.array([2**64 - 1], "uint64")]))
        size = len(self.words) + 1
        self.base, self.check = np.zeros(size, "int64"), np.zeros(size, "int64")
        for table in phrases:
            if len(table):
                self._add(self.numbered(table))

    def numbered(self, words: np.ndarray) -> np.ndarray:
        """The number of each word, 0 if no phrase has it."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at + 1, 0)

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The next state of each, 0 where no phrase goes on like that."""
        to = self.base[states] + words
        return np.where((self.check[to] == states) & (states > 0) & (words > 0), to, 0)

    def ends(self, table: np.ndarray) -> np.ndarray:
        """The state that each phrase of a table ends in."""
        return reduce(self.step, table.T[1:], table[:, 0])

    def _add(self, table: np.ndarray) -> None:
        parents, words = self.ends(table[:, :-1]), table[:, -1]
        order = np.lexsort((words, parents))
        parents, words = parents[order], words[order]
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        width = len(self.words) + 1
        low = len(self.base)
        # Places from ``low`` on are new; many-worded states are put there first, single ones fill the gaps.
        used = np.zeros(2 * len(words) + 2 * width, bool)
        free = 0
        for group in np.argsort(-sizes, kind="stable"):
            if sizes[group] == 1:
                break
            start = starts[group]
            own = words[start : start + sizes[group]]
            shift, window = free, 64
            while True:
                while shift + window + width > len(used):
                    used = np.append(used, np.zeros(len(used), bool))
                clash = used[shift + own[:, None] - own[0] + np.arange(window)].any(0)
                fit = int(clash.argmin())
                if not clash[fit]:
                    break
                shift += window
                window = min(2 * window, 4096)
            # A stretch without room for two words is not searched again.
            free = max(free, shift - 4096)
            self._place(parents[start], low + shift + fit - own[0], own, used, low)
        single = starts[sizes == 1]
        gaps = np.flatnonzero(~used)
        if len(gaps) < len(single):
            gaps = np.append(gaps, np.arange(len(used), len(used) + len(single)))
        to = low + gaps[: len(single)]
        self._grow(int(to.max(initial=0)) + width + 1)
        self.base[parents[single]], self.check[to] = to - words[single], parents[single]

    def _grow(self, size: int) -> None:
        if size > len(self.base):
            more = np.zeros(max(size, len(self.base) * 3 // 2) - len(self.base), "int64")
            self.base, self.check = np.append(self.base, more), np.append(self.check, more)

    def _place(self, parent: int, base: int, words: np.ndarray, used: np.ndarray, low: int) -> None:
        self._grow(int(base + len(self.words) + 2))
        self.base[parent], self.check[base + words] = base, parent
        used[base + words - low] = True


def counted(hashed: DataFrame, candidates: DataFrame) -> DataFrame:
    """``id`` and exact ``n`` of the candidates, which fit into one trie."""
    rows = candidates.select("id", "codes").toPandas()
    lengths = rows["codes"].map(len)
    tables = [rows[lengths == size] for size in range(2, MAX_WORDS + 1)]
    phrases = [np.array(t["codes"].tolist(), "int64").view("uint64").reshape(len(t), size) for size, t in enumerate(tables, 2)]
    trie = Trie(phrases)
    ends = [trie.ends(trie.numbered(words)) for words in phrases]
    states = pd.DataFrame({"state": np.concatenate(ends), "id": np.concatenate([t["id"].to_numpy("int64") for t in tables])})
    session = hashed.sparkSession
    shared = session.sparkContext.broadcast(trie)

    def count(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        trie = shared.value
        numbers = trie.numbered(np.append(words, np.zeros(MAX_WORDS, "uint64")))
        at = np.flatnonzero(numbers)
        states, n = numbers[at], np.zeros(len(trie.base), "int64")
        for depth in range(1, MAX_WORDS):
            states = trie.step(states, numbers[at + depth])
            at, states = at[states > 0], states[states > 0]
            n += np.bincount(states, minlength=len(n))
        seen = np.flatnonzero(n)
        return seen, n[seen]

    sums = summed(hashed, count, 1).withColumnRenamed("id", "state")
    return sums.join(session.createDataFrame(states, "state long, id long"), "state").select("id", "n")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """(phrases of one to MAX_WORDS words with their counts, number of words of each language).

    Phrases have ``lang``, ``words`` (a list) and ``n``.  A NULL text counts as
    an empty one and a NULL language as ``und``; repeated rows count each time;
    an empty table gives empty ones.  Texts of any length are counted whole.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col("text").cast("string").alias("text"))
    counts = stored(word_counts(texts, min_count), "words")
    words = counts.where("word IS NOT NULL").select("lang", "word", F.xxhash64("lang", "word").alias("id"), "n")
    totals = counts.where("word IS NULL").select("lang", "n")
    hashed = stored(hashed_words(texts, bitmap(words)), "word-hashes")
    found = words.select("lang", "id", F.array("word").alias("words"), F.array("id").alias("codes"))
    shorter, levels = None, []
    next_word = words.select(F.col("id").alias("word"), F.col("word").alias("text"))
    for length in range(2, MAX_WORDS + 1):
        more = longer_by_one(hashed, length, shorter, min_count)
        found = more.join(found.withColumnRenamed("id", "prefix"), "prefix").join(next_word, "word").select(
            "lang",
            F.expr(EXTENDED_ID).alias("id"),
            F.concat("words", F.array("text")).alias("words"),
            F.concat("codes", F.array("word")).alias("codes"),
        )
        found = stored(found, "phrases")
        levels.append(found)
        if found.isEmpty():
            break
        shorter = bitmap(found)
    candidates = reduce(DataFrame.union, levels)
    tries = -(-candidates.count() // TRIE_PHRASES)
    shard = F.pmod(F.col("codes")[0], F.lit(max(tries, 1)))
    sums = [stored(counted(hashed, candidates.where(shard == i)), "phrase-counts") for i in range(tries)]
    single = words.select("lang", F.array("word").alias("words"), "n")
    if not sums:
        return single, totals
    exact = candidates.join(reduce(DataFrame.union, sums), "id").where(F.col("n") >= min_count)
    return stored(single.union(exact.select("lang", "words", "n")), "phrases"), totals


def _joined(words: Column, start: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The ``top`` phrases of each language by how much more often than by chance their parts meet.

    A phrase of ``a`` occurrences cut into parts of ``l`` and ``r`` scores
    1000 a n / (l r), rounded down, where the language has ``n`` words; its
    lowest-scoring cut counts.  Phrases inside a longer one that is as frequent
    are left out.  Odd rows: see :func:`frequent_phrases`.
    """
    phrases, totals = frequent_phrases(docs, min_count)
    size, words = F.size("words"), F.col("words")
    several = phrases.where(size > 1).select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"))
    cuts = several.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for part, text in (("l", _joined(words, 1, F.col("k"))), ("r", _joined(words, F.col("k") + 1, size))):
        counts = phrases.select("lang", F.array_join("words", " ").alias(f"_{part}"), F.col("n").alias(part))
        cuts = cuts.withColumn(f"_{part}", text).join(counts, ["lang", f"_{part}"])
    cuts = cuts.join(totals, "lang").selectExpr(
        "lang", "phrase", "a", "n",
        "named_struct('score', 1000BD * cast(a AS decimal(15, 0)) * n div (cast(l AS decimal(19, 0)) * r), 'k', k, 'l', l, 'r', r) AS cut",
    )
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    inner = F.flatten(F.transform(
        F.sequence(F.lit(2), size - 1),
        lambda length: F.transform(F.sequence(F.lit(1), size - length + 1), lambda start: _joined(words, start, length)),
    ))
    longer = several.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_in"))
    free = scored.join(longer, ["lang", "phrase"], "left").where(F.expr(f"_in IS NULL OR 100 * _in < {COVERED_PERCENT} * a"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, data_dir, "documents"))
