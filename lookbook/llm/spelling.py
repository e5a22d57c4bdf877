"""Groups of spelling variants: words of a vocabulary that differ by one letter.

All pairs of near words are the pairs accepted by a composition of finite-state
machines: an acceptor of the vocabulary, a transducer that makes exactly one
edit, and the acceptor again. Up to the edit both acceptors are in the same
state, so the pairs fall into partitions by the state in which the composed
machine starts looking for the edit.

Such a partition is a hole: the letters before it and after it are the same in
all its words. At first each word has two holes, one for each half. Where too
many words share one, it is split again, down to single letters. A task builds
the minimal acceptor of its words' letters within the holes and reads the pairs off.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookbook.llm.text import lower_ascii
from lookbook.operators.relational import broadcast_if_small
from lookbook.sources.storage import materialize, materialize_counted

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LETTERS = 5
LEAST_COUNT = 3
# A form is at least this many times as frequent as the words that lead to it.
TIMES_MORE = 2
# Holes that more words share are split.
MOST_TOGETHER = 20_000
# A task forgets its machine between holes once it has so many states.
MOST_STATES = 300_000
HOLE = ["short", "before", "after"]


def letter_runs(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)``: every run of Latin letters in ``text``, A to Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(LETTERS), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame, letters: int = LEAST_LETTERS, times: int = LEAST_COUNT) -> DataFrame:
    """``(word, n)``: distinct words of ``letters`` or more code points that occur ``times`` or more times."""
    long = words.where(F.length("word") >= letters)
    return long.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


class Acceptor:
    """A minimal acyclic machine with one start state for each set of texts; equal endings share their states."""

    def __init__(self):
        self.moves: list[dict[str, int]] = []
        self.final: list[bool] = []
        self.known: dict[tuple, int] = {}
        self.common: dict[tuple[int, int], list[str]] = {}
        self.edits: dict[int, list[tuple[str, str]]] = {}

    def _state(self, moves: dict[str, int], final: bool) -> int:
        key = (final, *moves.items())
        if key not in self.known:
            self.known[key] = len(self.moves)
            self.moves.append(moves)
            self.final.append(final)
        return self.known[key]

    def start(self, texts: list[str]) -> int:
        """Add distinct texts, given in ascending order, and return their start state."""
        path, before = [[{}, False]], ""

        def close(length: int) -> None:
            while len(path) > length + 1:
                state = self._state(*path.pop())
                path[-1][0][before[len(path) - 1]] = state

        for text in texts:
            same = 0
            while same < len(before) and same < len(text) and before[same] == text[same]:
                same += 1
            close(same)
            path.extend([{}, False] for _ in text[same:])
            path[-1][1] = True
            before = text
        close(0)
        return self._state(*path[0])

    def common_endings(self, a: int, b: int) -> list[str]:
        """Texts accepted from both states."""
        if (a, b) not in self.common:
            found, todo = [], [(a, b, "")]
            while todo:
                x, y, text = todo.pop()
                if self.final[x] and self.final[y]:
                    found.append(text)
                moves = self.moves[y]
                todo.extend((after, moves[c], text + c) for c, after in self.moves[x].items() if c in moves)
            self.common[a, b] = found
        return self.common[a, b]

    def first_edits(self, state: int) -> list[tuple[str, str]]:
        """Pairs of texts accepted from ``state`` that differ in their first letter, and by one edit."""
        if state not in self.edits:
            moves, found = list(self.moves[state].items()), []
            for i, (c, after) in enumerate(moves):
                for other, after_other in moves[i + 1 :]:
                    found.extend((c + end, other + end) for end in self.common_endings(after, after_other))
                found.extend((end, c + end) for end in self.common_endings(state, after) if end[:1] != c)
            self.edits[state] = found
        return self.edits[state]

    def pairs(self, start: int) -> Iterator[tuple[str, str]]:
        """All pairs of texts accepted from ``start`` with exactly one edit between them, the shorter one first."""
        todo = [(start, "")]
        while todo:
            state, text = todo.pop()
            for a, b in self.first_edits(state):
                yield text + a, text + b
            todo.extend((after, text + c) for c, after in self.moves[state].items())


def _near_in_hole(machine: Acceptor, counts: dict[str, int], length: int, last: bool) -> dict[str, list]:
    """For texts in a hole of ``length`` letters: number of near texts, and the best one by count and order."""
    found: dict[str, list] = {}
    for a, b in machine.pairs(machine.start(sorted(counts))):
        # Two long texts meet in a hole of their own length, and a letter added at the end belongs to the next hole.
        if len(a) > length or (len(b) > length and not last and b[:-1] == a):
            continue
        for text, near in ((a, b), (b, a)):
            rank = (-counts[near], near)
            known = found.get(text)
            if known is None:
                found[text] = [1, rank]
            else:
                known[0] += 1
                known[1] = min(known[1], rank)
    return found


def _near_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of each word, hole by hole. Rows come sorted by hole."""
    machine, out = Acceptor(), []

    def emit() -> pa.RecordBatch:
        columns = zip(*out, strict=True) if out else ([], [], [], [])
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.string()]
        names = ["word", "n_near", "rank", "near"]
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)
        out.clear()
        return batch

    rows = (row for b in batches for row in zip(*[b.column(c).to_pylist() for c in (*HOLE, "inside", "n")], strict=True))
    for (short, before, after), members in groupby(rows, key=lambda r: r[:3]):
        counts = {inside: n for *_, inside, n in members}
        length = short - len(before) - len(after)
        if len(counts) > 1 and min(map(len, counts)) == length:
            for text, (n_near, (rank, near)) in _near_in_hole(machine, counts, length, not after).items():
                out.append((before + text + after, n_near, rank, before + near + after))
        if len(machine.moves) > MOST_STATES:
            machine = Acceptor()
        if len(out) >= 10_000:
            yield emit()
    yield emit()


def _holes(vocabulary: DataFrame) -> DataFrame:
    """``(short, before, after, inside, n)``: each word in all holes that a near word could share with it.

    ``short`` is the length of the shorter word of a pair, so a word has holes for its own length and for one less.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("short")
    rows = vocabulary.select("word", "n", lengths).where("short > 0")
    half = F.floor(F.col("short") / 2).cast("int")
    ends = F.array(F.struct(F.lit(0).alias("low"), half.alias("high")), F.struct(half.alias("low"), F.col("short").alias("high")))
    rows = rows.select("word", "n", "short", F.explode(ends).alias("hole")).select("word", "n", "short", "hole.*").where("low < high")
    before = F.substring(F.col("word"), F.lit(1), F.col("low")).alias("before")
    after_size = F.col("short") - F.col("high")
    inside = F.substring(F.col("word"), F.col("low") + 1, F.length("word") - after_size - F.col("low")).alias("inside")
    after = F.substring(F.col("word"), F.length("word") - after_size + 1, after_size).alias("after")
    found = rows.select("short", before, after, inside, "n")
    while True:
        size = F.col("short") - F.length("before") - F.length("after")
        crowded = found.groupBy(*HOLE).agg(F.count(F.lit(1)).alias("together")).where((F.col("together") > MOST_TOGETHER) & (size > 1))
        crowded, n = materialize_counted(crowded.select(*HOLE), "crowded")
        if not n:
            return found
        small = broadcast_if_small(crowded, stored=True)
        low = F.floor(size / 2).cast("int")
        # The first part ends before the last letters that both lengths share, the second begins after the first ones.
        kept_after = size - low
        first = F.struct(
            F.col("before").alias("before"),
            F.concat(F.substring(F.col("inside"), F.length("inside") - kept_after + 1, kept_after), F.col("after")).alias("after"),
            F.substring(F.col("inside"), F.lit(1), F.length("inside") - kept_after).alias("inside"),
        )
        second = F.struct(
            F.concat(F.col("before"), F.substring(F.col("inside"), F.lit(1), low)).alias("before"),
            F.col("after").alias("after"),
            F.substring(F.col("inside"), low + 1, F.length("inside")).alias("inside"),
        )
        halves = found.join(small, HOLE).select("short", "n", F.explode(F.array(first, second)).alias("h")).select("short", "h.*", "n")
        found = materialize(found.join(small, HOLE, "left_anti").unionByName(halves), "holes")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``(word, n_near, near, near_n)`` for each of ``vocabulary`` (word, n) that has near words: their number and the most frequent one.

    Near words differ by exactly one inserted, deleted or replaced code point. Among equally frequent ones the first in
    code-point order is given.
    """
    tasks = int(vocabulary.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = _holes(vocabulary).repartition(tasks, *HOLE).sortWithinPartitions(*HOLE)
    found = dealt.mapInArrow(_near_batches, "word string, n_near long, rank long, near string")
    best = F.min(F.struct("rank", "near")).alias("best")
    joined = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return joined.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms`` (word, form): the last word that one reaches from form to form.

    Each pass doubles the steps taken. Forms are ever more frequent, so there are few.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("further"))
        jumped = reached.join(further, "root", "left")
        moved = jumped.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        moved = materialize(moved, "roots")
        reached = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return reached


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """Lead each word of ``vocabulary`` (word, n) to its usual spelling.

    Returns ``word``, ``form`` (its most frequent near word, if that occurs at least twice as often, else null), ``root``
    (the last word reached from form to form, the word itself if it has no form), ``n``, ``n_near`` (number of near words)
    and ``form_n``. Words are distinct and not null. An empty vocabulary gives an empty table.
    """
    vocabulary = materialize(vocabulary.select("word", "n"), "vocabulary")
    known = vocabulary.join(near_words(vocabulary), "word", "left")
    usual = F.col("near_n") >= TIMES_MORE * F.col("n")
    known = known.select(
        "word",
        F.when(usual, F.col("near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near_n")).alias("form_n"),
    )
    known = materialize(known, "forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame) -> DataFrame:
    """Spelling variants among the words of all ``docs`` (doc_id, text)."""
    return spelling_variants(count_words(letter_runs(docs)))
