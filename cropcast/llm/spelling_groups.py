"""Groups spelling variants: words that one inserted, deleted or replaced character turns into each other.

The vocabulary is searched in sorted lists. For one word after the other, a
scan goes down the list and computes the rows of the edit matrix, of which one
edit needs three cells each. Words next to each other share a prefix, so its
rows are kept. When a prefix is already more than one edit away, all words that
begin with it are skipped.

An edit leaves the first or the second half of a word as it is. So words are
grouped by each half, and every group is a list of its own. Groups that are
still large are divided again in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.session import write_interim

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT, DOMINANCE = 5, 3, 2
#: Words in a group above which it is divided, unless at most one character of its shorter words is open.
LARGEST_GROUP = 20_000

GROUP = ("size", "left", "right", "start", "stop")
PAIRS = "array<struct<a: int, b: int>>"


def document_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word) of every run of Latin letters in the texts, with A to Z in lower case; null texts have none."""
    runs = F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))
    return documents.select(id_column, F.explode(runs).alias("word")).select(
        id_column, F.translate("word", UPPER, LOWER).alias("word")
    )


def next_row(row: tuple[int, int, int], query: str, depth: int, letter: str) -> tuple[int, int, int]:
    """The edit costs of a prefix of ``depth`` letters that ends in ``letter``, given those of the prefix before it.

    The three cells belong to the query's first depth - 1, depth and depth + 1
    letters. Prefixes that the query doesn't have cost 2, which is too much.
    """
    size = len(query)
    low = middle = high = 2
    if depth == 1:
        low = 1
    elif depth <= size + 1:
        low = min(row[0] + (query[depth - 2] != letter), row[1] + 1)
    if depth <= size:
        middle = min(row[1] + (query[depth - 1] != letter), row[2] + 1, low + 1)
    if depth < size:
        high = min(row[2] + (query[depth] != letter), middle + 1)
    return low, middle, high


class SortedWords:
    """A sorted list of words that finds those one edit away from a query."""

    def __init__(self, words: list[str]) -> None:
        self.words = words
        #: Letters that a word shares with the one before it; 0 for the first.
        self.shared = [0] * len(words)
        for at in range(1, len(words)):
            pairs = zip(words[at - 1], words[at])
            alike = next((i for i, (a, b) in enumerate(pairs) if a != b), None)
            self.shared[at] = min(len(words[at - 1]), len(words[at])) if alike is None else alike
        #: The next word that shares less with its predecessor than this one does.
        self.less_shared = [len(words)] * len(words)
        waiting: list[int] = []
        for at, shared in enumerate(self.shared):
            while waiting and self.shared[waiting[-1]] > shared:
                self.less_shared[waiting.pop()] = at
            waiting.append(at)

    def one_edit_away(self, query: str) -> Iterator[int]:
        """Positions of the words that exactly one edit turns into ``query``."""
        words, shared = self.words, self.shared
        rows, at = [(2, 0, 1)], 0
        while at < len(words):
            del rows[shared[at] + 1 :]
            word = words[at]
            for depth in range(len(rows), len(word) + 1):
                row = next_row(rows[-1], query, depth, word[depth - 1])
                if min(row) > 1:
                    at += 1
                    while at < len(words) and shared[at] >= depth:
                        at = self.less_shared[at]
                    break
                rows.append(row)
            else:
                cell = len(query) - len(word) + 1
                if 0 <= cell <= 2 and rows[len(word)][cell] == 1:
                    yield at
                at += 1


def near_pairs(words: list[str], size: int, backwards: bool) -> list[tuple[int, int]]:
    """Positions of words of length ``size`` and their near words, which are as long or one letter longer.

    Each pair is given once. Words that share their end are read backwards, so
    that the list is sorted by what they share.
    """
    spelt = [word[::-1] for word in words] if backwards else words
    order = sorted(range(len(words)), key=spelt.__getitem__)
    ranked = SortedWords([spelt[at] for at in order])
    return [
        (order[a], order[b])
        for a, query in enumerate(ranked.words) if len(query) == size
        for b in ranked.one_edit_away(query) if len(ranked.words[b]) > size or (len(ranked.words[b]) == size and a < b)
    ]


def divided(members: DataFrame) -> DataFrame:
    """The words of each group in two narrower ones: by the first half of the open letters, and by the rest.

    ``left`` and ``right`` count the letters at either end in which a group's
    words agree. ``size`` is the length of the shorter word of the pairs that
    are looked for in a group; it leaves size - left - right letters open.
    """
    half = F.floor((F.col("size") - F.col("left") - F.col("right")) / 2).cast("int")
    left, right = F.col("left") + half, F.col("size") - F.col("left") - half
    sides = F.array(F.struct(left.alias("left"), F.col("right")), F.struct(F.col("left"), right.alias("right")))
    return members.select("word", "n", "size", F.explode(sides).alias("side")).select(
        "word", "n", "size", "side.*",
        F.left("word", F.col("side.left")).alias("start"),
        F.right("word", F.col("side.right")).alias("stop"),
    )


def grouped_words(vocabulary: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """The columns ``GROUP`` and ``words`` of every group that may hold pairs.

    Any two near words share a group. Dividing ends, as a group whose shorter
    words differ in one letter has at most some thousand members.
    """
    length = F.length("word")
    whole = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
    members = divided(whole.select("*", F.lit(0).alias("left"), F.lit(0).alias("right")))
    while True:
        members = write_interim(members, "spelling-groups")
        wide = F.col("size") - F.col("left") - F.col("right") > 1
        large = write_interim(
            members.where(wide).groupBy(*GROUP).count().where(F.col("count") > largest).drop("count"), "large-groups"
        )
        if large.isEmpty():
            break
        rest = members.join(large, list(GROUP), "left_anti")
        members = rest.unionByName(divided(members.join(large, list(GROUP), "left_semi")))
    lists = members.groupBy(*GROUP).agg(F.collect_list(F.struct("word", "n")).alias("words"))
    return lists.where((F.size("words") > 1) & F.exists("words.word", lambda word: F.length(word) == F.col("size")))


def near_words(vocabulary: DataFrame, largest: int = LARGEST_GROUP) -> DataFrame:
    """(word, n, near, near_n) of every two near words, in both directions."""
    groups = grouped_words(vocabulary, largest)
    found = F.udf(near_pairs, PAIRS, useArrow=True)(F.col("words.word"), F.col("size"), F.col("right") > F.col("left"))
    pairs = groups.select("words", F.explode(found).alias("pair")).select(
        F.get("words", F.col("pair.a")).alias("a"), F.get("words", F.col("pair.b")).alias("b")
    )

    def row(word: str, near: str) -> Column:
        return F.struct(
            F.col(f"{word}.word").alias("word"), F.col(f"{word}.n").alias("n"),
            F.col(f"{near}.word").alias("near"), F.col(f"{near}.n").alias("near_n"),
        )

    return pairs.select(F.inline(F.array(row("a", "b"), row("b", "a")))).distinct()


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends.

    Every round doubles the steps taken. A form is at least twice as frequent
    as its word, so chains are short and have no cycles.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        reached = write_interim(reached, "spelling-roots")
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if reached.join(further, "root", "left_semi").isEmpty():
            return reached
        reached = reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(
    words: DataFrame,
    word_column: str = "word",
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    largest_group: int = LARGEST_GROUP,
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every frequent word among ``words``, which has a row per occurrence.

    ``n`` counts the word and ``n_near`` its near words. ``form`` is the most
    frequent of these, if it is at least twice as frequent as the word; the
    first in code-point order wins ties. ``root`` is the form of the form, and
    so on, or the word itself. Words that are null, short or rare are left out;
    an empty table gives no rows. Other columns are not read.
    """
    counted = words.where(F.length(word_column) >= least_length).groupBy(F.col(word_column).alias("word"))
    vocabulary = write_interim(counted.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    near = near_words(vocabulary, largest_group).groupBy("word", "n").agg(F.count(F.lit(1)).alias("n_near"), best)
    dominant = -F.col("best.order") >= DOMINANCE * F.col("n")
    judged = write_interim(
        near.select(
            "word", "n_near",
            F.when(dominant, F.col("best.near")).alias("form"),
            F.when(dominant, -F.col("best.order")).alias("form_n"),
        ),
        "spelling-forms",
    )
    found = judged.join(roots(judged.where("form IS NOT NULL")), "word", "left")
    return vocabulary.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
    )
