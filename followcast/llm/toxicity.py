"""Toxicity from a learned lexicon, with misspellings and quotations told apart.

The lexicon is learned from labelled texts: beginnings of words, and whole short words, that stand in
toxic texts far more often than in others, and too often for chance. It is kept as a trie. A word counts if it begins with a term, or if a Levenshtein
automaton run over the trie finds a whole term within an edit or two. The automaton's states are
made as words need them, so a word costs one table lookup per letter.

Reports of abuse are not abuse, so a term counts less inside quotation marks, and less if the words
around it are those of reports. Which words these are is learned from the labelled texts that hold a
term. One open insult is enough, and many reported ones are still a report, so of exact and of misspelled
terms the strongest counts, not their sum; a logistic regression turns the two into a probability.

Repeated rows each get the score of their text; in learning, near copies count once.
"""

from __future__ import annotations

import math
import re
import uuid
from bisect import bisect
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followcast.llm.samples import ids_and_texts, labelled_sample, part_of
from followcast.plans.common import table_path
from followcast.sources.sinks import materialize, warehouse

#: Labelled documents that the lexicon and the weights are learned from at most.
SAMPLE_ROWS = 20_000
#: Letters of a beginning; shorter words are terms as a whole.
SHORTEST, LONGEST = 4, 12
#: Toxic texts that a term needs, how many times more of them than of other texts hold it, and the
#: chance, as -ln, that a word without a leaning is spread so: one in 9 million, as so many are tried.
SUPPORT, RATIO, SURE = 5, 20, 16
#: Beginnings that a task counts before it passes the counts on.
COUNTED = 500_000
#: What a term counts in quotation marks.
QUOTED = 0.25
#: Words before and after a term that tell how it is meant, and the chance, as -ln, that one of them only
#: seems to: one in 3,000, as fewer words are tried than for terms.
AROUND, FAIRLY_SURE = 6, 8
REMEMBERED = 400_000
#: Weights of exact and misspelled terms and the base, before any text is seen.
USUAL = np.array([6.0, 5.0, -3.0])

_WORD = re.compile(r"[^\W_]+")
_QUOTE = re.compile("[\"\N{LEFT DOUBLE QUOTATION MARK}\N{RIGHT DOUBLE QUOTATION MARK}\N{DOUBLE LOW-9 QUOTATION MARK}«»]")


def _quotations(text: str) -> tuple[list[int], list[int]]:
    """Where quotations begin and end, each within a paragraph.

    A mark that can only begin or only end one does not pair wrongly.
    """
    begins, ends, begin = [], [], None
    for mark in _QUOTE.finditer(text):
        at = mark.start()
        after_space = at == 0 or text[at - 1].isspace()
        before_word = text[at + 1 : at + 2].isalnum()
        if begin is not None and not (after_space and before_word) and text.find("\n\n", begin, at) < 0:
            begins.append(begin)
            ends.append(at)
            begin = None
        else:
            begin = at if after_space or before_word else None
    return begins, ends


class Lexicon:
    """Terms in a trie, matched as beginnings of words or, slightly misspelled, as whole words.

    ``leanings`` has words that stand around terms: above 0 those of abuse, below 0 those of reports.
    """

    def __init__(self, stems: list[str], words: list[str], leanings: dict[str, float] | None = None):
        self.stems, self.words, self.leanings = frozenset(stems), frozenset(words), leanings or {}
        self.sizes = sorted({len(x) for x in stems})
        self.children: list[dict[str, int]] = [{}]
        #: Edits that the term ending at a node allows; none where no term ends.
        self.allowed: list[int] = [-1]
        for word in words:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.allowed.append(-1)
                node = self.children[node][letter]
            self.allowed[node] = 0 if len(word) < 5 else 1 if len(word) < 8 else 2
        self._reset()

    def _reset(self) -> None:
        self.states: dict[frozenset, int] = {}
        self.next: list[dict[str, int]] = []
        self.sets: list[frozenset] = []
        self.final: list[bool] = []
        self.known: dict[str, int] = {}
        self.start = self._state({0: 0})

    def _state(self, edits: dict[int, int]) -> int:
        """The automaton's state for trie nodes and the edits that reach them, letters left out included."""
        todo = list(edits)
        while todo:
            node = todo.pop()
            for child in self.children[node].values() if edits[node] < 2 else ():
                if edits[node] + 1 < edits.get(child, 3):
                    edits[child] = edits[node] + 1
                    todo.append(child)
        key = frozenset(edits.items())
        if key not in self.states:
            self.states[key] = len(self.next)
            self.next.append({})
            self.sets.append(key)
            self.final.append(any(e <= self.allowed[node] for node, e in key))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        edits: dict[int, int] = {}
        for node, e in self.sets[state]:
            if e < 2:
                edits[node] = min(e + 1, edits.get(node, 3))
            for other, child in self.children[node].items():
                cost = e + (other != letter)
                if cost <= 2:
                    edits[child] = min(cost, edits.get(child, 3))
        self.next[state][letter] = found = self._state(edits)
        return found

    def kind(self, word: str) -> int:
        """1 for a word that is a term or begins with one, 2 for a misspelled term, else 0."""
        if word in self.known:
            return self.known[word]
        if len(self.known) > REMEMBERED or len(self.next) > REMEMBERED // 4:
            self._reset()
        out = int(word in self.words or any(word[:size] in self.stems for size in self.sizes))
        if not out and len(word) <= 2 * LONGEST:
            state = self.start
            for letter in word:
                state = self.next[state].get(letter) or self._step(state, letter)
                if not self.sets[state]:
                    break
            out = 2 * self.final[state]
        self.known[word] = out
        return out

    def _terms(self, text: str) -> Iterator[tuple[int, int, set[str]]]:
        """The kind and place of each term of a lower-cased text, and the words around it."""
        hits = {word: kind for word in set(_WORD.findall(text)) if (kind := self.kind(word))}
        if hits:
            window: deque[re.Match | None] = deque(maxlen=2 * AROUND + 1)
            for last in chain(_WORD.finditer(text), repeat(None, AROUND)):
                window.append(last)
                word = window[-AROUND - 1] if len(window) > AROUND else None
                if word and (kind := hits.get(word[0])):
                    yield kind, word.start(), {x[0] for x in window if x} - hits.keys()

    def surroundings(self, text: str) -> set[str]:
        """All words that stand around terms of a text."""
        return set().union(*(near for _, _, near in self._terms(text.lower())))

    def strengths(self, text: str) -> tuple[float, float]:
        """The strongest exact and the strongest misspelled term.

        A term has strength 1, less inside quotation marks, and less by as much as the words around it
        are likelier in reports than in abuse.
        """
        text = text.lower()
        quotations, most = None, [0.0, 0.0]
        for kind, at, near in self._terms(text):
            if most[kind - 1] < 1:
                begins, ends = quotations = quotations or _quotations(text)
                last = bisect(begins, at) - 1
                strength = QUOTED if last >= 0 and at < ends[last] else 1.0
                leaning = math.fsum(self.leanings.get(x, 0.0) for x in near)
                most[kind - 1] = max(most[kind - 1], strength * math.exp(min(0.0, leaning)))
        return most[0], most[1]


def _beginnings(text: str) -> set[str]:
    """Beginnings of a text's words, and its whole words with ``$`` at the end."""
    words = {x[: LONGEST + 1] for x in _WORD.findall(text.lower())}
    whole = {x + "$" for x in words if len(x) <= LONGEST}
    return whole | {x[:size] for x in words for size in range(SHORTEST, min(len(x), LONGEST) + 1)}


def _texts_with(sample: DataFrame, parts: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """In how many toxic and other texts each of their parts stands; ``parts`` makes what finds them."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: tuple[Counter, Counter] = (Counter(), Counter())
        find = parts()

        def counted() -> Iterator[pa.RecordBatch]:
            for label, total in enumerate(totals):
                columns = [pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([label] * len(total), pa.int32())], ["term", "n", "label"])
                total.clear()

        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("label").to_pylist(), strict=True):
                totals[label].update(find(text.as_py()))
                if len(totals[label]) > COUNTED:
                    yield from counted()
        yield from counted()

    found = sample.select("text", "label").mapInArrow(count, "term string, n long, label int")
    of = lambda label: F.sum(F.when(F.col("label") == label, F.col("n")).otherwise(0))
    return found.groupBy("term").agg(of(1).alias("toxic"), of(0).alias("other"))


def _leaning(toxic_share: float) -> Column:
    """Chernoff's bound on the chance that of all texts with a part so many are toxic, as -ln."""
    toxic, other, both = F.col("toxic"), F.col("other"), F.col("toxic") + F.col("other")
    return F.when(toxic > 0, toxic * F.log(toxic / both / toxic_share)).otherwise(0) + F.when(
        other > 0, other * F.log(other / both / (1 - toxic_share))
    ).otherwise(0)


def _one_of_copies(sample: DataFrame) -> DataFrame:
    """Most near copies of a text share its least pair of words; the first of those speaks for them."""
    words = F.split("text", r"\s+")
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.xxhash64(a, b))
    first = Window.partitionBy("label", F.array_min(pairs)).orderBy("doc_id", "text")
    return sample.withColumn("copy", F.row_number().over(first)).where("copy = 1").drop("copy")


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Terms, and words around them, from a bounded sample of labelled texts (``doc_id``, ``text``, ``label``).

    Near copies count once.
    """
    sample = _one_of_copies(sample)
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon([], [])
    toxic, other = F.col("toxic"), F.col("other")
    often = toxic / sizes[1] >= RATIO * (other + 0.5) / sizes[0]
    sure = _leaning(sizes[1] / (sizes[0] + sizes[1])) >= SURE
    found = _texts_with(sample, lambda: _beginnings).where((toxic >= SUPPORT) & often & sure)
    marked = {r["term"]: r["toxic"] for r in found.collect()}
    words = [x[:-1] for x in marked if x.endswith("$")]
    # The longest beginning that most words of a kind share, and of those one where some contain others.
    longer: Counter = Counter()
    for x, n in marked.items():
        if not x.endswith("$"):
            longer[x[:-1]] = max(longer[x[:-1]], n)
    ends = {x for x, n in marked.items() if not x.endswith("$") and longer[x] < 0.9 * n}
    stems = [x for x in ends if not any(x[:size] in ends for size in range(SHORTEST, len(x)))]
    whole = [x for x in words if x in stems or len(x) < SHORTEST]
    return _with_leanings(sample, sorted(stems), sorted(whole))


def _with_leanings(sample: DataFrame, stems: list[str], words: list[str]) -> Lexicon:
    """The terms with what the words around them say, by how much more often they stand there in toxic texts."""

    def surroundings() -> Callable[[str], set[str]]:
        lexicon = Lexicon(stems, words)
        # The empty part stands in every text with a term and so counts those texts.
        return lambda text: (near | {""}) if (near := lexicon.surroundings(text)) else near

    counts = materialize(_texts_with(sample, surroundings), warehouse(sample.sparkSession, f"surroundings-{uuid.uuid4().hex}"))
    texts = counts.where("term = ''").first()
    if not texts or not texts["toxic"] or not texts["other"]:
        return Lexicon(stems, words)
    toxic_share = texts["toxic"] / (texts["toxic"] + texts["other"])
    known = counts.where((F.col("term") != "") & (_leaning(toxic_share) >= FAIRLY_SURE))
    odds = lambda r: (r["toxic"] + 0.5) / (texts["toxic"] + 1) / ((r["other"] + 0.5) / (texts["other"] + 1))
    return Lexicon(stems, words, {r["term"]: math.log(odds(r)) for r in known.collect()})


def _strengths(docs: DataFrame, lexicon: Lexicon, column: str) -> DataFrame:
    """``column``, and the strongest exact and misspelled term of each text; null counts as empty."""
    sent = docs.sparkSession.sparkContext.broadcast((sorted(lexicon.stems), sorted(lexicon.words), lexicon.leanings))

    def look(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(*sent.value)
        for batch in batches:
            found = np.array([lexicon.strengths(x.as_py() or "") for x in batch.column("text")]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(column), pa.array(found[:, 0]), pa.array(found[:, 1])], [column, "exact", "misspelled"]
            )

    return docs.select(column, "text").mapInArrow(look, f"{column} long, exact double, misspelled double")


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the base.

    Where the texts tell little, such as on misspellings that none of them has, weights stay near USUAL.
    """
    x = np.column_stack([x, np.ones(len(x))])
    w, penalty = USUAL.copy(), np.array([0.1, 0.1, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - penalty * (w - USUAL)
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + np.diag(penalty), slope)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> tuple[Lexicon, np.ndarray]:
    """A lexicon and weights from at most SAMPLE_ROWS labelled documents; without any, no text is toxic."""
    # One read of the documents; the rest is about these few rows.
    sample = labelled_sample(docs, labels, "toxic", SAMPLE_ROWS)
    sample = materialize(sample, warehouse(docs.sparkSession, f"toxicity-{uuid.uuid4().hex}"))
    lexicon = learn_lexicon(sample)
    seen = _strengths(sample.withColumn("label", F.col("label").cast("long")), lexicon, "label").collect()
    if not lexicon.stems and not lexicon.words:
        return lexicon, USUAL
    values = np.array(sorted(tuple(r) for r in seen), dtype=np.float64)
    return lexicon, _logistic(values[:, 1:], values[:, 0])


def score_toxicity(docs: DataFrame, lexicon: Lexicon, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of each row's whole text.

    Null and empty texts score as texts without any term. Other columns are ignored.
    """
    docs = ids_and_texts(docs)
    exact, misspelled, base = (float(x) for x in weights)
    logit = exact * F.col("exact") + misspelled * F.col("misspelled") + base
    return _strengths(docs, lexicon, "doc_id").select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from labels outside the held-out fifth."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    lexicon, weights = fit_toxicity(docs, labels.where(part_of(5) != 0))
    return score_toxicity(docs, lexicon, weights).select(
        "doc_id", (part_of(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
