"""Language identification by cross-parsing against suffix automata.

For every language a suffix automaton holds all substrings of some labelled text.
A text is parsed greedily into the longest phrases that this text contains. A phrase
costs as many bits as it takes to point into the labelled text, so languages with
more of it have no advantage; the language with the cheapest parse wins.

The automata are bounded: ``SAMPLE_CHARS`` characters of labelled text a language. They tell
all letters of that text apart, however many its script has, and are rebuilt from it in every worker. Predictions read every text in full, in
``STRIDE`` characters that start a new phrase each, so that many can step at once.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlens.llm.common import table

#: Labelled text a language is learned from, and how many documents it is drawn from.
SAMPLE_CHARS, SAMPLE_DOCS = 30_000, 80
STRIDE = 256
#: Characters that step at once; bounds a task's memory.
BLOCK = 1 << 20
UNKNOWN = "und"

_PAD, _GAP, _OTHER, _LETTERS = 0, 1, 2, 3


def held_out(doc_id: Column) -> Column:
    """Documents kept for measuring accuracy: never learned from."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2


def learn(docs: DataFrame) -> dict[str, str]:
    """Labelled text of every language in ``lang``, at most ``SAMPLE_CHARS`` of each.

    Drawn by a hash of the id from documents that are not held out. Null labels, ids and texts are left out.
    """
    labelled = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text").where("lang IS NOT NULL AND doc_id IS NOT NULL")
    labelled = labelled.where(~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, SAMPLE_DOCS / n)]), F.col("lang"))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40) < share)
    texts: dict[str, list[str]] = {}
    for r in drawn.select("lang", "doc_id", F.substring("text", 1, SAMPLE_CHARS).alias("text")).orderBy("doc_id").toLocalIterator():
        texts.setdefault(r["lang"], []).append(r["text"] or "")
    out = {}
    for lang, found in texts.items():
        fair = max(SAMPLE_CHARS // len(found), 1)  # long documents may not crowd out the others
        joined = "\n".join([t[:fair] for t in found] + [t[fair:] for t in found])[:SAMPLE_CHARS]
        if any(c.isalpha() for c in joined):
            out[lang] = joined
    return out


def _classes(samples: tuple[tuple[str, str], ...]) -> np.ndarray:
    """The class of every code point: gap, one of the samples' letters in lower case, or a letter that no sample has."""
    seen = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
    of = {c: _LETTERS + k for k, c in enumerate(seen)}
    out = np.full(0x110000, _GAP, np.int32)
    for i in range(0x110000):
        if (c := chr(i)).isalpha():
            out[i] = of.get(c.lower(), _OTHER)
    return out


@dataclass(frozen=True)
class Automaton:
    """A suffix automaton in one table, in which the rows of its states overlap.

    A state is known by where its row begins. It has a step with a class if the entry there is its own.
    """

    owner: np.ndarray
    target: np.ndarray
    #: Where the first character of a phrase leads.
    afresh: np.ndarray


def _packed(steps: list[dict[int, int]], width: int) -> Automaton:
    """Rows go to random places where all their entries are free, those with most entries first."""
    size = 2 * sum(map(len, steps)) + 2 * len(steps)
    rng, owner, begins, taken = random.Random(0), [-1] * (size + width), [0] * len(steps), set()
    for state in sorted(range(len(steps)), key=lambda s: -len(steps[s])):
        while True:
            at = rng.randrange(size)
            if at not in taken and all(owner[at + c] < 0 for c in steps[state]):
                break
        taken.add(at)
        begins[state] = at
        for c in steps[state]:
            owner[at + c] = at
    target, afresh = np.zeros(len(owner), np.int32), np.full(width, begins[0], np.int32)
    for at, row in zip(begins, steps, strict=True):
        for c, to in row.items():
            target[at + c] = begins[to]
    for c, to in steps[0].items():
        afresh[c] = begins[to]
    return Automaton(np.array(owner, np.int32), target, afresh)


def _automaton(text: np.ndarray, width: int) -> Automaton:
    """The suffix automaton of a text in classes below ``width``."""
    steps: list[dict[int, int]] = [{}]
    link, longest, last = [-1], [0], 0
    for c in text.tolist():
        new = len(steps)
        steps.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at = last
        while at >= 0 and c not in steps[at]:
            steps[at][c] = new
            at = link[at]
        if at >= 0:
            to = steps[at][c]
            if longest[to] == longest[at] + 1:
                link[new] = to
            else:
                twin = len(steps)
                steps.append(dict(steps[to]))
                link.append(link[to])
                longest.append(longest[at] + 1)
                link[to] = link[new] = twin
                while at >= 0 and steps[at].get(c) == to:
                    steps[at][c] = twin
                    at = link[at]
        last = new
    return _packed(steps, width)


#: The model this worker built last.
_BUILT: dict[tuple, tuple[np.ndarray, list[Automaton]]] = {}


def _models(samples: tuple[tuple[str, str], ...]) -> tuple[np.ndarray, list[Automaton]]:
    if samples not in _BUILT:
        _BUILT.clear()  # before the next one is built, as a worker may not have room for both
        classes = _classes(samples)
        _BUILT[samples] = classes, [_automaton(classes[_points(text)], int(classes.max()) + 1) for _, text in samples]
    return _BUILT[samples]


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _phrases(automaton: Automaton, columns: np.ndarray) -> np.ndarray:
    """How many phrases each column parses into."""
    at = np.full(columns.shape[1], automaton.afresh[_PAD], np.int32)
    count = np.ones(columns.shape[1], np.int32)
    for step in columns:
        entry = at + step
        new = automaton.owner.take(entry) != at
        at = automaton.target.take(entry)
        np.copyto(at, automaton.afresh.take(step), where=new)
        count += new & (step != _PAD)
    return count


def _predict(samples: tuple[tuple[str, str], ...]):
    names = [lang for lang, _ in samples]
    bits = np.log2([len(text) for _, text in samples])

    def parse(texts: list[np.ndarray], automata: list[Automaton]) -> np.ndarray:
        rows = np.array([-(-len(t) // STRIDE) for t in texts])
        first = np.cumsum(rows) - rows
        laid = np.zeros(rows.sum() * STRIDE, np.int32)
        for t, at in zip(texts, (first * STRIDE).tolist(), strict=True):
            laid[at : at + len(t)] = t
        columns = np.ascontiguousarray(laid.reshape(-1, STRIDE).T)
        return np.stack([np.add.reduceat(_phrases(a, columns), first) for a in automata], 1)

    @F.arrow_udf("lang_pred string, score double, phrase_chars double")
    def predict(column: pa.Array) -> pa.Array:
        classes, automata = _models(samples) if samples else (None, [])
        n = len(column)
        counts, chars = np.zeros((n, len(names))), np.zeros(n, np.int64)
        waiting: list[int] = []
        texts: list[np.ndarray] = []
        held = 0
        for i, text in enumerate(column):
            points = classes[_points(text.as_py() or "")] if samples else np.empty(0, np.int32)
            if len(points) and points.max() > _GAP:
                waiting.append(i)
                texts.append(points)
                chars[i] = len(points)
                held += len(points)
            if texts and (i == n - 1 or held >= BLOCK):
                counts[waiting] = parse(texts, automata)
                waiting, texts, held = [], [], 0
        lang, score, length = [UNKNOWN] * n, np.zeros(n), np.zeros(n)
        if samples:
            cost = counts * bits
            best = cost.argmin(1)
            known = chars > 0
            share = 1 / np.exp2(np.maximum(cost.min(1, keepdims=True) - cost, -1000)).sum(1)
            score[known] = share[known]
            length[known] = (chars / np.maximum(counts[np.arange(n), best], 1))[known]
            lang = [names[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(length)], ["lang_pred", "score", "phrase_chars"])

    return predict


def language_of(text: Column | str, samples: dict[str, str]) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``phrase_chars`` for a text column.

    ``lang_pred`` is a language of ``samples`` (see ``learn``), the first by name of equally cheap ones,
    or ``und`` if the text is null or has no letters. ``score`` is the winner's share of all languages'
    probabilities, two to the power of minus the bits; 0 for ``und``. ``phrase_chars`` is the mean length
    of the winner's phrases: a text in none of the languages has very short ones.
    """
    return _predict(tuple(sorted(samples.items())))(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those not held out."""
    docs = table(spark, folder, "documents")
    out = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), language_of("text", learn(docs)).alias("found"))
    return out.select("doc_id", "held_out", "found.*")
