"""Scoring texts for toxicity by a learned lexicon, also where its terms are misspelled.

The lexicon is learned from labelled texts: stems that stand next to more different words
in toxic texts than chance allows. Copies of a text repeat the neighbours of its words, so
they count once. Stems are held in a trie. An automaton that accepts all words within one
edit of a stem runs over the trie; its states are sets of (trie node, edits so far), made
when a text first needs them.

Words around a match tell whether it is quoted or talked about, in which case it counts less.
What the matches weigh together, and their density, give the score by a logistic curve fitted to
the labelled texts.
"""

from __future__ import annotations

import json
import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.frames import masked, masked_name, read_corpus, stored, unmasked

QUOTES = "\"'“”„‟«»‹›‘’‚`"
AROUND_WORDS = string.punctuation + QUOTES
# Words of speaking about words, in English, German, French and Spanish.
SPEAKING = set(
    "said says wrote called word term phrase quote quoted insult slur sagte schrieb nannte wort begriff zitat "
    "beleidigung dit écrit appelé mot terme insulte dijo escribió llamó palabra término insulto".split()
)
# How much a match counts inside quotation marks, and near a word of speaking.
QUOTED_SHARE, SPEAKING_SHARE = 0.3, 0.5
# Words before and after a match that are looked at.
REACH = 8
# Shorter stems are no terms; misspellings are sought for all terms.
MIN_STEM = 5
# Words whose match a task remembers.
REMEMBERED = 500_000

MATCH = T.StructType([
    T.StructField("word", T.LongType()), T.StructField("term", T.StringType()), T.StructField("edits", T.IntegerType()),
    T.StructField("context", T.DoubleType()),
])
MATCHES = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])


class LexiconAutomaton:
    """Finds the stem that a word begins with, allowing for ``max_edits`` letters wrong, missing or too many."""

    def __init__(self, terms: list[str], max_edits: int = 1):
        self.max_edits = max_edits
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = self.children[node][letter]
            self.ends[node] = term
        self.numbers: dict[frozenset, int] = {}
        self.states: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.accepts: list[tuple[int, int, str] | None] = []
        self.start = self.state({(0, 0)})

    def state(self, positions: set[tuple[int, int]]) -> int:
        """The number of the state that holds these positions and those reached by leaving out letters of a term."""
        open_, held = list(positions), set(positions)
        while open_:
            node, edits = open_.pop()
            if edits < self.max_edits:
                more = {(child, edits + 1) for child in self.children[node].values()} - held
                held |= more
                open_ += more
        key = frozenset(held)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.moves.append({})
            # Of several terms the one with the fewest edits counts, then the longest.
            ends = [(edits, -len(self.ends[node]), self.ends[node]) for node, edits in held if self.ends[node]]
            self.accepts.append(min(ends, default=None))
        return self.numbers[key]

    def step(self, state: int, letter: str) -> int:
        """The state after reading ``letter``."""
        after = self.moves[state].get(letter)
        if after is None:
            positions = set()
            for node, edits in self.states[state]:
                if letter in self.children[node]:
                    positions.add((self.children[node][letter], edits))
                if edits < self.max_edits:
                    positions.add((node, edits + 1))
                    positions |= {(child, edits + 1) for child in self.children[node].values()}
            after = self.moves[state][letter] = self.state(positions)
        return after

    def find(self, word: str) -> tuple[str, int] | None:
        """The matching term and the number of edits."""
        state, best = self.start, None
        for letter in word:
            state = self.step(state, letter)
            if not self.states[state]:
                break
            found = self.accepts[state]
            if found and (best is None or found < best):
                best = found
        return best and (best[2], best[0])


class KnownWords(dict):
    """Remembers the match of each word as it stands in a text, with marks around it."""

    def __init__(self, automaton: LexiconAutomaton):
        super().__init__()
        self.automaton = automaton

    def __missing__(self, word: str) -> tuple[str, int] | None:
        found = self[word] = self.automaton.find(word.strip(AROUND_WORDS))
        return found


def quoted(words: list[str], at: int) -> bool:
    """Whether quotation marks open before word ``at`` and close after it, both within reach."""
    closes = lambda word: word.rstrip(".,;:!?")[-1:] in tuple(QUOTES)
    for i in range(at, max(at - REACH, 0) - 1, -1):
        if i < at and closes(words[i]):
            return False
        if words[i][0] in QUOTES:
            return any(map(closes, words[at : at + REACH + 1]))
    return False


def context_share(words: list[str], at: int) -> float:
    """How much a match at word ``at`` counts: 1, or less if it is quoted or spoken about."""
    around = words[max(at - REACH, 0) : at + REACH + 1]
    spoken = any(word.strip(AROUND_WORDS) in SPEAKING for word in around)
    return (QUOTED_SHARE if quoted(words, at) else 1.0) * (SPEAKING_SHARE if spoken else 1.0)


def text_matches(text: str, known: KnownWords) -> tuple[int, list[tuple[int, str, int, float]]]:
    """The number of words of a text, and (word, term, edits, context) for each match."""
    words = text.lower().split()
    found = list(map(known.__getitem__, words))
    return len(words), [(i, *match, context_share(words, i)) for i, match in enumerate(found) if match]


def match_terms(docs: DataFrame, terms: list[str], text: str = "text") -> DataFrame:
    """``docs`` with the struct ``found``: n_words, and ``matches`` (word, term, edits, context) in order.

    A NULL or empty text has no words. Texts are looked at whole.
    """
    automaton = LexiconAutomaton(terms)
    known = KnownWords(automaton)

    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        counts, matches = [], []
        for value in texts:
            if len(known) > REMEMBERED:
                known.clear()
            n, found = text_matches(value.as_py() or "", known)
            counts.append(n)
            matches.append([dict(zip(MATCH.names, match)) for match in found])
        kind = pa.list_(pa.struct(dict(zip(MATCH.names, [pa.int64(), pa.string(), pa.int32(), pa.float64()]))))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(matches, kind)], names=MATCHES.names)

    return docs.withColumn("found", find(F.col(text)))


def learn_terms(sample: DataFrame, max_terms: int = 2000, chance: float = 0.01) -> list[str]:
    """Stems that mark toxic texts among ``sample`` (text, toxic), at most ``max_terms`` of them.

    A stem counts once for every pair of words it stands between. It is taken if so large a
    share of them in toxic texts would come about with probability ``chance`` among all
    stems, by Chernoff's bound. Of stems that begin with each other the clearest is kept.
    """
    words = sample.select("toxic", F.array_remove(F.transform(
        F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(AROUND_WORDS))
    ), "").alias("words"))
    used = stored(words, "lexicon-words").select("toxic", F.explode(F.transform("words", lambda w, i: F.struct(
        w.alias("word"), F.xxhash64(F.get("words", i - 1), F.get("words", i + 1)).alias("between")
    ))).alias("use")).select("toxic", "use.*").where(F.length("word") >= MIN_STEM).distinct()
    by_word = stored(used.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count(F.lit(1)).alias("uses")
    ), "lexicon-counts")
    total = by_word.agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses")).first()
    if not total.toxic or total.toxic == total.uses:
        return []
    lengths = F.sequence(F.lit(MIN_STEM), F.length("word"))
    stems = by_word.select("toxic", "uses", F.explode(F.transform(
        lengths, lambda n: F.substring("word", F.lit(1), n)
    )).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
    usual, share = total.toxic / total.uses, F.col("toxic") / F.col("uses")
    against = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.round(F.col("uses") * (share * F.log(share / usual) + against), 6)
    stems = stems.where(share > usual).withColumn("evidence", evidence)
    needed = math.log(total.uses / chance)
    clearest = stems.where(F.col("evidence") > needed).orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem")
    terms: list[str] = []
    taken: set[str] = set()
    for row in clearest.limit(max_terms).collect():
        begins = {row.stem[:n] for n in range(MIN_STEM, len(row.stem) + 1)}
        if row.stem not in taken and begins.isdisjoint(terms):
            terms.append(row.stem)
            taken |= begins
    return terms


@dataclass
class ToxicityModel:
    """Terms, what an exact or misspelled match of each weighs, and the curve from evidence to score."""

    weights: dict[tuple[str, int], float]
    slopes: tuple[float, float]
    offset: float

    @property
    def terms(self) -> list[str]:
        return sorted({term for term, _ in self.weights})


def evidence_of(found: Column, weights: dict[tuple[str, int], float]) -> list[Column]:
    """Two measures of the matches in ``found``: their weight together, and their weight in 1,000 words."""
    listed = {f"{term} {edits}": weight for (term, edits), weight in sorted(weights.items())}
    table = F.from_json(F.lit(json.dumps(listed)), "map<string,double>")
    weigh = lambda total, m: total + m["context"] * F.coalesce(table[F.concat_ws(" ", m["term"], m["edits"])], F.lit(0.0))
    total = F.aggregate(found["matches"], F.lit(0.0), weigh)
    return [F.log1p(total), F.log1p(1000 * total / (found["n_words"] + 20))]


def fit_curve(measures: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> tuple[np.ndarray, float]:
    """Slopes and offset of a logistic regression, by Newton's method on standardized measures."""
    middle, spread = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    rows = np.column_stack([(measures - middle) / spread, np.ones(len(measures))])
    fit = np.zeros(rows.shape[1])
    for _ in range(50):
        guess = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        slope = rows.T @ (guess - toxic) / len(rows) + penalty * fit
        bend = (rows * (guess * (1 - guess))[:, None]).T @ rows / len(rows) + penalty * np.eye(len(fit))
        fit -= np.linalg.solve(bend, slope)
    slopes = fit[:-1] / spread
    return slopes, float(fit[-1] - slopes @ middle)


def sample_labelled(docs: DataFrame, labels: DataFrame, max_docs: int) -> DataFrame:
    """About ``max_docs`` different texts (text, toxic) of ``docs`` (doc_id, text), a quarter of them toxic at most.

    ``labels`` has doc_id and toxic; a document with several labels is toxic if one says so.
    Which documents are taken depends on their ids alone.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("toxic") == 1).alias("toxic")
    )
    counts = {row.toxic: row["count"] for row in labels.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    most = {True: max_docs / 4, False: max_docs * 3 / 4}
    share = F.when(F.col("toxic"), most[True] / counts.get(True, 1)).otherwise(most[False] / counts.get(False, 1))
    # As few rows as the sample has, so the documents need not move.
    texts = docs.join(F.broadcast(labels.where(draw < share)), "doc_id").where("text IS NOT NULL")
    return stored(texts.groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-sample")


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 8000) -> ToxicityModel:
    """A model learned from a sample of ``max_docs`` labelled texts, as ``sample_labelled`` draws it."""
    sample = sample_labelled(docs, labels, max_docs)
    terms = learn_terms(sample)
    found = stored(match_terms(sample, terms).select("toxic", "found"), "toxicity-matches")
    sizes = {row.toxic: row.n or 0 for row in found.groupBy("toxic").agg(F.sum("found.n_words").alias("n")).collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return ToxicityModel({}, (0.0, 0.0), 5.0 if toxic else -5.0)
    # At most two rows a term: exact matches and misspelled ones.
    counted = found.select("toxic", F.explode("found.matches").alias("m")).groupBy("m.term", "m.edits").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    ).collect()
    usual, exact, near = toxic / (toxic + clean), {}, {}
    for row in counted:
        ratio = (row.toxic + usual) / toxic * clean / (row.clean + 1 - usual)
        (near if row.edits else exact)[row.term] = (max(math.log(ratio), 0.0), row.toxic + row.clean)
    weights = {}
    for term in terms:
        weight = weights[term, 0] = exact.get(term, (0.0, 0))[0]
        # A misspelling counts half, until there are labelled texts that show how much it tells.
        seen, uses = near.get(term, (0.0, 0))
        weights[term, 1] = (seen * uses + 5 * weight / 2) / (uses + 5)
    rows = found.select("toxic", *evidence_of(F.col("found"), weights)).collect()
    slopes, offset = fit_curve(np.array([row[1:] for row in rows], float), np.array([row[0] for row in rows], float))
    return ToxicityModel(weights, tuple(map(float, slopes)), offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``toxicity``: ``score`` from 0 to 1, and the ``matches`` that led to it.

    Only the text is looked at, and all of it. NULL and empty texts get the score of a text
    without matches. Repeated rows get equal scores. A column named toxicity is replaced.
    """
    rows = match_terms(masked(docs), model.terms, masked_name(docs, text))
    measures = evidence_of(F.col("found"), model.weights)
    level = sum((slope * measure for slope, measure in zip(model.slopes, measures)), F.lit(model.offset))
    return rows.select(*unmasked(docs, {
        "toxicity": F.struct((1 / (1 + F.exp(-level))).alias("score"), F.col("found.matches").alias("matches"))
    }))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents that is kept from training, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity score, learned from labels of documents that are not held out."""
    docs = read_corpus(spark, root, "documents").select("doc_id", "text")
    labels = read_corpus(spark, root, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
    )
