"""Toxicity scores from a weighted finite-state grammar over clauses.

Three transducers are composed. The first reads a word's letters through a trie of stems and
writes its class (insult, threat, target, first person, negation, reported speech) with a weight. The
second reads the classes in order and lowers the weight of what is denied ("not an idiot") or only
reported ("he said"). The third holds the patterns: an insult beside its target or beside another
insult, and a threat against the person spoken to. Its best path gives the clause's weight. A word
outside every pattern ("a stupid mistake", "to kill time") weighs too little to decide alone.
A document's score combines its clauses. What a clause says about a text fades as the text gets
longer, for in a long text any word turns up by chance.

Insult stems and their weights are learned from labelled documents. A few insults are known without
labels; outside a pattern they do not even add up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import keyed_texts, plain_id
from tidepool.session import ship_package

# Words of the fixed classes, in English, German, French and Spanish.
TARGETS = ("you your they them he she him her du dich ihr euch sie tu toi vous ils elle tú te vosotros ellos usted").split()
# Targets that may stand before the verb, as in "te voy a matar".
OBJECTS = "dich euch te vous os".split()
FIRST_PERSONS = "i i'll we we'll ich wir je nous yo voy vamos".split()
NEGATIONS = "not never no isn't aren't nicht kein keine nie pas jamais aucun nunca ningún".split()
REPORTS = ("said says wrote claims claimed quoted called sagte schrieb behauptet dit écrit affirme dijo escribió afirma").split()
THREATS = ("kill hurt destroy punch shoot stab töten umbringen verprügeln tuer frapper détruire matar golpear destruir").split()

# Insults known without labels, and their log odds.
INSULTS = "idiot moron imbecile loser scum stupid worthless pathetic disgusting dumbass".split()
KNOWN_INSULT = 4.0
# Most that an insult outside every pattern weighs: a known one, and one learned from labels.
LONE_INSULT, LONE_LEARNED = 1.0, 2.5
# Weight of a threat by the speaker, of any other threat, and of an insult's target.
THREATENED, LONE_THREAT, AIMED = 3.5, 1.0, 0.5
# Shares of a word's weight that are left if it is denied or reported.
DENIED, REPORTED = 0.25, 0.5
# Other words that may stand between two parts of a pattern, or between a negation and its word.
GAP = 3
# Words of a text up to which clauses count in full.
FULL_WORDS = 500
# Log odds of a text without any pattern.
PRIOR = -2.2

# The pattern machine: (state, class) -> next states and what the arc adds. "lone" and "full" stand for the
# weight of the insult read. States in OWED must meet a target within GAP words, or their path ends.
ARCS: dict[tuple[str, str], tuple[tuple[str, str | float], ...]] = {
    ("start", "target"): (("target", 0.0),),
    ("start", "first"): (("speaker", 0.0),),
    ("start", "insult"): (("insult", "lone"), ("insult owed", "full")),
    ("start", "threat"): (("threat owed", LONE_THREAT),),
    ("target", "insult"): (("insult", "full"),),
    ("insult", "insult"): (("insult", "more"),),
    ("insult owed", "target"): (("target", 0.0),),
    ("speaker", "threat"): (("threat owed", THREATENED),),
    ("speaker", "object"): (("speaker to target", 0.0),),
    ("speaker to target", "threat"): (("start", THREATENED),),
    ("speaker to target", "insult"): (("insult", "full"),),
    ("threat owed", "target"): (("target", 0.0),),
}
OWED = ("insult owed", "threat owed")
# Whatever a target does, an object does too.
ARCS = {(state, "object"): arcs for (state, kind), arcs in ARCS.items() if kind == "target"} | ARCS

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")
# A stem is kept if at least this share of the documents that have it are toxic.
LEAST_SHARE = 0.95
STEM_LENGTHS = (4, 5, 6, 7, 8)
WORD_END = "$"


def labelled_sample(docs: DataFrame, labels: DataFrame, learn_from: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents, chosen by a hash of their id."""
    chosen = (labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & learn_from)
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def learn_stems(sample: DataFrame, most: int = 5000) -> dict[str, float]:
    """Word stems that mark toxic documents, with their log odds.

    A stem is kept if its likelihood ratio outweighs the number of stems tried, so chance
    finds stay out however many words there are; at most ``most`` stems are kept, the most
    telling first. A stem counts once per document, and near copies (equal in the smallest hash
    of their word pairs) count as one document.
    """
    every = F.split(F.coalesce("text", F.lit("")), r"\s+")
    pairs = F.zip_with(every, F.slice(every, 2, F.greatest(F.size(every) - 1, F.lit(1))), lambda a, b: F.xxhash64(a, b))
    sample = sample.withColumn("copy", F.array_min(pairs)).dropDuplicates(["copy", "toxic"])
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce("text", F.lit(""))), F.lit(r"(\p{L}{4,})"), F.lit(1)))

    def head(size: int, word: Column) -> Column:
        return F.substring(word, 1, size)

    tokens = sample.select((F.col("toxic") == 1).cast("int").alias("toxic"), words.alias("words"))
    stems = F.array_distinct(F.concat(F.transform("words", lambda w: F.concat(w, F.lit(WORD_END))),
                                      *(F.transform("words", partial(head, n)) for n in STEM_LENGTHS)))
    sizes = tokens.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not sizes["toxic"] or sizes["toxic"] == sizes["n"]:
        return {}
    base = sizes["toxic"] / sizes["n"]
    counts = (tokens.select("toxic", F.explode(stems).alias("stem")).groupBy("stem")
              .agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")))
    share = F.col("toxic") / F.col("n")
    clean = F.col("n") - F.col("toxic")
    gain = F.col("toxic") * F.log(share / base) + F.when(clean > 0, clean * F.log((1 - share) / (1 - base))).otherwise(0.0)
    tried = F.lit(math.log(max(2, counts.count())))
    odds = (F.log((F.col("toxic") + 0.5) / sizes["toxic"]) - F.log((clean + 0.5) / (sizes["n"] - sizes["toxic"])))
    found = (counts.where((share > base) & (share >= LEAST_SHARE) & (F.col("toxic") > 2)).select("stem", gain.alias("gain"), odds.alias("odds"))
             .where(F.col("gain") > tried + 3.0).orderBy(F.desc("gain"), "stem").limit(most).collect())
    return {row["stem"]: row["odds"] for row in found}


class ToxicGrammar:
    """The letter machine (stems to classes), the scope machine and the pattern machine."""

    def __init__(self, stems: dict[str, float]):
        self.stems = stems
        self.heads = {stem[:4] for stem in stems} | {word[:4] for word in THREATS + INSULTS}
        self.classes = {word: kind for kind, words in
                        (("target", TARGETS), ("object", OBJECTS), ("first", FIRST_PERSONS), ("negation", NEGATIONS), ("report", REPORTS), ("threat", THREATS))
                        for word in words}

    def insult(self, word: str) -> float:
        """Weight of the strongest path of a word's letters through the stem trie; 0 if none ends."""
        get = self.stems.get
        return max(get(word + WORD_END, 0.0), *(get(word[:n], 0.0) for n in STEM_LENGTHS if len(word) >= n), 0.0)

    def read(self, word: str) -> tuple[str, float, float]:
        """Class of a word, its weight inside a pattern, and outside."""
        learned = self.insult(word) if word[:4] in self.heads else 0.0
        if learned:
            return "insult", learned, min(learned, LONE_LEARNED)
        if word in INSULTS:
            return "insult", KNOWN_INSULT, LONE_INSULT
        return self.classes.get(word, ""), 1.0, 1.0

    @staticmethod
    def scoped(marks: list[tuple[str, float, float]]) -> Iterator[tuple[str, float, float, float]]:
        """Each mark with the share of its weight that negation and reported speech before it leave."""
        denied, reported = 0, False
        for kind, full, lone in marks:
            yield kind, full, lone, (DENIED if denied else 1.0) * (REPORTED if reported else 1.0)
            denied = GAP if kind == "negation" else max(0, denied - 1)
            reported |= kind == "report"

    def clause(self, text: str) -> float:
        """Log odds of the clause: the best path through the pattern machine."""
        marks = [self.read(word) for word in WORD.findall(text)]
        if not any(kind in ("insult", "threat") for kind, _, _ in marks):
            return 0.0
        # Best weight per state and number of words read over since it was entered.
        best = {("start", 0): 0.0}
        for kind, full, lone, share in self.scoped(marks):
            # Further insults of a pile weigh in full only if labels back them.
            adds = {"full": full + AIMED, "lone": lone, "more": full if lone > LONE_INSULT else 0.0}
            after: dict[tuple[str, int], float] = {}
            for (state, age), total in best.items():
                steps = []
                if state != "start" and age < GAP:
                    steps.append(((state, age + 1), total))
                elif state not in OWED:
                    steps.append((("start", 0), total))
                arcs = ARCS.get((state, kind), ()) + (ARCS.get(("start", kind), ()) if state not in ("start", *OWED) else ())
                steps += [((then, 0), total + share * adds.get(add, add)) for then, add in arcs]
                for place, weight in steps:
                    after[place] = max(weight, after.get(place, weight))
            best = after
        return max(total for (state, _), total in best.items() if state not in OWED)

    def score(self, text: str) -> tuple[float, int, str | None]:
        """Probability that the text is toxic, the number of matched clauses, and the worst one."""
        text, clauses = text.lower(), {}
        words = WORD.findall(text)
        if not self.heads.isdisjoint({word[:4] for word in words}):
            for begin, end in self.spans(text):
                weight = self.clause(text[begin:end])
                if weight > 0:
                    clauses[begin, end] = weight
        faded = math.log(max(1.0, len(words) / FULL_WORDS))
        weights = [weight - faded for weight in clauses.values() if weight > faded]
        odds = min(PRIOR + sum(w for w in weights if w > LONE_INSULT) + max((w for w in weights if w <= LONE_INSULT), default=0.0), 30.0)
        worst = text[slice(*max(clauses, key=clauses.get))].strip() if clauses else None
        return 1 / (1 + math.exp(-odds)), len(clauses), worst

    @staticmethod
    def spans(text: str) -> Iterator[tuple[int, int]]:
        begin = 0
        for match in CLAUSE_END.finditer(text):
            if match.start() > begin:
                yield begin, match.start()
            begin = match.end()
        if begin < len(text):
            yield begin, len(text)


def _scored(stems: dict[str, float]) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grammar = ToxicGrammar(stems)
        for frame in frames:
            scores = [grammar.score(text) for text in frame["text"]]
            yield pd.DataFrame({"doc": frame["doc"], "score": [x[0] for x in scores],
                                "n_clauses": [x[1] for x in scores], "worst_clause": [x[2] for x in scores]})
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   sample_rows: int = 12_000) -> DataFrame:
    """Score every whole text: ``doc_id, score`` (0 to 1), ``n_clauses`` and ``worst_clause``.

    Stems are learned from at most ``sample_rows`` labelled documents among those that
    ``learn_from`` (a condition on ``doc_id``) admits; more rows than that do not change the
    model's quality, so the bound keeps learning cheap at any size. Null and empty texts get
    the score of a text without any matched clause, as do all texts that match none. One row
    per input row; without usable labels only known insults and threats count.
    """
    ship_package(docs.sparkSession)
    sample = labelled_sample(docs, labels, F.lit(True) if learn_from is None else learn_from, sample_rows)
    return (keyed_texts(docs).select("doc", "text")
            .mapInPandas(_scored(learn_stems(sample)), "doc long, score double, n_clauses long, worst_clause string")
            .select(plain_id().alias("doc_id"), "score", "n_clauses", "worst_clause"))


def remove_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, sample_rows: int = 12_000) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    ship_package(docs.sparkSession)
    stems = learn_stems(labelled_sample(docs, labels, F.lit(True), sample_rows))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ToxicGrammar(stems)
        for batch in batches:
            yield batch.filter(pa.array([grammar.score(text or "")[0] < threshold for text in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(kept, docs.schema)
