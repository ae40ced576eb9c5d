"""Toxicity of documents from a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech, clause
end. Small transducers for negation, reported speech and targets are composed
into one machine that reads the symbols and writes one verdict per clause with an
insult or a threat: for example "insult aimed at somebody" or "insult, negated".
A logistic regression weighs how often each verdict occurs, so a word alone
decides nothing. Insults and their stems are learned from labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import appended, free_name, groups_of_batches, quoted
from geoledger.llm.language import LETTER_BYTES, left_out
from geoledger.sources.tables import read_table

# Function words of English, German, French and Spanish for the parts of the grammar.
TARGETS = """you your he she they them him her du dich ihr euch sie er tu toi te vous il elle ils
tú usted ustedes él ella ellos""".split()
NEGATIONS = "not never no nor nicht nie kein keine ne pas jamais nunca jamás tampoco".split()
REPORTS = """said says wrote claimed called quoted sagte sagt schrieb nannte dit disait écrit appelé
dijo dice escribió llamó""".split()
THREATS = """kill hurt destroy burn beat punch shoot stab töten umbringen schlagen vernichten tuer
frapper détruire brûler matar golpear destruir quemar""".split()

LETTERS = bytes(LETTER_BYTES.tolist())
TOKENS = re.compile(rb"[a-z\x80-\xff]+|[.!?;:\n]")
SCORE = "struct<score: double, clauses: map<string, int>>"
SCORE_ARROW = pa.struct([("score", pa.float64()), ("clauses", pa.map_(pa.string(), pa.int32()))])


@dataclass
class Transducer:
    """Rules (state, symbol) -> (state, written text); other symbols pass unchanged."""

    rules: dict[tuple[str, str], tuple[str, str]]
    start: str = ""

    def step(self, state: str, symbol: str) -> tuple[str, str]:
        return self.rules.get((state, symbol), (state, symbol))

    def run(self, symbols: str) -> str:
        state, written = self.start, []
        for symbol in symbols:
            state, text = self.step(state, symbol)
            written.append(text)
        return "".join(written)


def compose(first: Transducer, second: Transducer, symbols: str) -> Transducer:
    """One machine that does what ``second`` does to the output of ``first``."""
    rules, seen, todo = {}, {("", "")}, [(first.start, second.start)]
    while todo:
        one, two = todo.pop()
        for symbol in symbols:
            after, text = first.step(one, symbol)
            state, written = two, ""
            for middle in text:
                state, out = second.step(state, middle)
                written += out
            rules[f"{one}/{two}", symbol] = (f"{after}/{state}", written)
            if (after, state) not in seen:
                seen.add((after, state))
                todo.append((after, state))
    return Transducer(rules, f"{first.start}/{second.start}")


# Symbols read: I insult, H threat, T target, N negation, R reported speech, "." clause end.
READ = "IHTNR."
# Written for a clause: I or H, lower case if negated, then "r" if reported, "t" if aimed.
NEGATION = Transducer(
    {("", "N"): ("n", ""), ("n", "N"): ("n", ""), ("n", "."): ("", ".")}
    | {("n", a): ("n", a.lower()) for a in "IH"}
)
REPORT = Transducer(
    {("", "R"): ("r", "r"), ("r", "R"): ("r", ""), ("r", "."): ("", ".")}
)
MATCH = Transducer(
    {(s, ".") : ("", s + "." if s.strip("rt") else "") for s in
     [k + r + t for k in ("", *"IiHh") for r in ("", "r") for t in ("", "t")]}
    | {(k + r + t, "T"): (k + r + "t", "") for k in ("", *"IiHh") for r in ("", "r") for t in ("", "t")}
    | {(k + r + t, "r"): (k + "r" + t, "") for k in ("", *"IiHh") for r in ("", "r") for t in ("", "t")}
    | {
        (k + r + t, new): ((min(k, new, key="IHih".index) if k else new) + r + t, "")
        for k in ("", *"IiHh") for new in "IiHh" for r in ("", "r") for t in ("", "t")
    }
)
GRAMMAR = compose(compose(NEGATION, REPORT, READ), MATCH, READ)
VERDICTS = [k + r + t for k in "IiHh" for r in ("", "r") for t in ("", "t")]


@dataclass
class ToxicityModel:
    """Symbols of words and stems, and the weight of each verdict."""

    insults: set[bytes]
    stems: set[bytes]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(len(VERDICTS)))
    bias: float = -2.0

    def __post_init__(self):
        words = {"T": TARGETS, "N": NEGATIONS, "R": REPORTS, "H": THREATS}
        self.symbols = {w.encode(): s for s, ws in words.items() for w in ws}
        self.symbols |= dict.fromkeys(self.insults, "I")
        self.symbols |= {bytes([b]): "." for b in b".!?;:\n"}
        self.sizes = sorted({len(s) for s in self.stems})
        self.marks = self.insults | {w.encode() for w in THREATS}

    def symbol(self, word: bytes) -> str:
        known = self.symbols.get(word)
        if known:
            return known
        return "I" if any(word[:n] in self.stems for n in self.sizes) else ""

    def clauses(self, text: str | None) -> Counter:
        """How often each verdict occurs in a text."""
        if not text:
            return Counter()
        data = text.lower().encode()
        words = set(data.translate(LETTERS).split())
        if self.marks.isdisjoint(words) and not any(
            not self.stems.isdisjoint({w[:n] for w in words}) for n in self.sizes
        ):
            return Counter()
        symbols = "".join(map(self.symbol, TOKENS.findall(data))) + "."
        return Counter(GRAMMAR.run(symbols).split(".")[:-1])

    def score(self, clauses: Counter) -> float:
        value = self.bias + sum(self.weights[VERDICTS.index(k)] * math.log1p(n) for k, n in clauses.items())
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, value))))


def telling(toxic: int, clean: int, share: float, terms: int) -> bool:
    """Is a term too frequent in toxic texts for chance, among ``terms`` terms tried?"""
    total = toxic + clean
    rate = toxic / total
    if rate < 0.9:
        return False
    gain = rate * math.log(rate / share) + (1 - rate) * math.log(max(1 - rate, 1e-12) / (1 - share))
    return total * gain > math.log(terms / 0.05)


def learn_terms(texts: list[tuple[str, int]]) -> tuple[set[bytes], set[bytes]]:
    """Insulting words, and stems shared by families of insulting words.

    A term counts once for each distinct word before it, so that passages copied
    between toxic documents do not make their words look insulting.
    """
    split = [(text.lower().encode().translate(LETTERS).split(), toxic) for text, toxic in texts]
    sizes = range(4, 8)

    def terms(word: bytes) -> list[tuple[int, bytes]]:
        return [(0, word), *((n, word[:n]) for n in sizes if len(word) > n)]

    often: Counter = Counter()
    for words, toxic in split:
        if toxic:
            often.update({t for w in set(words) for t in terms(w)})
    candidates = {t for t, n in often.items() if n >= 3}
    tried = len(candidates) + 1
    clean: Counter = Counter()
    for words, toxic in split:
        if not toxic:
            clean.update({t for w in set(words) for t in terms(w)} & candidates)
    candidates = {t for t in candidates if clean[t] <= often[t] / 10}
    before, endings = defaultdict(set), defaultdict(Counter)
    for words, toxic in split:
        if toxic:
            for last, word in zip([b"", *words], words, strict=False):
                for term in terms(word):
                    if term in candidates:
                        before[term].add(last)
                        endings[term][word] += 1
    share = sum(len(w) for w, toxic in split if toxic) / max(1, sum(len(w) for w, _ in split))
    share = min(max(share, 0.01), 0.8)
    kept = [t for t in candidates if telling(len(before[t]), clean[t], share, tried)]
    families = {
        stem: len(before[size, stem])
        for size, stem in kept
        if size
        and len(endings[size, stem]) >= 5
        and 2 * max(endings[size, stem].values()) <= endings[size, stem].total()
    }
    stems: set[bytes] = set()
    for stem, n in sorted(families.items(), key=lambda f: (-f[1], f[0])):
        same = [s for s, m in families.items() if s.startswith(stem) and m >= 0.95 * n]
        longest = max(same, key=len)
        if not any(longest.startswith(s) or s.startswith(longest) for s in stems):
            stems.add(longest)
    return {word for size, word in kept if not size}, stems


def train(texts: list[tuple[str, int]], steps: int = 500) -> ToxicityModel:
    """Learn the insulting terms, then the weight of each verdict by logistic regression.

    Without labelled texts of both kinds every document scores the same low value.
    """
    labels = np.array([toxic for _, toxic in texts], float)
    if not len(labels) or labels.min() == labels.max():
        return ToxicityModel(set(), set())
    model = ToxicityModel(*learn_terms(texts))
    counts = np.zeros((len(texts), len(VERDICTS)))
    for row, (text, _) in enumerate(texts):
        for verdict, n in model.clauses(text).items():
            counts[row, VERDICTS.index(verdict)] = math.log1p(n)
    # Weights start from, and are held near, what each verdict means; data moves them.
    prior = np.array([{"I": 4.0, "H": 1.0, "i": 2.0, "h": 0.0}[v[0]] + v.endswith("t") for v in VERDICTS])
    weights, bias = prior.copy(), -2.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(counts @ weights + bias))) - labels
        weights -= 2.0 * (counts.T @ error / len(labels) + 1e-3 * (weights - prior))
        bias -= 2.0 * error.mean()
    model.weights, model.bias = weights, float(bias)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, toxic: int, clean: int) -> list[tuple[str, int]]:
    """About so many whole labelled texts of each kind, chosen by a hash of the id."""
    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, toxic / max(counts.get(1, 1), 1)).otherwise(
        clean / max(counts.get(0, 1), 1)
    )
    draw = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) / 1_000_000
    # The two numbers bound the rows sent to the tasks.
    chosen = F.broadcast(known.where(draw < share))
    rows = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(chosen, "doc_id")
    return sorted((r.text, r.toxic) for r in rows.select("text", "toxic").distinct().collect())


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text: str = "text",
    keep: list[str] | None = None,
    into: str = "toxicity",
) -> DataFrame:
    """Add to each document its toxicity from 0 to 1 and the clauses that gave it.

    The column ``into`` holds ``score`` and ``clauses``, the number of clauses by
    verdict: ``I`` insult or ``H`` threat (lower case: negated), then ``r`` if
    reported and ``t`` if aimed at somebody. ``keep`` names the columns to return,
    all by default. Null and empty texts have no clauses and the lowest score any
    text gets without them. Repeated rows score alike. A column named ``into`` is
    replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    body = free_name([*keep, into], "body")
    df = docs.select(*map(quoted, keep), F.col(quoted(text)).cast("string").alias(body))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups_of_batches(batches, body, 1):
            found = [model.clauses(value) for value in table.column(body).to_pylist()]
            rows = [{"score": model.score(c), "clauses": list(c.items())} for c in found]
            columns = {c: table.column(c) for c in keep} | {into: pa.array(rows, SCORE_ARROW)}
            yield from pa.table(columns).combine_chunks().to_batches()

    return df.mapInArrow(judge, appended(docs, keep, into, SCORE))


def toxicity_model(
    docs: DataFrame, labels: DataFrame, toxic: int = 1000, clean: int = 3000
) -> ToxicityModel:
    """Train on at most about ``toxic`` and ``clean`` labelled documents of either kind."""
    return train(labelled_sample(docs, labels.where(~left_out()), toxic, clean))


def document_toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    found = score_toxicity(docs, model, keep=["doc_id"])
    score = F.col("toxicity.score")
    return found.select(
        "doc_id",
        left_out().alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
        "toxicity.clauses",
    )
