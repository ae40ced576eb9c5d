"""Language identification from averaged subword embeddings.

A document is the average of the embeddings of its hashed byte n-grams, followed
by a linear softmax over languages. Both are trained together by stochastic
gradient descent on a bounded sample of labelled documents. Probabilities are
calibrated by a temperature fitted on labelled texts left out of the training,
and a document whose best language is less likely than not is rejected.

As the classifier is linear in the average, embeddings and softmax weights are
multiplied once after training; a document then needs one table look-up per n-gram.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoledger.llm.columns import binary_text, give_memory_back, quoted
from geoledger.sources.tables import read_table

ORDERS = (2, 3, 4)
BUCKETS = 1 << 16
UNKNOWN = "und"
GUESS = "struct<language: string, score: double, rejected: boolean>"
GUESS_ARROW = pa.struct(
    [("language", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)
# Letters of any case become lower case in ASCII; everything else in ASCII is a gap.
LETTER_BYTES = np.array(
    [b if 97 <= b < 123 or b >= 128 else b + 32 if 65 <= b < 91 else 32 for b in range(256)],
    np.uint32,
)


def subwords(text: bytes) -> list[np.ndarray]:
    """Bucket of the n-gram that starts at each byte, one array per order."""
    at = LETTER_BYTES[np.frombuffer(b" " + text + b"    ", np.uint8)]
    gram, found = at, []
    for order in range(2, max(ORDERS) + 1):
        gram = gram[:-1] * np.uint32(257) + at[order - 1 :]
        if order in ORDERS:
            mixed = (gram + np.uint32(order)) * np.uint32(2654435769)
            found.append(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return found


@dataclass
class LanguageModel:
    """Weights per n-gram bucket and language, and the calibrated temperature."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    piece: int = 1 << 20

    def logits(self, text: bytes) -> np.ndarray:
        total, count = np.zeros(len(self.bias)), 0
        for start in range(0, len(text), self.piece):
            part = text[start : start + self.piece]
            for gram in subwords(part):
                total += np.ones(len(gram)) @ self.weights[gram]
                count += len(gram)
        return total / max(count, 1) + self.bias

    def predict(self, text: bytes) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        chance = softmax(self.logits(text)[None] / self.temperature)[0]
        best = int(chance.argmax())
        return self.languages[best], float(chance[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(
    samples: list[tuple[bytes, str]],
    *,
    dimensions: int = 16,
    fragment: int = 300,
    epochs: int = 3,
    rate: float = 0.5,
    seed: int = 7,
) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent over text fragments.

    Every eighth text of a language is left out and sets the temperature.
    """
    languages = sorted({label for _, label in samples})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    pieces: tuple[list, list] = ([], [])
    seen: Counter[str] = Counter()
    for text, label in samples:
        seen[label] += 1
        for start in range(0, len(text), fragment):
            grams = np.concatenate(subwords(text[start : start + fragment]))
            held = seen[label] % 8 == 0
            pieces[held].append((grams, languages.index(label)))
    embeddings = rng.normal(0, 1 / dimensions, (BUCKETS, dimensions))
    heads, bias = np.zeros((dimensions, len(languages))), np.zeros(len(languages))
    steps, done = epochs * max(len(pieces[0]), 1), 0
    for _ in range(epochs):
        for at in rng.permutation(len(pieces[0])):
            grams, label = pieces[0][at]
            speed = rate * (1 - done / steps)
            done += 1
            mean = embeddings[grams].mean(axis=0)
            error = softmax((mean @ heads + bias)[None])[0]
            error[label] -= 1
            push = heads @ error
            heads -= speed * np.outer(mean, error)
            bias -= speed * 0.1 * error
            embeddings[grams] -= speed * push / len(grams) * 20
    model = LanguageModel(languages, embeddings @ heads, bias)
    model.temperature = calibrated(model, pieces[1])
    return model


def calibrated(model: LanguageModel, held: list[tuple[np.ndarray, int]]) -> float:
    """The temperature under which the left-out labels are likeliest."""
    if not held:
        return 1.0
    logits = np.array([model.weights[g].mean(axis=0) + model.bias for g, _ in held])
    labels = np.array([label for _, label in held])

    def loss(temperature: float) -> float:
        chance = softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -float(np.log(np.maximum(chance, 1e-12)).mean())

    return min(np.geomspace(0.1, 10, 60).tolist(), key=loss)


def labelled_sample(docs: DataFrame, per_language: int) -> list[tuple[bytes, str]]:
    """About ``per_language`` different texts of each language, chosen by a hash of the text."""
    rows = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    number = F.xxhash64("text", F.lit(1))
    texts = rows.select("lang", number.alias("number")).distinct()
    counts = {r.lang: r["count"] for r in texts.groupBy("lang").count().collect()}
    if not counts:
        return []
    share = F.create_map(
        *[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)]
    )
    draw = F.pmod(number, F.lit(1_000_000)) / 1_000_000
    chosen = rows.where(draw < share[F.col("lang")]).distinct().collect()
    return sorted((r.text.encode(), r.lang) for r in chosen)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    keep: list[str] | None = None,
    into: str = "guess",
    min_score: float = 0.5,
) -> DataFrame:
    """Add to each document its language, the calibrated probability and whether to reject it.

    The column ``into`` holds ``language``, ``score`` and ``rejected``. ``keep``
    names the columns to return, all by default. Texts that are null, empty or
    without any letter get the language ``und`` with score 0 and are rejected; so
    does every text under a model trained on nothing. Texts whose best score is
    below ``min_score`` keep their language but are rejected. Repeated rows get the
    same result each. A column named ``into`` is replaced.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() != into.lower()]
    letters = F.col(quoted(text)).cast("string").rlike(r"\p{L}")

    @F.arrow_udf(GUESS)
    def guess(bodies: pa.Array) -> pa.Array:
        found = []
        for body in bodies:
            language, score = UNKNOWN, 0.0
            if body.is_valid and model.languages:
                language, score = model.predict(body.as_py())
            found.append((language, score, language == UNKNOWN or score < min_score))
        give_memory_back()
        return pa.array([dict(zip(GUESS_ARROW.names, row, strict=True)) for row in found], GUESS_ARROW)

    return docs.select(*map(quoted, keep), guess(F.when(letters, binary_text(docs, text))).alias(into))


def left_out(id_column: str = "doc_id"):
    """Documents never used for training: a fifth of them, by a checksum of the id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0


def language_model(docs: DataFrame, per_language: int = 200) -> LanguageModel:
    """Train on about ``per_language`` labelled documents of each language."""
    return train(labelled_sample(docs.where(~left_out()), per_language))


def document_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_language(docs, language_model(docs), keep=["doc_id"])
    return found.select(
        "doc_id",
        left_out().alias("held_out"),
        F.col("guess.language").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )
