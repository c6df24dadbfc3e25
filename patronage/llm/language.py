"""Language identification by a convolutional network over bytes.

Filters of several widths slide over windows of fixed length; each filter's
highest response in a window feeds a softmax over languages.  A filter is a
table with one weight for each byte value and position, so applying it is a sum
of table look-ups.  The network is trained in numpy on a bounded sample of
labelled texts and then applied to every window of every text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patronage.llm.textbytes import blocks

WIDTHS, FILTERS, LENGTH = (2, 3, 4), 16, 256
PER_LANGUAGE = 750  # labelled documents of each language that training reads at most
PER_TEXT = 4        # windows of each that it uses
CALIBRATION = 100   # this many rightly named documents halve the pull of the lowest score to 0
UNKNOWN = "und"
_LETTER = regex.compile(r"\p{L}")


def windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows that cover each text whole, and the text of each.  The last one
    ends with its text; a shorter text is filled up with spaces."""
    sizes = np.diff(bounds)
    each = np.maximum(1, -(-sizes // LENGTH))
    text = np.repeat(np.arange(len(sizes)), each)
    place = (np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)) * LENGTH
    place = np.maximum(np.minimum(place, sizes[text] - LENGTH), 0)
    at = place[:, None] + np.arange(LENGTH)
    inside = at < sizes[text][:, None]
    padded = np.append(data, np.uint8(32))
    return padded[np.where(inside, bounds[:-1][text][:, None] + at, len(data))], text


class Network:
    """The trained weights; small enough to travel with each task."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS}
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def pooled(self, x: np.ndarray, places: bool = False):
        """Highest response of each filter per window, and where it stands."""
        best, where = [], []
        for width, table in self.filters.items():
            span = x.shape[1] - width + 1
            total = table[0].take(x[:, :span], axis=0)
            for j in range(1, width):
                total += table[j].take(x[:, j:j + span], axis=0)
            best.append(total.max(1))
            if places:
                where.append(total.argmax(1))
        return np.maximum(np.concatenate(best, 1), 0), where

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        z = pooled @ self.out + self.bias
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def train(self, x: np.ndarray, y: np.ndarray, steps: int = 700, batch: int = 64, rate: float = 0.05, seed: int = 0):
        """Gradient steps with a rate per weight (AdaGrad)."""
        rng = np.random.default_rng(seed)
        weights = [self.out, self.bias, *self.filters.values()]
        sums = [np.full_like(w, 1e-3) for w in weights]
        for _ in range(steps):
            pick = rng.integers(0, len(x), batch)
            pooled, where = self.pooled(x[pick], True)
            error = self.probabilities(pooled)
            error[np.arange(batch), y[pick]] -= 1
            error /= batch
            back = (error @ self.out.T) * (pooled > 0)
            gradients = [pooled.T @ error, error.sum(0)]
            columns = np.arange(FILTERS)
            for k, (width, table) in enumerate(self.filters.items()):
                gradient = np.zeros_like(table)
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(width):  # only the best place of each filter learns
                    seen = x[pick][np.arange(batch)[:, None], where[k] + j]
                    np.add.at(gradient[j], (seen, columns[None, :]), part)
                gradients.append(gradient)
            for w, s, g in zip(weights, sums, gradients):
                s += g * g
                w -= rate * g / np.sqrt(s)

    def predict(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Mean probabilities over each text's windows."""
        x, text = windows(data, bounds)
        p = np.concatenate([self.probabilities(self.pooled(x[i:i + 64])[0]) for i in range(0, len(x), 64)])
        total = np.zeros((len(bounds) - 1, p.shape[1]))
        np.add.at(total, text, p)
        return total / np.bincount(text, minlength=len(total))[:, None]


def _cut(batches):
    """Some windows of each text, drawn by its id."""
    for batch in batches:
        names, cut = [], []
        for doc_id, text, lang in zip(*(c.to_pylist() for c in batch.columns)):
            data = np.frombuffer(text.encode(), np.uint8)
            found, _ = windows(data, np.array([0, len(data)]))
            pick = np.random.default_rng(abs(doc_id)).permutation(len(found))[:PER_TEXT]
            names.append(lang)
            cut.append(found[pick].tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(cut, pa.binary())],
                                         names=["doc_id", "lang", "windows"])


def fit(labelled: DataFrame, sample: int = PER_LANGUAGE) -> Network | None:
    """Trains on at most ``sample`` rows of each language in ``labelled(doc_id,
    text, lang)``, taken in the order of a hash of doc_id, so rare languages are
    learned too.  Only the windows used leave Spark.  None without any usable row."""
    usable = labelled.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND length(text) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= sample).select("doc_id", "lang").distinct())
    rows = (usable.join(F.broadcast(chosen), ["doc_id", "lang"]).select("doc_id", "text", "lang")
            .mapInArrow(_cut, "doc_id long, lang string, windows binary").collect())
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, r.doc_id, r.windows))
    languages = sorted({r.lang for r in rows})
    number = {lang: i for i, lang in enumerate(languages)}
    x = [np.frombuffer(r.windows, np.uint8).reshape(-1, LENGTH) for r in rows]
    network = Network(languages)
    network.train(np.concatenate(x), np.repeat([number[r.lang] for r in rows], [len(w) for w in x]))
    return network


def identify(docs: DataFrame, network: Network | None) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every row of ``docs(doc_id, text)``.
    A null text or one without a letter is ``und`` with score 0, as is every
    text without a network."""
    def run(batches):
        for batch in batches:
            names, scores = [], []
            for row, data, bounds in blocks(batch.column(1)):
                p = network.predict(data, bounds) if network else np.zeros((len(bounds) - 1, 1))
                for text, best, score in zip(batch.column(1).slice(row, len(p)), p.argmax(1), p.max(1)):
                    known = network and text.is_valid and _LETTER.search(text.as_py())
                    names.append(network.languages[best] if known else UNKNOWN)
                    scores.append(float(score) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def lowest_score(labelled: DataFrame, found: DataFrame) -> float:
    """Lowest score of the rightly named ones among all rows of ``labelled(doc_id,
    text, lang)``, which training must not have seen; ``found`` is what
    ``identify`` says of them.  The fewer they are, the less they say about clean
    texts, and the nearer to 0 the result is drawn."""
    known = labelled.filter("lang IS NOT NULL AND length(text) > 0").select("doc_id", "lang")
    n, low = found.join(known, "doc_id").filter("lang_pred = lang").agg(F.count("*"), F.min("score")).first()
    return (low or 0.0) * n / (n + CALIBRATION)


def has_letter(text="text"):
    """Whether a text has a letter of any script."""
    return F.col(text).rlike(r"\p{L}")


def held_out(doc_id="doc_id"):
    """A fixed quarter of the documents, which training never sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def identify_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, and whether it was held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = identify(docs, fit(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
