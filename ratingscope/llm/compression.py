"""A text classifier that asks which of two dictionaries compresses a text better.

One dictionary holds excerpts of texts labelled 1, the other of texts labelled 0. The
difference of the compressed sizes, for each byte of the text, becomes a score from
0 to 1 by a curve fitted to other labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from ratingscope.llm.batches import chunks, text_column

SAMPLE = 6000              # labelled texts that a classifier learns from, at most
EXCERPT = 500              # characters of each that go into a dictionary
DICTIONARY_BYTES = 1 << 18
BLOCK = 800                # bytes compressed at once, so that long texts can't lean on their own beginning
LEVEL = 4


@dataclass(frozen=True)
class Classifier:
    dictionaries: tuple[bytes, bytes]  # of texts labelled 0 and 1
    slope: float
    offset: float

    def margins(self, texts: Iterable[str]) -> np.ndarray:
        """Bytes that the dictionary of label 1 saves over the other, for each byte of the text."""
        if not all(self.dictionaries):
            return np.array([0.0 for _ in texts])
        tools = []
        for content in self.dictionaries:
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            tools.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False).compress)
        bad, good = tools
        out = []
        for text in texts:
            raw, saved = text.encode(), 0
            for at in range(0, len(raw), BLOCK):
                block = raw[at:at + BLOCK]
                saved += len(bad(block)) - len(good(block))
            out.append(saved / (len(raw) + 20))
        return np.array(out)

    def scores(self, texts: Iterable[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(texts) + self.offset, -30, 30)))


def fit_curve(margins: np.ndarray, labels: np.ndarray, steps: int = 100) -> tuple[float, float]:
    """Slope and offset of a logistic curve in which both labels weigh the same; flat when one is missing."""
    share = labels.mean() if len(labels) else 0.5
    if share in (0, 1) or len(labels) == 0 or not margins.std():
        return 0.0, 0.0
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    x = np.stack([margins / margins.std(), np.ones(len(margins))], axis=1)
    curve, ridge = np.zeros(2), np.eye(2) * 1e-3 * len(labels)
    for _ in range(steps):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - ridge @ curve
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
        curve = curve + step / max(1.0, np.abs(step).max())  # short steps, as separable labels make the curve steep
    return float(curve[0] / margins.std()), float(curve[1])


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", sample: int = SAMPLE) -> Classifier:
    """A classifier from `labels` (an id and a column `label` of 0 and 1) over the texts of `docs`.

    It learns from at most `sample` labelled texts, chosen by a hash of their ids:
    half fill the dictionaries and half fit the curve. Null labels and ids are
    left out. If a label is missing, every text scores 0.5.
    """
    key = F.col(f"`{id_column}`")
    order = F.xxhash64(key)
    chosen = (labels.where(key.isNotNull() & F.col("label").isin(0, 1)).select(key, F.col("label").cast("int"))
              .orderBy(order, key, "label").limit(sample))
    text = F.coalesce("text", F.lit(""))
    start = F.pmod(order, F.greatest(F.length(text) - EXCERPT, F.lit(1))).cast("int") + 1
    texts = docs.join(F.broadcast(chosen), id_column).select("label", text.alias("text"), order.alias("order"), start.alias("start"))
    for_dictionary = F.pmod("order", F.lit(2)) == 0
    excerpts = (texts.where(for_dictionary).orderBy("order", "label")
                .select("label", F.substring("text", F.col("start"), F.lit(EXCERPT)).alias("text")).limit(sample).collect())
    joined = ["\n".join(r.text for r in excerpts if r.label == label).encode()[:DICTIONARY_BYTES] for label in (0, 1)]
    size = min(map(len, joined))
    blank = Classifier((joined[0][:size], joined[1][:size]), 0.0, 0.0)

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(blank.margins(text_column(part).to_pylist()))], ["label", "margin"])

    found = texts.where(~for_dictionary).select("label", "text").mapInArrow(measure, "label int, margin double").toArrow()
    slope, offset = fit_curve(found["margin"].to_numpy(), found["label"].to_numpy())
    return Classifier(blank.dictionaries, slope, offset)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """`docs` with its `text` replaced by `score`: how likely label 1 is, were both labels equally common.

    Null and empty texts get the score of an undecided text. `docs` must have no
    column `score`.
    """
    rest = [f for f in docs.schema.fields if f.name != "text"]
    names = [f.name for f in rest]
    shared = docs.sparkSession.sparkContext.broadcast(classifier)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, limit=1 << 20):
            scores = shared.value.scores(text_column(part).to_pylist())
            yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], pa.array(scores)], [*names, "score"])

    return docs.mapInArrow(rate, T.StructType([*rest, T.StructField("score", T.DoubleType())]))
