"""Toxicity by compression distance to toxic and ordinary text.

Two zstandard dictionaries are made separately from labelled documents, one from
toxic and one from ordinary texts. A window, one word with the spaces around it,
is compressed with each; the bytes that the toxic dictionary saves show how toxic
it is. A document's windows are counted by saved bytes, and thresholds on these
shares are calibrated to probabilities.

Null and empty texts have no windows and get the probability of such a text.
Repeated rows score alike, and columns other than the text play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskbeam.llm.labels import training_labels

MARKS = b".,;:!?#$%&*|()[]\"'"
WORD = re.compile(rb"[^\s.,;:!?#$%&*|()\[\]\"']+")
#: Follows each window and ends both dictionaries; zstandard finds no matches in a block's last bytes.
FILLER = bytes(range(128, 176))
MOST_SAVED, MEMORY = 12, 700_000


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray


class Windows:
    """Compares windows under both dictionaries, remembering those seen."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        settings = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2, min_match=4, window_log=22, chain_log=18, hash_log=18, search_log=8,
            target_length=64, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        self.compressors = []
        for text in (ordinary, toxic):
            words = zstandard.ZstdCompressionDict(text + FILLER, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
        self.known: dict[str, int] = {}

    def saved(self, word: str) -> int:
        """Bytes that the toxic dictionary saves on a word, from 0 to ``MOST_SAVED``."""
        if word not in self.known:
            window = b" " + word.encode().strip(MARKS) + b" " + FILLER
            ordinary, toxic = (len(c.compress(window)) for c in self.compressors)
            self.known[word] = min(max(ordinary - toxic, 0), MOST_SAVED)
        return self.known[word]

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text, the share of its words that save at least 1, 2, ... bytes."""
        words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        if len(self.known) > MEMORY:
            self.known.clear()
        saved = np.array([self.saved(w) for w in coded.dictionary.to_pylist()], np.int64)[coded.indices.to_numpy()]
        lengths = np.diff(words.offsets.to_numpy())
        text = np.repeat(np.arange(len(texts)), lengths)
        counts = np.bincount(text * (MOST_SAVED + 1) + saved, minlength=len(texts) * (MOST_SAVED + 1))
        counts = counts.reshape(len(texts), -1)[:, ::-1].cumsum(1)[:, ::-1][:, 1:]
        return counts / np.maximum(lengths, 20)[:, None]


def dictionary(texts: Iterable[str], least: int = 4) -> bytes:
    """The words of one class found in at least ``least`` different surroundings, most frequent last.

    Surroundings are the words before and after; copies of a text add none.
    """
    seen, words = set(), Counter()
    for text in texts:
        found = WORD.findall(text.lower().encode())
        for around in zip([b"", *found], found, [*found[1:], b""]):
            if (key := hash(around)) not in seen:
                seen.add(key)
                words[around[1]] += 1
    return b"".join(b" %b " % word for n, word in sorted((n, word) for word, n in words.items() if n >= least))


def _inputs(shares: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(shares)), np.log1p(1000 * shares)])


def _logistic(x: np.ndarray, y: np.ndarray, importance: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    penalty = ridge * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = importance * np.maximum(p * (1 - p), 1e-6)
        weights = weights + np.linalg.solve((x * curve[:, None]).T @ x + penalty + 1e-9 * np.eye(len(weights)), x.T @ (importance * (y - p)) - penalty @ weights)
    return weights


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 20_000
) -> ToxicityModel | None:
    """Make the dictionaries and thresholds from labelled documents outside the held-out fifth.

    Args:
        documents: at least ``doc_id`` and ``text``.
        labels: ``doc_id`` and ``toxic`` (0 or 1).
        sample: labelled ids drawn of each class; with ``longest``, the most
            characters learned from one text, it bounds what the driver reads.
            Scores are always those of whole texts.

    Returns:
        The model, or None unless both classes have documents. Two thirds of
        the sample make the dictionaries, the rest sets the thresholds.
    """
    known = training_labels(labels, "toxic")
    share = known.agg(F.avg("label")).first()[0]
    drawn = F.xxhash64("labelled")
    chosen = known.where("label = 1").orderBy(drawn, "labelled").limit(sample).union(
        known.where("label = 0").orderBy(drawn, "labelled").limit(sample)
    )
    texts = (
        documents.select("doc_id", "text")
        .where(F.length("text") > 0)
        .join(F.broadcast(chosen.distinct()), F.col("doc_id") == F.col("labelled"))
        .select("doc_id", F.substring("text", 1, longest).alias("text"), "label")
        .orderBy(F.xxhash64("doc_id", "text"))
        .limit(2 * sample)
        .collect()
    )
    if not share or len({r.label for r in texts}) < 2:
        return None
    return learned([r.text for r in texts], np.array([r.label for r in texts]), share)


def learned(texts: list[str], labels: np.ndarray, share: float) -> ToxicityModel:
    """The model of labelled texts in random order, when ``share`` of all texts are toxic."""
    check = np.arange(len(texts)) % 3 == 0
    toxic = [text for text, label, later in zip(texts, labels, check) if label and not later]
    usual = [text for text, label, later in zip(texts, labels, check) if not label and not later]
    ordinary, toxic = dictionary(usual), dictionary(toxic, max(4, len(toxic) // 100))
    if len(set(labels[check])) < 2:
        check[:] = True
    y = labels[check]
    shares = Windows(ordinary, toxic).shares(pa.array([text for text, later in zip(texts, check) if later]))
    importance = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return ToxicityModel(ordinary, toxic, _logistic(_inputs(shares), y, importance))


_windows: dict[tuple[int, int], Windows] = {}


def toxicity_column(text: Column | str, model: ToxicityModel | None) -> Column:
    """The probability that a whole text is toxic; 0 without a model."""
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        key = (hash(model.ordinary), hash(model.toxic))
        if key not in _windows:
            _windows.clear()
            _windows[key] = Windows(model.ordinary, model.toxic)
        found = [np.zeros(0)]
        for i in range(0, len(texts), 1000):
            x = _inputs(_windows[key].shares(texts[i : i + 1000])) @ model.weights
            found.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
        return pa.array(np.concatenate(found))

    return score(text)
