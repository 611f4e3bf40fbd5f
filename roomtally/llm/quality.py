"""Document quality from overlapping heuristic labellers and a hashed linear scorer.

Each labeller votes bad, good or nothing on a document. Expectation-maximisation
estimates how often each is right from the votes' patterns over all documents;
known labels, where there are some, hold their documents' class fixed. The
posterior of a document's votes is the soft label on which a linear scorer over
hashed words and votes is trained, and the scorer decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAIN_ROWS = 10_000  # documents, about, on which the scorer is trained
FALSE_ALARMS = 0.01
_SYMBOLS = "#%&*$!|<>{}[]=~^\\"
#: Words that insult a person, in English, German, French and Spanish.
INSULTS = frozenset(
    """
    clown disgusting dumb fool idiot idiotic imbecile jerk loser moron moronic pathetic scum stupid trash vermin worthless
    abschaum arschloch depp dummkopf erbärmlich schwachkopf trottel versager widerlich wertlos
    abruti connard crétin débile dégoûtant imbécile minable ordure pathétique stupide
    asqueroso basura escoria estúpido idiota imbécil inútil patético tonto
    """.split()
)
_STRETCH = 200  # words among which different ones are counted
BAD, GOOD, NONE = "1", "0", "-"


def _vote(value: float, good_to: float, bad_from: float) -> str:
    return GOOD if value <= good_to else BAD if value >= bad_from else NONE


def _repeated(words: list[str]) -> float:
    """Share of words that stood before in the same stretch, over all stretches, so that it doesn't grow with the text."""
    return 1 - sum(len(set(words[i : i + _STRETCH])) for i in range(0, len(words), _STRETCH)) / len(words)


def read_text(text: str) -> tuple[str, Counter[str]]:
    """The labellers' votes, one character each, and how often the document has each word, in lower case."""
    words = text.split()
    distinct = Counter()
    for word, count in Counter(words).items():
        distinct[word.strip(".,;:!?\"'()").lower()] += count
    if not words:
        return BAD * 5 + NONE, distinct
    size = len(words)
    votes = (
        _vote(sum(map(text.count, _SYMBOLS)) / size, 0.05, 0.3),  # symbols
        _vote(sum(map(str.isupper, words)) / size, 0.1, 0.3),  # capitals
        _vote(sum(map(eq, words, words[1:])) / size, 0.05, 0.2),  # a word after itself
        _vote(_repeated(words), 0.4, 0.7),  # few different words
        _vote(-(text.count(".") + text.count(",")) / size, -0.08, -0.03),  # no sentences
        GOOD if distinct.keys().isdisjoint(INSULTS) else BAD,
    )
    return "".join(votes), distinct


def estimate_posteriors(
    patterns: list[str], counts: np.ndarray, known: np.ndarray, rounds: int = 200
) -> dict[str, float]:
    """Probability that a document with each pattern of votes is bad.

    ``counts`` are documents per row of ``patterns``; ``known`` is 1 (bad), 0 (good)
    or NaN (unlabelled). Documents are bad in different ways, and a labeller only sees
    its own, so there is one class of good documents and one of bad ones for each
    labeller. Votes count as independent given the class. No labeller is taken to call
    more than :data:`FALSE_ALARMS` of the good documents bad: otherwise faults that only
    one labeller sees would pass for its errors.
    """
    votes = np.array([[vote == value for vote in pattern for value in (BAD, GOOD, NONE)] for pattern in patterns], float)
    bad_votes = votes[:, ::3]
    classes = np.column_stack([~bad_votes.any(1), bad_votes]) + 0.01
    possible = np.column_stack([known != 1] + [known != 0] * bad_votes.shape[1])
    share = free = classes / classes.sum(1, keepdims=True)
    for _ in range(rounds):
        share = np.where(possible, share, 0)
        weights = share / share.sum(1, keepdims=True) * counts[:, None]
        seen = (weights.T @ votes).reshape(weights.shape[1], -1, 3) + 0.1
        seen[0, :, 0] = np.minimum(seen[0, :, 0], FALSE_ALARMS * seen[0].sum(1))
        rates = np.log(seen / seen.sum(2, keepdims=True)).reshape(len(seen), -1)
        logs = votes @ rates.T + np.log(weights.sum(0) + 1)
        free = np.exp(logs - logs.max(1, keepdims=True))
        free /= free.sum(1, keepdims=True)
        share = np.maximum(free, 1e-12)
    return dict(zip(patterns, (1 - free[:, 0]).tolist()))


def _features(votes: str, counts: Counter[str]) -> list[int]:
    """Hashes of the words, the votes, and beginnings that several words share and that a hundredth of the text has.

    The beginnings stand for one stem in many forms. Their share is one of all
    words, repeated ones too, because it stays level as a text grows.
    """
    found = [word.encode("utf-8", "replace") for word in counts]
    found += [f"{i} {vote}".encode() for i, vote in enumerate(votes)]
    least = counts.total() / 100
    for length in (4, 5):
        forms, begun = Counter([word[:length] for word in counts]), Counter()
        for word, count in counts.items():
            begun[word[:length]] += count
        found += [f"{start} *".encode("utf-8", "replace") for start, count in begun.items() if count >= least and forms[start] > 1]
    return list(map(crc32, found))


def fit_scorer(
    rows: list[np.ndarray], labels: np.ndarray, trust: np.ndarray, strength: float = 5.0, most: int = 500
) -> tuple[dict[int, float], float]:
    """Logistic regression over hashed features: weight of each feature, and the intercept.

    ``labels`` are probabilities of being bad, ``trust`` weighs the rows.
    Only features whose documents' labels differ clearly from the rest
    (``strength`` standard errors) get a weight, so that rare words stay neutral. Of
    these, the ``most`` that differ most clearly are used, which bounds the model's size.
    """
    if not rows:
        return {}, -1.0
    features, places = np.unique(np.concatenate(rows), return_inverse=True)
    owners = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    mean, seen = np.average(labels, weights=trust), np.bincount(places, trust[owners])
    surprise = np.bincount(places, (trust * labels)[owners]) - seen * mean
    kept = np.flatnonzero(np.abs(surprise) > strength * np.sqrt(seen * mean * (1 - mean) + 1e-9))
    kept = kept[np.argsort(-np.abs(surprise[kept]) / np.sqrt(seen[kept]))][:most]
    column = np.full(len(features), -1)
    column[kept] = np.arange(len(kept))
    used = column[places] >= 0
    table = np.zeros((len(rows), len(kept) + 1))
    table[owners[used], column[places][used]] = 1
    table[:, -1] = 1
    weights = np.zeros(table.shape[1])
    ridge = np.full(len(weights), 0.1)
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(table @ weights, -30, 30)))
        slope = table.T @ (trust * (guess - labels)) + ridge * weights
        curve = (table.T * trust * np.maximum(guess * (1 - guess), 1e-4)) @ table + np.diag(ridge)
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return dict(zip(features[kept].tolist(), weights[:-1].tolist())), float(weights[-1])


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    return (text.as_py() or "" for text in batch.column(batch.schema.get_field_index("text")))


def train_scorer(docs: DataFrame, labels: DataFrame | None = None, train_rows: int = TRAIN_ROWS) -> tuple[dict[int, float], float]:
    """Fit the labellers' accuracies on all documents and the scorer on about ``train_rows`` of them.

    ``docs`` has ``doc_id`` and ``text``. ``labels`` may have ``doc_id``, ``quality``
    and ``toxic``: a document of quality 0 or with toxic 1 is bad. The driver
    receives one row per pattern of votes, and the sample's hashed features.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([read_text(text)[0] for text in _texts(batch)], pa.string())], ["doc_id", "votes"]
            )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [read_text(text) for text in _texts(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([votes for votes, _ in read], pa.string()),
                    pa.array([_features(*r) for r in read], pa.list_(pa.int64())),
                ],
                ["doc_id", "votes", "features"],
            )

    texts = docs.select("doc_id", "text")
    if labels is None:
        labels = docs.sparkSession.createDataFrame([], "doc_id bigint, quality int, toxic int")
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).when(F.col("quality").isNotNull(), 0)
    known = labels.groupBy("doc_id").agg(F.max(bad).alias("bad"))
    voted = texts.mapInArrow(vote, "doc_id bigint, votes string").join(known, "doc_id", "left")
    patterns = voted.groupBy("votes", "bad").count().orderBy("votes", "bad").collect()
    total = sum(row["count"] for row in patterns)
    posterior = estimate_posteriors(
        [row.votes for row in patterns] or [NONE * 6],
        np.array([row["count"] for row in patterns] or [1], float),
        np.array([np.nan if row.bad is None else row.bad for row in patterns] or [np.nan], float),
    )
    slots = max(1, total // train_rows)
    sampled = F.pmod(F.xxhash64("doc_id"), F.lit(slots)) == 0
    sample = texts.where(sampled).mapInArrow(hashed, "doc_id bigint, votes string, features array<bigint>")
    # A known label replaces the posterior, which then counts for less.
    sample = sample.join(known.where(sampled), "doc_id", "left").select("votes", "features", "bad")
    rows = sample.toArrow()
    features = [row.values.to_numpy().astype(np.uint32) for row in rows["features"]]
    guessed = np.array([posterior.get(votes, 0.5) for votes in rows["votes"].to_pylist()])
    bad = rows["bad"].to_numpy().astype(float)
    trust = np.where(np.isnan(bad) & ~np.isnan(bad).all(), 0.1, 1.0)
    return fit_scorer(features, np.where(np.isnan(bad), guessed, bad), trust)


def _bad_score(text: str, weights: dict[int, float], intercept: float) -> float:
    return intercept + sum(weights.get(feature, 0.0) for feature in _features(*read_text(text)))


def score_documents(docs: DataFrame, scorer: tuple[dict[int, float], float]) -> DataFrame:
    """Per document ``doc_id``, ``score`` (the probability that it is good) and ``accepted``.

    Null and empty texts count as having bad form; repeated rows and null ids give a row each.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bad = np.array([_bad_score(text, *scorer) for text in _texts(batch)], float)
            good = 1 / (1 + np.exp(np.clip(bad, -50, 50)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(good), pa.array(good >= 0.5)], ["doc_id", "score", "accepted"]
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, accepted boolean")


def keep_accepted(docs: DataFrame, scorer: tuple[dict[int, float], float]) -> DataFrame:
    """The documents that the scorer accepts, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([_bad_score(text, *scorer) <= 0 for text in _texts(batch)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
