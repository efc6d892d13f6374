"""A small convolutional text classifier for toxic documents.

Words become sums of hashed vectors for the word and its beginnings, so inflected forms of
a word seen in training are recognised. Filters over one, two and three words are
max-pooled over the whole text. The network is trained on all labelled documents: tasks
train on groups of them in numpy, and after each pass their changes are averaged. It then
scores every document in parallel. Thresholds are calibrated for each language, which is
guessed from the text itself.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from lawsift.operators.common import bounded_broadcast
from lawsift.session import run_dir

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BUCKETS = 1 << 17
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
BEGINNINGS = (4, 5, 6)
CUTOFF = 0.3
# Labelled documents, about, that one task trains on between two averages.
GROUP_DOCUMENTS = 2000
# Words remembered by one Python worker before it starts afresh (about 60 MB).
MEMO_WORDS = 250_000

# Frequent words by which the language of a text is guessed.
LANGUAGE_WORDS = {
    "en": ["the", "of", "and", "to", "is", "that", "it", "was", "with", "this", "by", "for"],
    "de": ["der", "die", "das", "und", "ist", "von", "den", "dem", "nicht", "mit", "ein", "eine"],
    "fr": ["le", "les", "des", "et", "du", "une", "est", "qui", "pour", "dans", "au", "sur"],
    "es": ["el", "los", "las", "y", "del", "una", "por", "con", "se", "para", "su", "lo"],
}
_PUNCTUATION = ".,;:!?\"'()[]{}<>|*#%&$«»“”…-"


def word_features(word: str) -> list[int]:
    """Hash buckets of a word and of its beginnings, filled up with the empty bucket 0."""
    bare = word.strip(_PUNCTUATION).lower()
    parts = [f"{bare}$", *(bare[:n] for n in BEGINNINGS if len(bare) >= n)] if bare else []
    found = [zlib.crc32(p.encode("utf-8")) % (BUCKETS - 1) + 1 for p in parts]
    return found + [0] * (1 + len(BEGINNINGS) - len(found))


def guess_language(counts: np.ndarray) -> int:
    """Index of the language with most frequent words; the number of languages if there are none."""
    return int(counts.argmax()) if counts.max() > 0 else len(LANGUAGE_WORDS)


class ToxicityModel:
    """Embeddings, filters, output weights and a threshold for each language."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.embeddings = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
        self.filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.embeddings[0] = 0
        for f in self.filters:
            f[:, 0, : FILTERS // 2] = np.abs(f[:, 0, : FILTERS // 2])
        self.bias = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
        self.offset = -1.0
        self.thresholds = np.zeros(len(LANGUAGE_WORDS) + 1)

    def parameters(self) -> np.ndarray:
        """All that training changes, in rows of ``DIMENSIONS`` numbers; the embeddings come first."""
        rest = np.concatenate([*(f.ravel() for f in self.filters), self.bias, self.output, [self.offset]])
        rest = np.append(rest, np.zeros(-len(rest) % DIMENSIONS))
        return np.concatenate([self.embeddings, rest.reshape(-1, DIMENSIONS)]).astype(np.float64)

    def change(self, rows: np.ndarray, by: np.ndarray) -> None:
        """Add ``by`` to these rows of ``parameters``."""
        parameters = self.parameters()
        parameters[rows] += by
        self.embeddings = parameters[:BUCKETS].astype(np.float32)
        rest = parameters[BUCKETS:].ravel()
        sizes = [*(f.size for f in self.filters), self.bias.size, self.output.size, 1]
        *filters, bias, output, offset = np.split(rest[: sum(sizes)], np.cumsum(sizes)[:-1])
        self.filters = [new.reshape(f.shape).astype(np.float32) for new, f in zip(filters, self.filters, strict=True)]
        self.bias, self.output, self.offset = bias.astype(np.float32), output.astype(np.float32), float(offset[0])

    def vectors(self, features: np.ndarray) -> np.ndarray:
        """One vector per row of word features: the mean of its hashed vectors."""
        known = np.maximum((features > 0).sum(axis=1, keepdims=True), 1)
        return self.embeddings[features].sum(axis=1) / known

    def score(self, logits: np.ndarray, languages: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1 that reach ``CUTOFF`` just where a logit reaches its language's threshold."""
        shifted = logits - self.thresholds[languages] + np.log(CUTOFF / (1 - CUTOFF))
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


class TextScorer:
    """Scores texts with a trained model; what filters give for a word is computed once per word."""

    def __init__(self, model: ToxicityModel, memo_words: int = MEMO_WORDS):
        self.model, self.memo_words = model, memo_words
        self.matrix = np.concatenate([f[k] for f in model.filters for k in range(len(f))], axis=1)
        self.language_of = {w: i for i, words in enumerate(LANGUAGE_WORDS.values()) for w in words}
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {"": 0}  # row 0 is padding
        self.rows = np.zeros((1 << 12, self.matrix.shape[1]), np.float32)
        self.languages = np.full(1 << 12, -1, np.int8)

    def _learn(self, words: list[str]) -> None:
        first, last = len(self.index), len(self.index) + len(words)
        while last > len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
            self.languages = np.concatenate([self.languages, np.full_like(self.languages, -1)])
        self.rows[first:last] = self.model.vectors(np.array([word_features(w) for w in words])) @ self.matrix
        self.languages[first:last] = [self.language_of.get(w.strip(_PUNCTUATION).lower(), -1) for w in words]
        self.index.update(zip(words, range(first, last), strict=True))

    def logits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Logit and guessed language of every text, over all its words."""
        if len(self.index) > self.memo_words:
            self.forget()
        split = [t.split() for t in texts]
        if new := set().union(*split).difference(self.index):
            self._learn(sorted(new))
        logits, languages = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
        for i, words in enumerate(split):
            at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
            known = self.languages[at]
            languages[i] = guess_language(np.bincount(known[known >= 0], minlength=len(LANGUAGE_WORDS)))
            logits[i] = self.model.offset + self._pooled(at) @ self.model.output
        return logits, languages

    def _pooled(self, at: np.ndarray, block: int = 50_000) -> np.ndarray:
        """Largest response of every filter; long texts go through in overlapping blocks."""
        reach = max(WIDTHS) - 1
        at = np.concatenate([at, np.zeros(reach + (len(at) == 0), np.int64)])  # so short texts fill the widest filter
        best = np.full(len(self.model.bias), -np.inf, np.float32)
        for start in range(0, len(at) - reach, block):
            rows = self.rows[at[start : start + block + reach]]
            n, column, maxima = len(rows) - reach, 0, []
            for width in WIDTHS:
                total = 0.0
                for k in range(width):
                    total = total + rows[k : k + n, column : column + FILTERS]
                    column += FILTERS
                maxima.append(total.max(axis=0))
            best = np.maximum(best, np.concatenate(maxima))
        return np.maximum(best + self.model.bias, 0)


def _restored(state: dict) -> ToxicityModel:
    """A model from its plain arrays, since workers may lack this package."""
    model = ToxicityModel.__new__(ToxicityModel)
    vars(model).update({name: value.copy() if isinstance(value, np.ndarray) else value for name, value in state.items()})
    model.filters = [f.copy() for f in model.filters]
    return model


def _text_features(text: str, known: dict[str, list[int]]) -> np.ndarray:
    """The features of every word; ``known`` remembers those of earlier words."""
    if len(known) > MEMO_WORDS:
        known.clear()
    words = text.split()
    found = [known[w] if w in known else known.setdefault(w, word_features(w)) for w in words]
    return np.array(found, np.int32).reshape(len(words), 1 + len(BEGINNINGS))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents, and in how many toxic ones, each feature occurs."""
    with_feature, with_toxic, known = np.zeros(BUCKETS), np.zeros(BUCKETS), {}
    for batch in batches:
        for text, is_toxic in zip(batch["text"], batch["toxic"], strict=True):
            found = np.unique(_text_features(text, known))
            with_feature[found] += 1
            with_toxic[found] += is_toxic
    at = np.flatnonzero(with_feature)
    yield pd.DataFrame({"feature": at, "docs": with_feature[at], "toxic": with_toxic[at]})


def _weigh_evidence(model: ToxicityModel, rows: DataFrame, prior: float, doubt: float = 8.0) -> None:
    """Start the first dimension of every hashed vector from how much oftener it occurs in toxic texts."""
    counts = rows.select("text", "toxic").mapInPandas(_count_features, "feature int, docs double, toxic double")
    found = counts.groupBy("feature").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")).toPandas()
    with_feature, with_toxic = np.zeros(BUCKETS), np.zeros(BUCKETS)
    with_feature[found["feature"]], with_toxic[found["feature"]] = found["docs"], found["toxic"]
    prior = min(max(prior, 0.01), 0.99)
    share = (with_toxic + doubt * prior) / (with_feature + doubt)
    model.embeddings[:, 0] = np.log(share / (1 - share)) - np.log(prior / (1 - prior))
    model.embeddings[0] = 0


def _descend(model: ToxicityModel, docs: list[np.ndarray], toxic: np.ndarray, share: float, step: float, seed: int) -> None:
    """Stochastic gradient descent; through max pooling only the strongest window of a filter learns."""
    reach = max(WIDTHS) - 1
    weight = {1: 0.5 / max(share, 0.01), 0: 0.5 / max(1 - share, 0.01)}
    for d in np.random.default_rng(seed).permutation(len(docs)):
        features = np.concatenate([docs[d], np.zeros((reach + (len(docs[d]) == 0), docs[d].shape[1]), docs[d].dtype)])
        x = model.vectors(features)
        n = len(x) - reach
        responses = [sum(x[k : k + n] @ f[k] for k in range(len(f))) for f in model.filters]
        strongest = [r.argmax(axis=0) for r in responses]
        pooled = np.concatenate([r.max(axis=0) for r in responses]) + model.bias
        active = np.maximum(pooled, 0)
        logit = float(np.clip(model.offset + active @ model.output, -30, 30))
        error = (1 / (1 + np.exp(-logit)) - toxic[d]) * weight[int(toxic[d])]
        inner = error * model.output * (pooled > 0)
        model.output -= step * (error * active + 1e-4 * model.output)
        model.offset -= step * error
        model.bias -= step * inner
        for w, f in enumerate(model.filters):
            back = inner[w * FILTERS : (w + 1) * FILTERS]
            for k in range(len(f)):
                at = strongest[w] + k
                into_words = back[:, None] * f[k].T
                f[k] -= step * back * x[at].T
                found = features[at]
                part = into_words / np.maximum((found > 0).sum(axis=1, keepdims=True), 1)
                np.subtract.at(model.embeddings, found, step * part[:, None, :])
        model.embeddings[0] = 0


def _train(model: ToxicityModel, rows: DataFrame, size: int, share: float, epochs: int, rate: float) -> None:
    """Pass over all ``rows`` several times; after each pass, the changes that the groups made are averaged.

    A parameter is averaged over the groups that changed it, so a rare word learns as fast as
    a frequent one.
    """
    numbers = [f"d{i}" for i in range(DIMENSIONS)]
    schema = ", ".join(f"{n} double" for n in numbers) + ", parameter int"
    groups = -(-size // GROUP_DOCUMENTS)
    grouped = rows.select("doc_id", "text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit("group")), F.lit(groups)).alias("group"))

    def trainer(state: Broadcast, epoch: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
        def changes(group: pd.DataFrame) -> pd.DataFrame:
            group = group.sort_values("doc_id")
            trained, known = _restored(state.value), {}
            before = trained.parameters()
            docs = [_text_features(text, known) for text in group["text"]]
            _descend(trained, docs, group["toxic"].to_numpy(), share, rate / (1 + epoch), seed=11 + epoch)
            change = trained.parameters() - before
            changed = np.flatnonzero(change.any(axis=1))
            return pd.DataFrame(change[changed], columns=numbers).assign(parameter=changed)

        return changes

    for epoch in range(epochs):
        state = rows.sparkSession.sparkContext.broadcast(vars(model))
        made = grouped.groupBy("group").applyInPandas(trainer(state, epoch), schema)
        mean = made.groupBy("parameter").agg(*[F.avg(n).alias(n) for n in numbers]).toPandas()
        model.change(mean["parameter"].to_numpy(), mean[numbers].to_numpy())


def _best_threshold(counts: pd.DataFrame) -> float:
    """The threshold with the best F1, in the middle of its gap between two logits."""
    counts = counts.groupby("logit")[["toxic", "clean"]].sum().sort_index(ascending=False)
    logits, hits, alarms = counts.index.to_numpy(), counts["toxic"].cumsum(), counts["clean"].cumsum()
    best = int((2 * hits / (hits + alarms + counts["toxic"].sum())).to_numpy().argmax())
    return float((logits[best] + (logits[best + 1] if best + 1 < len(logits) else logits[best] - 2)) / 2)


def _set_thresholds(model: ToxicityModel, rows: DataFrame) -> None:
    """Count all ``rows`` by language, label and logit, to three decimals, and take the best threshold of each language."""
    state = rows.sparkSession.sparkContext.broadcast(vars(model))

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = TextScorer(_restored(state.value))
        for batch in batches:
            for start in range(0, len(batch), 512):
                some = batch.iloc[start : start + 512]
                found, languages = scorer.logits(list(some["text"]))
                yield pd.DataFrame({"language": languages, "logit": found.round(3), "toxic": some["toxic"].to_numpy()})

    scored = rows.select("text", "toxic").mapInPandas(logits, "language int, logit double, toxic int")
    counts = scored.groupBy("language", "logit").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).toPandas()
    model.thresholds[:] = _best_threshold(counts)
    for language in range(len(LANGUAGE_WORDS)):
        own = counts[counts["language"] == language]
        if own["toxic"].sum() >= 10 and own["clean"].sum() >= 10:
            model.thresholds[language] = _best_threshold(own)


def fit_toxicity(docs: DataFrame, labels: DataFrame, work_dir: str, epochs: int = 4) -> ToxicityModel:
    """Train on all documents (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Their ids deal them into three parts: word evidence is counted on the first, the network
    learns on the second, and both give way to the third for the thresholds. Only sums over
    documents reach the driver. Null labels are ignored, and a document labelled twice is
    toxic if one label says so. With no toxic or no clean text there is nothing to learn and
    every document scores low. The labelled texts are kept in ``work_dir``, a new folder on
    shared storage.
    """
    marked = (
        labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    )
    marked = bounded_broadcast(marked=marked)["marked"]
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(3)).cast("int")
    texts.join(marked, "doc_id").dropDuplicates(["doc_id"]).withColumn("part", part).write.parquet(f"{work_dir}/labelled")
    rows = docs.sparkSession.read.parquet(f"{work_dir}/labelled")

    model = ToxicityModel()
    sizes = {(r["part"], r["toxic"]): r["n"] for r in rows.groupBy("part", "toxic").agg(F.count("*").alias("n")).collect()}
    if len({toxic for _, toxic in sizes}) < 2:
        model.thresholds[:] = 1e3
        return model
    if len(sizes) == 6:
        parts = [rows.where(F.col("part") == p) for p in range(3)]
        clean, toxic = ([sizes[p, label] for p in range(3)] for label in (0, 1))
    else:  # too few to divide
        parts = [rows] * 3
        clean, toxic = ([sum(n for (_, y), n in sizes.items() if y == label)] * 3 for label in (0, 1))
    shares = [t / (t + c) for t, c in zip(toxic, clean, strict=True)]
    _weigh_evidence(model, parts[0], shares[0])
    _train(model, parts[1], toxic[1] + clean[1], shares[1], epochs, rate=0.02)
    _set_thresholds(model, parts[2])
    return model


def train_model(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Fit a model to a list of labelled texts."""
    spark = SparkSession.active()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    return fit_toxicity(docs, labels, run_dir(spark, "toxicity"))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A column for ``docs`` with the score of its whole ``text``; null texts count as empty."""
    # Plain arrays, since workers may lack this package.
    state = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = TextScorer(_restored(state.value))
        for batch in batches:
            scores = []
            for start in range(0, len(batch), 512):
                logits, languages = scorer.logits([t or "" for t in batch.iloc[start : start + 512]])
                scores.append(scorer.model.score(logits, languages))
            yield pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return score(F.coalesce(docs[text].cast("string"), F.lit("")))


def remove_toxic(docs: DataFrame, model: ToxicityModel, cutoff: float = CUTOFF) -> DataFrame:
    """The rows of ``docs`` that score below ``cutoff``; all columns are kept."""
    return docs.where(toxicity_score(docs, model) < cutoff)
