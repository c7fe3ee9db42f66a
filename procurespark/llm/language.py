"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte trigrams of its lower-cased words,
weighted by TF-IDF and scaled to length one. The vectors of each language in a
labelled sample are clustered, and a text takes the language of the centroid with
the largest cosine. Short texts lie farther from their centroid than long ones, so
a text is rejected when it is farther from it than nearly all labelled texts of
similar size, whole ones and pieces. Size is the number of different trigrams, as a
repeated word tells nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurespark.llm.frames import bound_batches, free_name, map_columns, stored

UNKNOWN = "und"
SIZE = 4096
SIZE_CLASSES = SIZE.bit_length() + 1
NOTHING_REJECTED = np.zeros((0, SIZE_CLASSES))
SEPARATED = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # one row each, length one
    idf: np.ndarray
    least_cosine: np.ndarray  # for each centroid and size class; texts below it are rejected


def trigram_counts(text: str) -> np.ndarray | None:
    """Hashed trigram counts of the lower-cased words, or None when the text has no letter.

    Bytes of ASCII characters other than letters separate words. The whole text is read.
    """
    if not any(c.isalpha() for c in set(text)):
        return None
    words = text.lower().encode("utf-8", "replace").translate(SEPARATED).split()
    b = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    code = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(code >> np.uint32(32 - 12), minlength=SIZE).astype(np.float32)


def unit_vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.log1p(counts) * idf
    return v / max(float(np.linalg.norm(v)), 1e-9)


def size_class(counts: np.ndarray) -> int:
    """Each class holds texts of up to twice as many different trigrams as the one before."""
    return int(np.count_nonzero(counts)).bit_length()


def pieces(text: str) -> list[str]:
    """The text, and up to four pieces of it, spread evenly, of each length of 1, 2, 4, ... words."""
    words, out, n = text.split(), [text], 1
    while n < len(words):
        step = len(words) // min(4, len(words) // n)
        out += [" ".join(words[at:at + n]) for at in range(0, len(words) - n + 1, step)]
        n *= 2
    return out


def least_cosines(nearest: np.ndarray, classes: np.ndarray, cosines: np.ndarray, centroids: int, rejected_share: float) -> np.ndarray:
    """The cosine that all but ``rejected_share`` reach, for each centroid and size class.

    A centroid with few texts of a class takes the bound of all centroids. The lower bound of a class and the one
    before it holds, as sizes within a class differ; a class without texts takes the bound before it.
    """
    bounds = np.zeros((centroids, SIZE_CLASSES))
    for c in range(SIZE_CLASSES):
        of_class = classes == c
        for i in range(centroids):
            own = cosines[of_class & (nearest == i)]
            own = own if len(own) * rejected_share >= 0.2 else cosines[of_class]
            bounds[i, c] = np.quantile(own, rejected_share) if len(own) else bounds[i, c - 1] if c else 0.0
    return np.minimum(bounds, np.concatenate([bounds[:, :1], bounds[:, :-1]], axis=1))


def clustered(vectors: np.ndarray, k: int, rounds: int = 20) -> np.ndarray:
    """Spherical k-means with a fixed start: each next seed is the vector farthest from the seeds so far."""
    seeds = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        nearest = np.max(vectors @ np.array(seeds).T, axis=1)
        seeds.append(vectors[int(np.argmin(nearest))])
    centroids = np.array(seeds)
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[own == i].mean(axis=0) for i in np.unique(own)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_per_language: int = 400,
        centroids_per_language: int = 4, rejected_share: float = 0.001) -> LanguageModel:
    """Fit centroids on a bounded sample of the labelled rows.

    ``sample_per_language`` bounds the expected number of texts taken per
    language; they are chosen by a hash of the text, so the same rows give the same
    model. Copies of a text count once. Rows without text or language are left out. All but ``rejected_share`` of the
    sample's texts and pieces of a size are within the rejection bound.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    sizes = {r.lang: r.n for r in rows.select("lang", "text_hash").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, SIZE), dtype=np.float32), np.ones(SIZE, dtype=np.float32), NOTHING_REJECTED)
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_per_language / n))))
    chosen = rows.where(F.pmod("text_hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    chosen = stored(chosen.dropDuplicates(["lang", "text_hash"]).select("text", "lang"), "language-sample")

    def counts(texts: list[str], langs: list[str]) -> dict:
        found = [(lang, c) for lang, c in zip(langs, map(trigram_counts, texts)) if c is not None]
        return {"lang": [lang for lang, _ in found], "counts": [c.tobytes() for _, c in found]}

    table: pa.Table = map_columns(chosen, counts, "lang string, counts binary").toArrow()
    langs = np.array(table["lang"].to_pylist(), dtype=object)
    raw = np.array([np.frombuffer(c, dtype=np.float32) for c in table["counts"].to_pylist()]).reshape(-1, SIZE)
    order = np.lexsort((raw.sum(axis=1), langs.astype(str)))
    langs, raw = langs[order], raw[order]
    idf = (np.log((1 + len(raw)) / (1 + (raw > 0).sum(axis=0))) + 1).astype(np.float32)
    vectors = np.array([unit_vector(c, idf) for c in raw], dtype=np.float32).reshape(-1, SIZE)
    names, centroids = [], []
    for lang in sorted(set(langs)):
        own = clustered(vectors[langs == lang], centroids_per_language)
        names += [lang] * len(own)
        centroids.append(own)
    if not names:
        return LanguageModel([], np.zeros((0, SIZE), dtype=np.float32), idf, NOTHING_REJECTED)
    all_centroids = np.concatenate(centroids).astype(np.float32)
    shared = labelled.sparkSession.sparkContext.broadcast((all_centroids, idf))

    def distances(texts: list[str]) -> dict:
        learned, weights = shared.value
        found = [(size_class(c), learned @ unit_vector(c, weights)) for text in texts for c in map(trigram_counts, pieces(text)) if c is not None]
        return {"nearest": [int(np.argmax(x)) for _, x in found], "size": [n for n, _ in found], "cosine": [float(np.max(x)) for _, x in found]}

    measured: pa.Table = map_columns(chosen.select("text"), distances, "nearest int, size int, cosine double").toArrow()
    bounds = least_cosines(*(measured[c].to_numpy() for c in ("nearest", "size", "cosine")), len(names), rejected_share)
    return LanguageModel(names, all_centroids, idf, bounds)


def _prediction(docs: DataFrame, model: LanguageModel, text_col: str) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bound_batches(docs)

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        m, languages, scores, rejected = shared.value, [], [], []
        for value in texts:
            text = value.as_py()
            counts = trigram_counts(text) if text and m.languages else None
            language, score, least = UNKNOWN, 0.0, 0.0
            if counts is not None:
                cosines = m.centroids @ unit_vector(counts, m.idf)
                best = int(np.argmax(cosines))
                language, score = m.languages[best], min(1.0, max(0.0, float(cosines[best])))
                least = m.least_cosine[best, size_class(counts)]
            languages.append(language)
            scores.append(score)
            rejected.append(bool(counts is None or score < least))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                                          names=["lang_pred", "score", "rejected"])

    return predict(F.col(text_col))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected`` to every row; such columns are replaced.

    A null text, one without letters, and any text when nothing was learned get
    ``und``, score 0 and are rejected.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    found = free_name(docs, "found")
    return docs.withColumn(found, _prediction(docs, model, text_col)).select(*kept, f"{found}.*")


def drop_unknown(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows whose text is not rejected, with all their columns."""
    found = free_name(docs, "found")
    return docs.withColumn(found, _prediction(docs, model, text_col)).where(~F.col(found)["rejected"]).drop(found)
