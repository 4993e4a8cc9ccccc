"""Language identification by multilingual mixture inference.

A text is a sequence of short runs of letter trigrams, each run written in one of the
known languages. Expectation-maximisation estimates the share of runs per language from
the trigram likelihoods. Sets of languages compete by their likelihood less a penalty for
each language, so that one stray word does not add a language.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordloom.llm.batches import bounded, texts

GRAM_BITS = 15
RUN = 16
ROUNDS = 12
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigrams around every letter of the lower-cased texts, and their number per text."""
    lowered = [f" {text.lower()} " for text in batch]
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), "<u4")
    is_letter = letters()[points]
    spelt = np.where(is_letter, points, 32).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    mixed = spelt[at - 1] * np.uint32(0x9E3779B1) + spelt[at] * np.uint32(0x85EBCA77) + spelt[at + 1] * np.uint32(0xC2B2AE3D)
    ends = np.cumsum([len(text) for text in lowered])
    return (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - GRAM_BITS), np.diff(
        np.searchsorted(at, ends), prepend=0
    )


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """lang, gram, n: how often each hashed trigram occurs in the texts of each non-null `lang`."""

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in bounded(batches, "text"):
            grams, sizes = trigrams(texts(batch, "text"))
            langs, codes = np.unique(np.array(batch.column("lang").to_pylist(), dtype=object), return_inverse=True)
            keys = np.repeat(codes, sizes).astype(np.int64) << GRAM_BITS | grams
            table = np.bincount(keys, minlength=len(langs) << GRAM_BITS).reshape(len(langs), -1)
            for lang, row in zip(langs, table):
                sums[lang] = sums.get(lang, 0) + row
        for lang, row in sums.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()), "gram": seen, "n": row[seen]})

    known = labelled.select("text", "lang").dropna()
    return known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of all labelled texts, and the log-likelihood of each trigram in each.

    Reads the columns text and lang. What reaches the driver is at most 2^15 counts for
    each language, whatever the number of texts.
    """
    found = trigram_counts(labelled).toPandas()
    langs = sorted(found["lang"].unique())
    counts = np.full((1 << GRAM_BITS, len(langs)), 0.5)
    counts[found["gram"], found["lang"].map({lang: i for i, lang in enumerate(langs)}).astype(int)] += found["n"]
    return langs, np.log(counts / counts.sum(0)).astype(np.float32)


def mixtures(runs: np.ndarray, docs: np.ndarray, n_docs: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages per document, and the log-likelihood, by expectation-maximisation.

    `runs` holds the log-likelihood of each run by language, `docs` the ascending document of each.
    """
    starts = np.searchsorted(docs, np.arange(n_docs))
    top = runs.max(1, keepdims=True)
    likely = np.exp(runs - top)
    shares = allowed / allowed.sum(1, keepdims=True)
    sizes = np.bincount(docs, minlength=n_docs)[:, None]
    for _ in range(ROUNDS):
        joint = likely * shares[docs]
        joint /= joint.sum(1, keepdims=True) + 1e-30
        shares = np.add.reduceat(joint, starts, axis=0) / sizes
    fitted = np.log((likely * shares[docs]).sum(1) + 1e-30) + top[:, 0]
    return shares, np.add.reduceat(fitted, starts)


def infer(batch: list[str], table: np.ndarray, penalty: float) -> np.ndarray:
    """Language shares of each text; all zero without a letter."""
    grams, sizes = trigrams(batch)
    shares = np.zeros((len(batch), table.shape[1]))
    full = np.flatnonzero(sizes)
    if not len(full) or not table.shape[1]:
        return shares
    sizes = sizes[full]
    n_runs = -(-sizes // RUN)
    docs = np.repeat(np.arange(len(full)), n_runs)
    first = np.cumsum(n_runs) - n_runs
    starts = (np.cumsum(sizes) - sizes)[docs] + (np.arange(len(docs)) - first[docs]) * RUN
    runs = np.add.reduceat(table[grams], starts, axis=0).astype(np.float64)

    each = np.add.reduceat(runs, first, axis=0)
    everything, best_any = mixtures(runs, docs, len(full), np.ones((len(full), table.shape[1])))
    order = np.argsort(-everything, axis=1, kind="stable")
    chosen = np.zeros_like(everything)
    chosen[np.arange(len(full)), each.argmax(1)] = 1
    score = each.max(1)
    price = penalty * np.log(n_runs + 1)
    for size in range(2, table.shape[1] + 1):
        # A larger set can't be likelier than all languages together, so most texts end here.
        open_ = np.flatnonzero(best_any + 1e-6 - price * (size - 1) > score)
        if not len(open_):
            break
        allowed = np.zeros((len(open_), table.shape[1]))
        np.put_along_axis(allowed, order[open_, :size], 1, axis=1)
        member = np.isin(docs, open_)
        part, likelihood = mixtures(runs[member], np.searchsorted(open_, docs[member]), len(open_), allowed)
        gain = likelihood - price[open_] * (size - 1)
        better = gain > score[open_]
        chosen[open_[better]], score[open_[better]] = part[better], gain[better]
    shares[full] = chosen
    return shares


def identify(
    docs: DataFrame,
    model: tuple[list[str], np.ndarray],
    penalty: float = 3.0,
    text_column: str = "text",
) -> DataFrame:
    """`docs` with lang_pred, score and lang_shares, read from the whole text alone.

    lang_pred is the language of the largest share (ties: the first by name), score that
    share from 0 to 1, and lang_shares maps every language found to its share. A text that
    is null or has no letter, or a model without languages, gives `und`, 0 and an empty map.
    Rows, repeated ones too, and all other columns are kept; columns that already have the
    new names are replaced.
    """
    langs, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("lang_pred string, score double, lang_shares map<string, double>")
    def predict(column):
        import pandas as pd

        found = []
        values = column.fillna("").tolist()
        sizes = np.cumsum([len(v) for v in values]) // (1 << 20)
        cuts = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(values)]
        for start, end in zip(cuts, cuts[1:]):
            for row in infer(values[start:end], shared.value, penalty):
                best = int(row.argmax()) if len(row) else 0
                if not len(row) or row[best] == 0:
                    found.append((UNKNOWN, 0.0, {}))
                else:
                    found.append((langs[best], min(1.0, float(row[best])), {langs[i]: float(row[i]) for i in np.flatnonzero(row > 0.001)}))
        return pd.DataFrame(found, columns=["lang_pred", "score", "lang_shares"])

    rest = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_shares")]
    return docs.select(*rest, predict(text_column).alias("_found")).select(*rest, "_found.*")
