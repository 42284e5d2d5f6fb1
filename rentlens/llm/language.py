"""Language of whole texts and of the passages within them.

Each word is scored for every learned language from its letter triples. A word's
script leaves only the languages written in it. A Viterbi search then labels the
words, paying ``SWITCH`` for each change of language.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import map_rows, ship_package

#: Log-likelihood that a change of language costs.
SWITCH = 20.0
#: Letter triples are counted in ``2 ** GRAM_BITS`` buckets.
GRAM_BITS = 16
#: First code points of scripts, in order; what lies between belongs to the script before.
#: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic, Thai, Georgian, Hangul,
#: Ethiopic, extended Latin, extended Greek, kana, Han, Hangul syllables, others.
SCRIPTS = np.array([0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100,
                    0x1200, 0x1E00, 0x1F00, 0x3040, 0x3400, 0xAC00, 0xD7B0])
EXTENDED_LATIN = 11
_FOLDED: list[np.ndarray] = []


def folded_letters() -> np.ndarray:
    """The lower-case code point of every letter, and 0 for all other characters."""
    if not _FOLDED:
        _FOLDED.append(np.array([
            ord(low) if (c := chr(i)).isalpha() and len(low := c.lower()) == 1 else i if c.isalpha() else 0
            for i in range(0x110000)], np.uint32))
    return _FOLDED[0]


def letter_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For the letters of ``text``: places, and buckets of their triples; for its words: first letter, script."""
    codes = folded_letters()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    padded = np.concatenate([[0], codes, [0]]).astype(np.uint32)
    at = np.flatnonzero(codes)
    mixed = (padded[at] * np.uint32(0x9E3779B1) ^ padded[at + 1]) * np.uint32(0x85EBCA6B) ^ padded[at + 2]
    buckets = (mixed * np.uint32(0xC2B2AE35)) >> np.uint32(32 - GRAM_BITS)
    words = np.flatnonzero(padded[at] == 0)
    scripts = np.searchsorted(SCRIPTS, codes[at[words]], "right") - 1
    scripts[scripts == EXTENDED_LATIN] = 0
    return at, buckets, words, scripts


class LanguageModel:
    """Scores per letter triple and language, and the languages of each script."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.scores = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
        written = scripts / np.maximum(scripts.sum(axis=0), 1) >= 0.01
        written[~written.any(axis=1)] = True  # a script never seen rules out no language
        self.ruled_out = np.where(written, 0, -100).astype(np.float32)

    def label(self, text: str | None) -> dict:
        """``language``, its share of the letters as ``score``, and ``spans`` by language."""
        at, buckets, words, scripts = letter_features(text or "")
        if not len(at) or not self.languages:
            return {"language": "und", "score": 0.0, "spans": []}
        scores = np.add.reduceat(self.scores[buckets], words, axis=0) + self.ruled_out[scripts]
        path = best_path(scores.astype(np.float64), SWITCH)
        letters = np.bincount(path, np.diff(np.append(words, len(at))), len(self.languages))
        first = np.flatnonzero(np.diff(path, prepend=-1))
        starts = at[words[first]]
        ends = np.append(at[words[first[1:]] - 1], at[-1]) + 1
        return {"language": self.languages[letters.argmax()], "score": float(letters.max() / len(at)), "spans": [
            {"language": self.languages[k], "start": a, "end": b}
            for k, a, b in zip(path[first], starts.tolist(), ends.tolist(), strict=True)]}


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The column for each row with the largest sum of scores, less ``switch`` per change.

    When no stretch favours another column over the best single one by more than half
    a switch, no change can pay, and the single column is the answer.
    """
    best = int(scores.sum(axis=0).argmax())
    sums = np.cumsum(np.vstack([np.zeros(scores.shape[1]), scores - scores[:, [best]]]), axis=0)
    if (sums - np.minimum.accumulate(sums, axis=0)).max() <= switch / 2:
        return np.full(len(scores), best)
    total, own = np.zeros(scores.shape[1]), np.arange(scores.shape[1])
    back = np.empty(scores.shape, np.int16)
    for i, row in enumerate(scores):
        top = total.argmax()
        change = total < total[top] - switch
        back[i] = np.where(change, top, own)
        total = np.where(change, total[top] - switch, total) + row
    path = np.empty(len(scores), np.int64)
    at = int(total.argmax())
    for i in range(len(scores) - 1, -1, -1):
        path[i] = at
        at = back[i, at]
    return path


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        per_language: int = 5000) -> LanguageModel:
    """Learn every language in ``lang_col`` from about ``per_language`` different texts each.

    Texts are chosen by their hash, so the choice is the same on every run, and copies
    count once. Rows without a text or language are left out. The counts brought to the driver are one
    number per language and letter-triple bucket at most.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.select(
        "lang", F.xxhash64("text")).distinct().groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << GRAM_BITS, 0)), np.zeros((len(SCRIPTS), 0)))
    share = F.element_at(F.create_map(*[
        F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / sizes[lang]))]), F.col("lang"))
    chosen = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).distinct()

    def count(batch):
        found: dict[str, np.ndarray] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            _, buckets, _, scripts = letter_features(text)
            own = np.concatenate([buckets.astype(np.int64), scripts + (1 << GRAM_BITS)])
            found.setdefault(lang, np.zeros((1 << GRAM_BITS) + len(SCRIPTS), np.int64))
            found[lang] += np.bincount(own, minlength=(1 << GRAM_BITS) + len(SCRIPTS))
        rows = [(lang, b, n[b]) for lang, n in found.items() for b in np.flatnonzero(n)]
        return {"lang": [r[0] for r in rows], "bucket": [r[1] for r in rows], "n": [r[2] for r in rows]}

    sums = map_rows(chosen, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    counts = np.zeros(((1 << GRAM_BITS) + len(SCRIPTS), len(languages)))
    columns = np.searchsorted(languages, sums["lang"].to_pylist())
    counts[sums["bucket"].to_numpy(), columns] = sums["n"].to_numpy()
    return LanguageModel(languages, counts[:1 << GRAM_BITS], counts[1 << GRAM_BITS:])


def label_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``language``, ``score`` and ``spans`` (code points) of every document.

    The language is that of most letters, and the score their share. A text without a
    letter, or a null one, has the language ``und``, score 0 and no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batch):
        found = [shared.value.label(t) for t in batch["text"].to_pylist()]
        return {"id": batch["id"]} | {k: [f[k] for f in found] for k in ("language", "score", "spans")}

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return map_rows(rows, label, f"id {rows.dtypes[0][1]}, language string, score double, "
                                 "spans array<struct<language: string, start: long, end: long>>")


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language; those without any letter go.

    A model that has learned no language can't tell any, so all texts with letters stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(text: str | None) -> bool:
        if not shared.value.languages:
            return len(letter_features(text or "")[0]) > 0
        return shared.value.label(text)["language"] != "und"

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array([identified(t) for t in batch[text_col].to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
