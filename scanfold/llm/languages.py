"""Language identification by words, with spans for texts in several languages.

A model holds, for each language, how often letter groups and short words occur in labelled texts, and
the scripts they use. A word is scored only against languages of its script. The Viterbi path through a
text's words then pays ``SWITCH`` for every change of language, which gives spans; most texts have one.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanfold.llm.columns import Memo, append_columns, fold, take_over

#: First and last code points of scripts.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)], "hebrew": [(0x590, 0x5FF)], "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)], "bengali": [(0x980, 0x9FF)], "tamil": [(0xB80, 0xBFF)], "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)], "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)], "kana": [(0x3040, 0x30FF)], "han": [(0x3400, 0x9FFF)],
}
BUCKETS = 1 << 16
#: The most a word can speak against a language, and the cost of changing the language between words.
WORST, SWITCH = 4.0, 10.0
WORDS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Words whose scores a worker remembers.
KNOWN = 1 << 18
#: The hash that chooses texts to learn from has so many values.
DRAWS = 1 << 48


#: The bucket of a group of letters.
_buckets = Memo(lambda part: zlib.crc32(part.encode("utf-8", "replace")) % BUCKETS)


def script_of(word: str) -> str:
    """The script of a word's first letter that has a known one."""
    if word.isascii():
        return "latin"
    for letter in word:
        for name, ranges in SCRIPTS.items():
            if any(first <= ord(letter) <= last for first, last in ranges):
                return name
    return "other"


def features(word: str) -> list[int]:
    """Buckets of the groups of two and three letters of a word between its edges, and of the word if short."""
    edged = f"<{word}>"
    parts = [edged[i : i + 3] for i in range(len(word))] + [edged[i : i + 2] for i in range(len(word) + 1)]
    if len(word) < 8:
        parts.append(edged)
    return [_buckets[part] for part in parts]


class LanguageModel:
    """Log chances of features (``BUCKETS`` rows, a column for each language) and the languages of each script."""

    def __init__(self, languages: list[str], chances: np.ndarray, scripts: dict[str, list[int]]):
        self.languages, self.chances, self.scripts = languages, chances, scripts
        self.numbers: dict[str, int] = {}
        self.scores = np.zeros((1024, len(languages)), np.float32)

    def score(self, words: list[str]) -> np.ndarray:
        """A row for each word: 0 for the likeliest language, down to ``-WORST``; no numbers for words without letters."""
        found = [features(word) for word in words]
        starts = np.cumsum([0, *map(len, found[:-1])])
        total = np.add.reduceat(self.chances[np.fromiter(chain.from_iterable(found), np.int64)], starts)
        for i, word in enumerate(words):
            candidates = self.scripts.get(script_of(word), [])
            if len(candidates) < len(self.languages):
                total[i, np.setdiff1d(np.arange(len(self.languages)), candidates)] = -np.inf
        total = np.maximum(total - np.maximum(total.max(1, keepdims=True), -1e30), -WORST)
        total[[not any(map(str.isalpha, word)) for word in words]] = np.nan
        return total

    def forget(self) -> None:
        """Drop what was worked out for single words."""
        self.numbers.clear()
        self.scores = self.scores[:1024].copy()

    def numbered(self, words: list[str]) -> np.ndarray:
        """Rows of ``scores`` for the words."""
        if len(self.numbers) > KNOWN:
            self.numbers.clear()
        found = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        if (found < 0).any():
            new = list({words[at] for at in np.flatnonzero(found < 0)})
            first = len(self.numbers)
            while first + len(new) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
            self.scores[first : first + len(new)] = self.score(new)
            self.numbers.update(zip(new, range(first, first + len(new))))
            found = np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))
        return found

    def path(self, scores: np.ndarray) -> np.ndarray:
        """The best language of every word, with ``SWITCH`` off for each change."""
        main = int(scores.sum(0).argmax())
        gain = np.cumsum(scores - scores[:, [main]], 0)
        lowest = np.minimum.accumulate(np.concatenate([np.zeros((1, gain.shape[1])), gain[:-1]]), 0)
        if (gain - lowest).max() <= SWITCH:  # no run of words gains more elsewhere than a change costs
            return np.full(len(scores), main)
        # Plain lists: a step over a few numbers costs an array operation far more than the sums themselves.
        best, *rest = scores.tolist()
        before = []
        for row in rest:
            least = max(best) - SWITCH
            before.append((best, least))
            best = [(score if score > least else least) + own for score, own in zip(best, row)]
        found = [best.index(max(best))]
        for best, least in reversed(before):
            at = found[-1]
            found.append(at if best[at] >= least else best.index(max(best)))
        return np.array(found[::-1])

    def identify(self, text: str | None) -> tuple[str, float, list[dict]]:
        """Main language, certainty and spans of a text; see :func:`mark_languages`."""
        words = WORDS.findall((text or "").lower())
        if not words or not self.languages:
            return UNKNOWN, 0.0, []
        numbers = self.numbered(words)
        scores = self.scores[numbers]
        kept = np.flatnonzero(~np.isnan(scores[:, 0]))
        if not len(kept):
            return UNKNOWN, 0.0, []
        scores = scores[kept]
        path = self.path(scores)
        share = np.bincount(path, minlength=len(self.languages)) / len(path)
        main = int(share.argmax())
        total = scores[path == main].mean(0, dtype=float)
        certainty = share[main] / np.exp((total - total[main]) * min(8, (path == main).sum())).sum()
        changes = np.flatnonzero(np.diff(path)) + 1
        if len(changes):
            starts = [match.start() for match in WORDS.finditer(text.lower())]
            edges = [0, *(starts[kept[at]] for at in changes), len(text)]
        else:
            edges = [0, len(text)]
        spans = [{"start": a, "end": b, "lang": self.languages[path[at]]} for a, b, at in zip(edges, edges[1:], [0, *changes])]
        return self.languages[main], float(min(1.0, certainty)), spans


def learn_languages(labelled: DataFrame, rows: int = 1500, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from about ``rows`` labelled texts of each language, chosen by a hash of ``key``; all, where there are fewer.

    So every labelled language is known, however rare it is. Rows without text or language teach nothing.
    """
    usable = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    limits = usable.groupBy("lang").agg(F.ceil(DRAWS * F.least(F.lit(1.0), rows / F.count("*"))).alias("limit"))
    drawn = F.pmod(F.xxhash64("key", F.lit("languages")), F.lit(DRAWS)) < F.col("limit")
    sample = usable.join(F.broadcast(limits), "lang").where(drawn)

    def run(batches):
        counts: dict[tuple[str, str], Counter] = {}
        for batch in batches:
            for language, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for word, n in Counter(WORDS.findall(value.lower())).items():
                    seen = counts.setdefault((language, script_of(word)), Counter())
                    for feature in features(word):
                        seen[feature] += n
        for (language, script), seen in counts.items():
            yield pa.record_batch([[language] * len(seen), [script] * len(seen), pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.int64())], names=["lang", "script", "feature", "n"])

    found = sample.select("lang", "text").mapInArrow(run, "lang string, script string, feature long, n long")
    table = found.groupBy("lang", "script", "feature").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    column = np.searchsorted(languages, table["lang"]) if languages else []
    np.add.at(counts, (table["feature"].to_numpy(np.int64), column), table["n"])
    scripts: dict[str, list[int]] = {}
    for (language, script), n in table.groupby(["lang", "script"])["n"].sum().items():
        at = languages.index(language)
        if n > 0.001 * counts[:, at].sum():
            scripts.setdefault(script, []).append(at)
    return LanguageModel(languages, np.log((counts + 0.2) / (counts.sum(0) + 0.2 * BUCKETS)).astype(np.float32), scripts)


def mark_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with the language of every whole text.

    ``lang_pred`` is the language of most words, ``score`` its certainty from 0 to 1, and ``lang_spans``
    the stretches of one language (``start``, ``end`` exclusive, in characters). A text that is null or
    has no letter is ``und`` with score 0 and no spans. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        identify = shared.value.identify  # one model for the life of a worker, which knows more and more words
        take_over(shared.value.forget)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

        def compute(texts):
            found = list(zip(*map(identify, texts.to_pylist())))
            return [pa.array(values, kind) for values, kind in zip(found, (pa.string(), pa.float64(), span))]

        return compute

    return append_columns(docs, text, "lang_pred string, score double, lang_spans array<struct<start:long,end:long,lang:string>>", make)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out third of them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    marked = mark_languages(docs.drop("lang"), model)
    return marked.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")
