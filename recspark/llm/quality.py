"""Quality rules: counts of junk signs, and divergence from the language's usual text.

Every document gets simple counts (symbols, repeated lines, repeated five-word
windows). What passes those is compared with references learnt from the whole
corpus: for each language, how text splits into character classes and how
often its commonest words occur. A document whose Jensen-Shannon distance to
every language is too large isn't prose in any of them. Short documents have
histograms too thin to judge, so each comparison has a least length. A language
with too few words for a reference can't be judged by others: its documents
have no distances and only the counts decide.

Null and empty texts have no words and fail the least word count. Columns of
the input stay; one that has the result's name is replaced.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recspark.llm.common import per_text

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
# Most of the words, in percent, that may lie in repeated windows.
MAX_REPEATED = 20
COMMON_WORDS = 50
# A language needs so many words to be a reference; chance then moves its shares by a distance under 0.1.
MIN_REFERENCE_WORDS = 2_000
# Least length for each comparison, and the largest distance to the nearest language (0 to 1).
MIN_CHARS = 200
MIN_COMPARED_WORDS = 100
MAX_CLASS_DISTANCE = 0.33
MAX_WORD_DISTANCE = 0.40
# Distinct words that a task counts before it passes them on.
COUNTED_AT_ONCE = 300_000
# Counts of common words, texts times words, that a task holds at once.
COMPARED_AT_ONCE = 2_000_000

METRICS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean"
)


def _byte_classes() -> np.ndarray:
    """Class of each UTF-8 byte: lower, upper, digit, space, line end, symbol, other mark, beyond ASCII, none."""
    classes = np.full(256, 6)
    for members, k in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2),
                       (b" \t", 3), (b"\n\r\x0b\x0c", 4), (SYMBOLS.encode(), 5)):
        classes[list(members)] = k
    classes[128:192] = 8  # inside a character
    classes[192:] = 7
    return classes


N_CLASSES = 8
_CLASSES = np.eye(N_CLASSES + 1)[_byte_classes()][:, :N_CLASSES]


def class_counts(data: bytes) -> np.ndarray:
    """How many characters of each class the text has."""
    return np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASSES


# What a count is of, where it isn't of a character class.
ONE_WORD, ALL_WORDS = -1, -2


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict = defaultdict(Counter)
    classes: dict = defaultdict(lambda: np.zeros(N_CLASSES))

    def rows() -> pa.RecordBatch:
        found = [(lang, w, ONE_WORD, n) for lang, c in words.items() for w, n in c.items()]
        found += [(lang, b"", ALL_WORDS, c.total()) for lang, c in words.items()]
        found += [(lang, b"", k, int(n)) for lang, c in classes.items() for k, n in enumerate(c)]
        words.clear()
        classes.clear()
        lang, word, kind, n = zip(*found)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(word, pa.binary()), pa.array(kind, pa.int32()), pa.array(n, pa.int64())],
            names=["lang", "word", "class", "n"],
        )

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            data = text.encode()
            words[lang].update(data.lower().split())
            classes[lang] += class_counts(data)
        if sum(map(len, words.values())) > COUNTED_AT_ONCE:
            yield rows()
    if words:
        yield rows()


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Per language: the shares of the character classes, and of its commonest words and the rest.

    Counts cover every text with a language. The result has COMMON_WORDS words
    for each language of MIN_REFERENCE_WORDS or more, so the caller can hold it.
    """
    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).where("lang is not null and text is not null")
    counts = known.mapInArrow(_count_batches, "lang string, word binary, class int, n long").groupBy("lang", "class", "word").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang", "class").orderBy(F.desc("n"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS)
    n_words = F.max(F.when(F.col("class") == ALL_WORDS, F.col("n")))
    usual = top.groupBy("lang").agg(F.collect_list(F.struct("class", "word", "n", "rank")).alias("top"), n_words.alias("n_words"))
    out: dict = {}
    for name, own in sorted(usual.where(F.col("n_words") >= MIN_REFERENCE_WORDS).select("lang", "top").collect()):
        of = {r["class"]: r["n"] for r in own if r["class"] != ONE_WORD}
        classes = np.array([of.get(k, 0) for k in range(N_CLASSES)], float)
        words = {bytes(r["word"]): r["n"] for r in sorted(own, key=lambda r: r["rank"]) if r["class"] == ONE_WORD}
        shares = np.array([*words.values(), of.get(ALL_WORDS, 0) - sum(words.values())], float)
        out[name] = (classes / max(classes.sum(), 1), list(words), shares / max(shares.sum(), 1))
    return out


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance, base 2, of each row of p to q: 0 for equal shares, 1 for disjoint ones."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        b = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def repeated_words(words: list) -> int:
    """Words that lie in a five-word window which the text has twice or more."""
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    if len(set(windows)) == len(windows):
        return 0
    seen = Counter(windows)
    covered = until = 0
    for at, window in enumerate(windows):
        if seen[window] > 1:
            covered += at + WINDOW - max(at, until)
            until = at + WINDOW
    return covered


def _measure(references: dict):
    vocabulary = {w: k for k, w in enumerate(sorted({w for _, words, _ in references.values() for w in words}))}
    places = [(classes, [vocabulary[w] for w in words], share) for classes, words, share in references.values()]

    def compare(texts: list, langs: list) -> dict:
        out: dict = {name.split()[0]: [] for name in METRICS.split(", ")}
        classes, common = np.zeros((len(texts), N_CLASSES)), np.zeros((len(texts), len(vocabulary)))
        for row, text in enumerate(texts):
            text = text or ""
            data = text.encode()
            words = data.split()
            lines = [x for x in data.split(b"\n") if x.strip()]
            out["n_words"].append(len(words))
            out["word_chars"].append(len(text) - sum(map(text.count, SPACES)))
            out["n_symbols"].append(sum(map(text.count, SYMBOLS)))
            out["n_dup_lines"].append(len(lines) - len(set(lines)))
            out["n_repeat_words"].append(repeated_words(words))
            classes[row] = class_counts(data)
            for word in filter(vocabulary.__contains__, data.lower().split()):
                common[row, vocabulary[word]] += 1
        n_words = np.array(out["n_words"], float)
        n_chars = classes.sum(axis=1)
        class_far, word_far = np.full(len(texts), np.inf), np.full(len(texts), np.inf)
        for usual, at, share in places:
            own = common[:, at] / np.maximum(n_words, 1)[:, None]
            own = np.hstack([own, np.maximum(0, 1 - own.sum(axis=1, keepdims=True))])
            class_far = np.minimum(class_far, jensen_shannon(classes / np.maximum(n_chars, 1)[:, None], usual))
            word_far = np.minimum(word_far, jensen_shannon(own, share))
        # Too short to compare, or nothing to compare with: no distance, and no objection.
        alone = np.array([name is not None and name not in references for name in langs], bool)
        class_far[alone | (n_chars < MIN_CHARS) | np.isinf(class_far)] = np.nan
        word_far[alone | (n_words < MIN_COMPARED_WORDS) | np.isinf(word_far)] = np.nan
        failed = (n_words < MIN_WORDS) | (100 * np.array(out["n_repeat_words"]) > MAX_REPEATED * n_words)
        out["class_distance"] = [None if np.isnan(x) else float(x) for x in class_far]
        out["word_distance"] = [None if np.isnan(x) else float(x) for x in word_far]
        out["base_failed"] = failed.tolist()
        out["kept"] = (~failed & ~(class_far > MAX_CLASS_DISTANCE) & ~(word_far > MAX_WORD_DISTANCE)).tolist()
        return out

    def compute(texts: list, langs: list) -> dict:
        step = max(1, COMPARED_AT_ONCE // max(1, len(vocabulary)))
        parts = [compare(texts[k : k + step], langs[k : k + step]) for k in range(0, len(texts), step)]
        return {name: [x for part in parts for x in part[name]] for name in (m.split()[0] for m in METRICS.split(", "))}

    return compute


def quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", into: str = "quality") -> DataFrame:
    """Add a struct with each document's counts, distances and verdict (``kept``)."""
    measure = per_text(METRICS, _measure(language_references(docs, text, lang)))
    return docs.withColumn(into, measure(F.col(text), F.col(lang).cast("string")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are prose worth keeping, and the counts behind each verdict?"""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    return quality_rules(docs).select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines",
        "quality.n_repeat_words", "quality.base_failed", "quality.kept", "quality.class_distance", "quality.word_distance",
    )
