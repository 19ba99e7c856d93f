"""Quality rules: repetition and length rules, then a comparison with each language's usual text.

The base rules drop very short texts and texts made of repeated phrases. What is
left is judged by how far its make-up lies from ordinary text: the shares of character
classes (letters, capitals, digits, punctuation, ...) and of common words are compared
with the median text of each language in the corpus by the Jensen-Shannon distance (0 equal,
1 nothing in common). Shouting, symbol litter, tables and word lists lie far
from every language. Short texts vary by chance, so each comparison needs a least length.

The medians are taken over all documents that pass the base rules, for every value of ``lang``
with at least ``MIN_TEXTS`` of them. Labels can be wrong, and a label may hold nothing but
litter, so a median is used only if its characters are those of ordinary prose in any alphabet
(``PROSE``), and for a language whose common words are listed, only if it has some. Texts of
other labels, or of none, are compared only with medians that have common words: nobody's litter
makes litter elsewhere ordinary. Where no median says what a language looks like, and for texts in letters
for which no common words are listed, the characters decide by their distance from ``PROSE``. The medians take
about a kilobyte per language, whatever the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType, StructField, StructType

from seatwise.llm import text as T
from seatwise.sources.workspace import write_step

# The most common words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on are as with by this be at from or an a",
    "de": "der die und in den von zu das mit sich des auf ist im dem nicht ein eine als auch es an",
    "fr": "de la le et les des en un du une que est pour qui dans a par plus pas au sur ne",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como",
    "it": "di e il la che in a per un del è non una i le con si da sono della dei al",
    "nl": "de het een van en in is dat op te zijn met voor niet aan er om ook als bij door",
    "pt": "de a o que e do da em um para com não uma os no se na por mais as dos como",
}
# Shares of characters in ordinary prose: small letters of any alphabet, capitals, digits, white space, stops, rules, symbols.
PROSE = (0.79, 0.025, 0.005, 0.155, 0.025, 0.0, 0.0)
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_TEXTS = 10  # of a language, for a median
MIN_COMMON = 0.05  # share of common words in the median of a language that has them


@dataclass(frozen=True)
class Limits:
    """Farthest distances from the nearest language.

    ``characters`` holds from ``characters_from`` characters, since a few digits or
    capitals weigh much in a short text. ``together``, the root of the summed squares of both
    distances, holds from ``together_from`` words.
    """

    characters: float = 0.18
    characters_from: int = 800
    together: float = 0.37
    together_from: int = 50


_WORD_BIN = {w.encode(): i for i, w in enumerate(dict.fromkeys(" ".join(COMMON_WORDS.values()).split()))}
_N_WORD_BINS = len(_WORD_BIN) + 1
_CLASSES = ("lower", "upper", "digit", "space", "stop", "rule", "symbol", "beyond ASCII", "continuation")
_N_CLASSES = len(_CLASSES) - 1  # continuation bytes belong to the character before


def _class_of(byte: int) -> int:
    c = chr(byte)
    tests = (c.islower(), c.isupper(), c.isdigit(), c in " \t\n\v\f\r", c in ".,;:?'\"()-", c in "|<>=_~")
    if byte >= 128:
        return 8 if byte < 192 else 7
    return tests.index(True) if True in tests else 6


_CLASS = np.array([_class_of(b) for b in range(256)], np.uint8)

_SPACE = _CLASSES.index("space")

_SMALL, _OTHER_LETTERS = _CLASSES.index("lower"), _CLASSES.index("beyond ASCII")

_FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SHARES = ("characters", "words")
_MEASURES = StructType(
    [StructField(f, LongType()) for f in _FIGURES] + [StructField(f, ArrayType(FloatType())) for f in _SHARES]
)


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice; ``words`` are numbers from 0."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    windows = words[:n].astype(np.int64)
    for i in range(1, size):
        # Numbering the windows anew keeps the codes small for any number of words.
        windows = windows * (int(words.max()) + 1) + words[i:n + i]
        if i < size - 1:
            windows = np.unique(windows, return_inverse=True)[1]
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(size):
        covered[starts + i] = True
    return int(covered.sum())


def measure(text: bytes) -> tuple:
    """The base figures of one UTF-8 text and its shares of character classes and common words."""
    words = text.split()
    numbers = dict(_WORD_BIN)
    numbered = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    classes = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=_N_CLASSES + 1)[:_N_CLASSES]
    common = np.bincount(np.minimum(numbered, _N_WORD_BINS - 1), minlength=_N_WORD_BINS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(classes.sum() - classes[_SPACE]),
        sum(text.count(s.encode()) for s in SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(numbered),
        (classes / max(1, classes.sum())).astype(np.float32),
        (common / max(1, len(words))).astype(np.float32),
    )


def js_distance(shares: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row of ``shares`` from ``reference``."""
    middle = (shares + reference) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(shares > 0, shares * np.log2(shares / middle), 0).sum(-1)
        b = np.where(reference > 0, reference * np.log2(reference / middle), 0).sum(-1)
    return np.sqrt(np.clip((a + b) / 2, 0, 1))


def prose_distance(characters: np.ndarray) -> np.ndarray:
    """Distance of character shares from ordinary prose, whatever its alphabet."""
    merged = np.delete(characters, _OTHER_LETTERS, -1)
    merged[..., _SMALL] += characters[..., _OTHER_LETTERS]
    return js_distance(merged, np.array(PROSE))


@F.arrow_udf(_MEASURES)
def measures(texts: pa.Array) -> pa.Array:
    """``measure`` for each text."""
    columns = list(zip(*map(measure, T.utf8(texts)), strict=True)) or [[]] * 7
    figures = [pa.array(c, pa.int64()) for c in columns[:5]]
    shares = [pa.array(list(c), pa.list_(pa.float32())) for c in columns[5:]]
    return pa.StructArray.from_arrays([*figures, *shares], [*_FIGURES, *_SHARES])


def _base_failed(m: str) -> Column:
    words, repeated = F.col(f"{m}.n_words"), F.col(f"{m}.n_repeat_words")
    return (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * words)


_BINS = 1000  # steps of the root of a share, fine where shares are small


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language and share, how many of a task's texts fall into each step."""
    counts: dict[str, np.ndarray] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, table in counts.items():
            share, step = np.nonzero(table)
            columns = [pa.array([lang] * len(share), pa.string()), *map(pa.array, (share, step, table[share, step]))]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "share", "step", "n"])
        counts.clear()

    for batch in batches:
        langs = batch.column(0).to_numpy(zero_copy_only=False)
        shares = np.hstack([np.stack(batch.column(i).to_numpy(zero_copy_only=False)) for i in (1, 2)]) if len(langs) else None
        for lang in set(langs):
            own = shares[langs == lang]
            table = counts.setdefault(lang, np.zeros((own.shape[1], _BINS + 1), np.int64))
            steps = np.minimum(np.sqrt(own) * _BINS, _BINS).astype(np.int64)
            np.add.at(table, (np.arange(own.shape[1]), steps), 1)
            if len(counts) > 100:
                yield from rows()
    yield from rows()


def language_references(measured: DataFrame, m: str) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The median shares of each language of rows (lang, measures ``m``), scaled to sum to one.

    Tasks send counts per step of a share, so what is moved depends on the number of tasks and
    not of texts, and every step is summed up by itself.
    """
    steps = (
        measured.where(~_base_failed(m) & F.col("lang").isNotNull())
        .select("lang", *(F.col(f"{m}.{f}") for f in _SHARES))
        .mapInArrow(_histograms, "lang string, share bigint, step bigint, n bigint")
        .groupBy("lang", "share", "step")
        .agg(F.sum("n").alias("n"))
    )
    one = Window.partitionBy("lang", "share")
    medians = (
        steps.withColumn("texts", F.sum("n").over(one))
        .where(F.col("texts") >= MIN_TEXTS)
        .withColumn("upto", F.sum("n").over(one.orderBy("step")))
        .where(2 * F.col("upto") >= F.col("texts"))
        .groupBy("lang", "share")
        .agg(F.min("step").alias("step"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("share", "step")))["step"].alias("steps"))
        .collect()
    )
    scaled = lambda shares: shares / max(1e-9, shares.sum())
    found = {row.lang: (np.array(row.steps) / _BINS) ** 2 for row in medians}
    return {lang: (scaled(found[lang][:_N_CLASSES]), scaled(found[lang][_N_CLASSES:])) for lang in sorted(found)}


def _ordinary(references: dict[str, tuple[np.ndarray, np.ndarray]], limits: Limits):
    """Whether measures lie near ordinary text of their own language or another."""
    common = {lang: words[:-1].sum() >= MIN_COMMON for lang, (_, words) in references.items()}
    usable = [
        lang
        for lang, (characters, _) in references.items()
        if prose_distance(characters) <= limits.characters and (common[lang] or lang not in COMMON_WORDS)
    ]
    numbers = {lang: i for i, lang in enumerate(usable)}
    trusted = [numbers[lang] for lang in usable if common[lang]]
    characters, words = (np.array([references[lang][i] for lang in usable]) for i in (0, 1))

    @F.arrow_udf("boolean")
    def ordinary(measured: pa.Array, langs: pa.Array) -> pa.Array:
        if not len(measured):
            return pa.array([], pa.bool_())
        figures = [measured.field(i).to_numpy(zero_copy_only=False) for i in range(2)]
        shares = [np.stack(measured.field(i).to_numpy(zero_copy_only=False)).astype(float) for i in (5, 6)]

        def far(rows: np.ndarray, language: np.ndarray | int) -> np.ndarray:
            by_class, by_word = js_distance(shares[0][rows], characters[language]), js_distance(shares[1][rows], words[language])
            return rows[
                ((by_class > limits.characters) & (figures[1][rows] >= limits.characters_from))
                | ((np.hypot(by_class, by_word) > limits.together) & (figures[0][rows] >= limits.together_from))
            ]

        # -1: a language without a usable median, -2: no language.
        own = np.array([-2 if lang is None else numbers.get(lang, -1) for lang in langs.to_pylist()], np.int64)
        known, rest = np.flatnonzero(own >= 0), np.flatnonzero(own < 0)
        if len(known):
            rest = np.concatenate([far(known, own[known]), rest])
        for language in trusted:
            if not len(rest):
                break
            rest = far(rest, language)
        other_letters = shares[0][rest, _OTHER_LETTERS] > shares[0][rest, _SMALL]
        by_characters = (own[rest] == -1) | other_letters | (not trusted)
        near = np.ones(len(measured), bool)
        near[rest] = by_characters & (prose_distance(shares[0][rest]) <= limits.characters)
        return pa.array(near)

    return ordinary


def _judged(docs: DataFrame, columns: list[str], limits: Limits) -> tuple[DataFrame, str, Column]:
    """``columns`` and ``lang`` of ``docs`` with their measures; the measures' name; the verdict."""
    m = "measures"
    while m in docs.columns:
        m += "_"
    measured = write_step(docs.select(*dict.fromkeys([*columns, "lang"]), measures(F.col("text")).alias(m)), "quality")
    near = _ordinary(language_references(measured, m), limits)
    return measured, m, ~_base_failed(m) & near(F.col(m), F.col("lang"))


def judge(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The base figures of every document and whether it is kept.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words (words in three-word
    windows found at least twice), base_failed and kept; one row per row of ``docs``.

    A null or empty text has zeros throughout and fails. A text far from its own language may
    be labelled wrongly and is compared with the others, as is one without a language. Where nothing
    tells what a language looks like, a text stays if its characters are those of ordinary prose.
    Columns other than doc_id, text and lang are ignored.
    """
    measured, m, kept = _judged(docs, ["doc_id"], limits)
    return measured.select("doc_id", *(F.col(f"{m}.{f}") for f in _FIGURES), _base_failed(m).alias("base_failed"), kept.alias("kept"))


def keep_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with all their columns unchanged."""
    measured, _, kept = _judged(docs, docs.columns, limits)
    return measured.where(kept).select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for the ``documents`` table."""
    return judge(T.read(spark, root, "documents"))
