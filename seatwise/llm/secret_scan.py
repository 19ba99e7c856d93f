"""Secrets in texts: known forms, and strings that look drawn at random.

Known forms are assignments to names such as ``password``, access key ids, and long
runs of hexadecimal digits. Other strings of 12 characters or more with letters are judged by two Markov models
of the next character, one of random strings and one of ordinary identifiers and long words:
a string is a secret if the first explains it better by more than a threshold per
character. Both models are trained from labelled samples.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from seatwise.llm import text as T

KINDS = ("assign", "access", "hex", "random")
REPLACEMENT = "[secret]"
RATIO = 0.4  # least log-likelihood ratio per character

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_NAME = re.compile(r"passw|secret|token|api_?key", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
# Looks random but is no secret: UUIDs, nucleotide and protein sequences, lists of short codes such as currencies, and
# single words of languages that the models don't know.
_PUBLIC = re.compile(
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}|[ACGTUN]{12,}|[ACDEFGHIKLMNPQRSTVWY]{20,}|([A-Z]{2,5}[/_-]){2,}[A-Z]{2,5}|[A-Z]?[a-z]{11,18}")

# Parts of ordinary identifiers, for the samples below.
IDENTIFIER_WORDS = (
    "account address array batch buffer cache chapter client column command config content count course current customer data date default "
    "description details device document download email enrollment error event export field file filter folder format function "
    "group handler header history image import index input instance item label language length level list local location manager "
    "message model module name network number object option order output package page param parent password path policy position "
    "previous process product profile project property query queue record region report request resource response result schedule "
    "schema search section semester server service session setting size source start state status storage stream string student "
    "summary system table target template text thread time title total transaction type update upload user value version view width window"
).split()
# Ordinary words, which also form long strings: compounds, hyphenated phrases, paths.
LANGUAGE_WORDS = {
    "en": (
        "the of and between through without knowledge understanding responsibility government development environmental international "
        "characteristics communication representative interdisciplinary uncharacteristically straightforward neighbourhood whatever "
        "thoughtful breakfast weather high quality world wide long term state art well known year old black white night work school "
        "light house water friendly every people about would which should because children young family business company health"
    ),
    "de": (
        "der die und nicht zwischen durch ohne Wissenschaft Verantwortung Gesellschaft Entwicklung Umwelt Geschwindigkeit Begrenzung "
        "Versicherung Bundes Verfassung Gericht Arbeits Markt Kranken Haus Schule Lehrer Kinder Garten Strasse Verkehr Ordnung Rechts "
        "Schutz Wirtschaft Minister Praesident Landes Regierung Wohnung Zimmer Schiff Fahrt Kapitaen Lebens Mittel Freund lich keit "
        "Hochschule Zugang Pflicht Beitrag Rechnung Pruefung Aufgabe Ueberwachung Grundstueck Zustaendigkeit Uebertragung Jahr hundert"
    ),
    "fr": (
        "le la et entre sans avec connaissance responsabilite gouvernement developpement environnement international caracteristique "
        "communication representant anticonstitutionnellement quartier toujours aujourd petit dejeuner travail ecole lumiere maison eau "
        "enfants jeune famille entreprise sante peut etre est ce que vous nous rendez grand mere chemin beaucoup quelque chose heureux"
    ),
    "es": (
        "el la y entre sin con conocimiento responsabilidad gobierno desarrollo medioambiente internacional caracteristica comunicacion "
        "representante electroencefalografista barrio siempre pequeno desayuno trabajo escuela luz casa agua ninos joven familia empresa "
        "salud quizas nosotros ustedes abuela camino mucho alguna cosa feliz ayuntamiento universidad investigacion desafortunadamente"
    ),
}
_ALPHABETS = ("0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefghijklmnopqrstuvwxyz0123456789")
_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_CHARACTERS = _LETTERS + "0123456789+/_=-"


def labelled_samples(n: int = 4000, seed: int = 7) -> list[tuple[str, bool]]:
    """``n`` made-up strings: random ones (true) and identifiers, paths, stamps and long words (false)."""
    pick = random.Random(seed)
    samples, languages = [], [words.split() for words in LANGUAGE_WORDS.values()]
    for i in range(n):
        if i % 2:
            alphabet = pick.choice((*_ALPHABETS, _LETTERS, _CHARACTERS[:64]))
            samples.append(("".join(pick.choices(alphabet, k=pick.randint(20, 64))), True))
            continue
        if pick.random() < 0.4:
            text, join = "", pick.choice(("", "", "-", "-", "_", "/"))
            words, form = pick.choice(languages), pick.choice((str.lower, str.lower, str.capitalize, str.upper))
            while len(text) < 20:
                text += (join if text else "") + form(pick.choice(words))
            samples.append((text, False))
            continue
        words = pick.choices(IDENTIFIER_WORDS, k=pick.randint(3, 7))
        words.insert(pick.randint(1, len(words)), str(pick.choice((pick.randint(0, 99), pick.randint(1990, 2040), "2024-01-15", "v2", "utf8"))))
        if pick.random() < 0.4:
            samples.append(("".join(w.capitalize() for w in words), False))
        else:
            samples.append((pick.choice("_-/").join(words), False))
    return samples


class MarkovRatio:
    """Log-likelihood ratio per character of random strings against ordinary identifiers."""

    def __init__(self, samples: Iterable[tuple[str, bool]], smoothing: float = 0.5):
        self.codes = np.full(128, len(_CHARACTERS), np.int64)
        self.codes[[ord(c) for c in _CHARACTERS]] = np.arange(len(_CHARACTERS))
        size = len(_CHARACTERS) + 1
        counts = np.full((2, size, size), smoothing)
        for text, secret in samples:
            codes = self._codes(text)
            np.add.at(counts[int(secret)], (codes[:-1], codes[1:]), 1)
        ordinary, drawn = np.log(counts / counts.sum(-1, keepdims=True))
        self.ratio = drawn - ordinary

    def _codes(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("ascii", "replace"), np.uint8)]

    def __call__(self, text: str) -> float:
        codes = self._codes(text)
        return float(self.ratio[codes[:-1], codes[1:]].mean()) if len(codes) > 1 else 0.0


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind number, end) of the known forms, in code points, end exclusive."""
    found = []
    if _NAME.search(text):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def _is_public(value: str) -> bool:
    """True for the forms of ``_PUBLIC`` and for alphabets, where most characters follow the one before."""
    steps = sum(ord(b) - ord(a) in (-1, 0, 1) for a, b in zip(value, value[1:]))
    return 2 * steps > len(value) or _PUBLIC.fullmatch(value) is not None


def random_spans(text: str, known: list[tuple[int, int, int]], ratio: MarkovRatio, least: float) -> list[tuple[int, int, int]]:
    """Spans of long strings outside the known ones that look drawn at random."""
    found, waiting = [], iter([*known, (len(text) + 1, 0, len(text) + 1)])
    start, _, end = next(waiting)
    for m in _LONG.finditer(text):
        while end <= m.start():
            start, _, end = next(waiting)
        value = m[0]
        if m.end() <= start and re.search("[A-Za-z]", value) and ratio(value) >= least and not _is_public(value):
            found.append((m.start(), 3, m.end()))
    return found


_SPANS = ArrayType(StructType([StructField(n, IntegerType()) for n in ("kind", "start", "end")]))


def secret_spans(text: Column, samples: Iterable[tuple[str, bool]] | None = None, least_ratio: float = RATIO) -> Column:
    """All secrets in a text column as an array of (kind, start, end), in order of start, then kind.

    ``kind`` is a position in ``KINDS``. A null or empty text has an empty array.
    """
    ratio = MarkovRatio(labelled_samples() if samples is None else samples)

    @F.arrow_udf(_SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            content = value.as_py() or ""
            known = known_spans(content)
            every = sorted(known + random_spans(content, known, ratio, least_ratio))
            rows.append([{"kind": kind, "start": start, "end": end} for start, kind, end in every])
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")])))

    return spans(text)


def find_secrets(docs: DataFrame, samples: Iterable[tuple[str, bool]] | None = None, least_ratio: float = RATIO) -> DataFrame:
    """The secrets of every document.

    Returns doc_id, n_assign, n_access and n_hex (counts of the known forms), base_sha256
    (SHA-256 of the known spans) and spans (all spans), both written ``kind:start:end``,
    comma-joined, in order of start, then kind; one row per row of ``docs``. A null or
    empty text has no spans and empty lists. Other columns are ignored.
    """
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ","
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint")
    found = docs.select("doc_id", secret_spans(F.col("text"), samples, least_ratio).alias("found"))
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])),
        F.sha2(written(F.filter("found", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        written("found").alias("spans"),
    )


def without_secrets(text: str, spans: Iterable[tuple[int, int, int]], replacement: str = REPLACEMENT) -> str:
    """``text`` with every stretch of overlapping spans (start, kind, end) replaced once."""
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], replacement]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redacted(text: Column, samples: Iterable[tuple[str, bool]] | None = None, least_ratio: float = RATIO) -> Column:
    """A text column with its secrets replaced; a null text stays null."""
    ratio = MarkovRatio(labelled_samples() if samples is None else samples)

    def clean(content: str | None) -> str | None:
        if not content:
            return content
        known = known_spans(content)
        return without_secrets(content, sorted(known + random_spans(content, known, ratio, least_ratio)))

    @F.arrow_udf(StringType())
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([clean(t.as_py()) for t in texts], pa.string())

    return cleaned(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return find_secrets(T.read(spark, root, "documents"))
