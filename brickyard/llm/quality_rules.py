"""Line-first cleaning of texts.

Every line is judged on its own by three kinds of rules (punctuation,
navigation, boilerplate); lines that fail are removed, and a document that
loses too much of its text that way is rejected as a whole. Two rules look at
the whole document first: it needs ten words, and at most a fifth of its words
may sit in five-word passages that occur twice or more in it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import map_texts, read_table

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
MAX_LOST_SHARE = 0.3  # of a document's letters and marks, in removed lines

SYMBOLS = "#*$%&|<>"
SENTENCE_MARK = re.compile(r"[.!?:;…。！？]")
# Scripts with sentence marks of their own, or with none: Hebrew to Mongolian, and all of East Asia.
OTHER_SCRIPT = re.compile(r"[\u0530-\u1cff\u2e80-\ud7ff]")
NOISY_WORD_END = re.compile(r"[#*$%&!?]{2,}(?=\s|$)")  # "word###", "WORD!!"
SEPARATORS = frozenset(["|", ">", "»", "›", "·", "•", "/", "::"])
LONG_LINE = 25  # words; Latin, Greek and Cyrillic prose this long has a sentence mark somewhere

# Words of menus in English, German, French and Spanish.
MENU_WORDS = frozenset(
    "about account archive archives blog cart categories category checkout contact events facebook faq forum gallery help "
    "home imprint info instagram links login logout menu my news next newsletter previous privacy products register rss "
    "search services shop sign sitemap support tags terms top twitter us youtube "
    "anmelden datenschutz hilfe impressum kontakt produkte startseite suche warenkorb "
    "accueil aide boutique connexion contactez panier produits recherche "
    "ayuda buscar carrito contacto inicio noticias productos tienda".split()
)

# Phrases of site furniture in English, German, French and Spanish.
BOILERPLATE = re.compile(
    r"all rights reserved|copyright ©|terms of (?:use|service)|privacy policy|cookie policy|use of cookies"
    r"|enable javascript|(?:accept|allow|reject|manage) (?:all )?cookies|skip to (?:main )?(?:content|navigation)"
    r"|click here|(?:subscribe to|sign up for) (?:our|the) newsletter|back to top|(?:©|\(c\)|copyright)[ ,–\-\d]*\d{4}"
    r"|alle rechte vorbehalten|datenschutzerkl|verwendet cookies"
    r"|tous droits réservés|politique de confidentialité|utilise des cookies"
    r"|todos los derechos reservados|política de privacidad|utiliza cookies",
    re.IGNORECASE,
)

COLUMNS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " base_failed boolean, kept boolean, clean_text string"
)


def line_passes(line: str) -> bool:
    """Whether one line with at least one word reads like text rather than page furniture or noise."""
    words = line.split()
    noisy = len(NOISY_WORD_END.findall(line))
    if noisy >= 2 and 5 * noisy >= len(words):
        return False
    if len(words) >= LONG_LINE and not SENTENCE_MARK.search(line) and not OTHER_SCRIPT.search(line):
        return False
    if len(words) < LONG_LINE and 4 * sum(w.lower() in MENU_WORDS for w in words) >= 3 * len(words):
        return False
    separators = sum(w in SEPARATORS for w in words)
    if separators >= 2 and 5 * separators >= len(words):
        return False
    # by letters, as one German word can say what takes three in English
    furniture = sum(len(m.group()) for m in BOILERPLATE.finditer(line))
    return not furniture or 5 * furniture < sum(map(len, words))


def repeated_words(words: list[bytes], width: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        j = first.setdefault(window, i)
        if j != i:
            inside[i : i + width] = inside[j : j + width] = b"\1" * width
    return sum(inside)


class Judgement(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    clean_text: str | None


def judge(text: str | None) -> Judgement:
    """Counts, verdict and remaining lines of one text."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at exactly the six ASCII white-space characters
    word_chars = len(text or "") - (len(raw) - sum(map(len, words)))
    seen: set[str] = set()
    clean, duplicates, lost = [], 0, 0
    for line in (text or "").split("\n"):
        if not line.encode().split():
            clean.append(line)
            continue
        duplicates += line in seen
        seen.add(line)
        if line_passes(line):
            clean.append(line)
        else:
            lost += sum(map(len, line.split()))
    repeated = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEAT_PERCENT * len(words)
    kept = not failed and lost <= MAX_LOST_SHARE * word_chars
    symbols = sum(map((text or "").count, SYMBOLS))
    return Judgement(
        len(words), word_chars, symbols, duplicates, repeated, failed, kept, "\n".join(clean) if kept else None
    )


def apply_quality_rules(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Each document's counts, its verdict ``kept`` and the lines left of it in ``clean_text``.

    ``keep`` names the columns carried along. A NULL text counts as empty, has
    no words and so fails; a rejected document has a NULL ``clean_text``.
    Repeated rows are judged alike, and an empty table gives an empty result.
    """

    def start():
        return lambda texts: list(zip(*map(judge, texts)))

    return map_texts(docs, keep, text, start, COLUMNS)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    return apply_quality_rules(read_table(spark, folder, "documents"), ["doc_id"]).drop("clean_text")


def keep_clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with failing lines removed and ``n_chars`` to match; other columns stay."""
    # packed, no column of the documents can clash with a count
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    judged = apply_quality_rules(packed, ["doc"]).filter("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}
    return judged.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])
