"""Replacing personal data and secrets by surrogates, with built-in functions only.

Found are people's names, e-mail and internet addresses, payment cards and bank
accounts with valid check digits, telephone, social security and passport
numbers, and secrets: keys, tokens, and values given to names such as
``password``. People are recognised by a title or a common given name before
their surname; from then on each of their names is replaced wherever it stands
in that document, so its mentions keep referring to one person.

A name's surrogate is another name of the same script and gender, which the key
picks from lists. Within a document no two names share a surrogate, and none
gets a name that the document already uses.

Any other surrogate is the original under a keyed cipher that exchanges each
character for another of its kind: a digit for a digit, a vowel for a vowel of
the same case, a consonant for a consonant, in Latin, Greek and Cyrillic script.
Format and punctuation stay. Whoever holds the key can undo the cipher.
Different originals therefore never share a surrogate, while equal ones always
do, in all documents; :func:`colliding_surrogates` checks this on any table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import read_table

KEY = "surrogates"  # pass a secret one in production

# Repetitions are possessive or bounded: long texts cost no backtracking.
EMAIL = r"(?<![\p{L}\p{N}._%+\-])[\p{L}\p{N}._%+\-]{1,64}+@[\p{L}\p{N}\-]{1,63}+(?:\.[\p{L}\p{N}\-]{1,63}+){1,8}+"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)"
CARD = r"(?<![\p{L}\d])\d(?:[ \-]?\d){12,18}+(?![\p{L}\d])"
# Telephone numbers. Bare digits count only after a plus or a leading zero; how they are grouped does not matter there.
_GAP = r"(?:[ \u00A0.\-/]?[()]?[ \-]?)"
_DATE = r"\d\d[.\-/]\d\d[.\-/](?:19|20)\d\d(?!\d)"
_END = r"(?![\p{L}\d]|\.\d)"
DIALLED = (
    rf"(?<![\p{{L}}\d.+])\+[1-9](?:{_GAP}\d){{6,14}}{_END}"
    rf"|(?<![\p{{L}}\d.,/+\-])(?!{_DATE})(?:0\d(?:[ \u00A0.\-]\d\d){{4}}|00[1-9](?:{_GAP}\d){{6,14}}"
    rf"|\(?0\)?\d(?:{_GAP}\d){{7,10}}|\(?0\d{{2,4}}\)? [/\-] \d(?: ?\d){{4,8}}){_END}"
)
PHONE = (
    r"(?<![\p{L}\d.])(?:(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .\-])\d{3,4}[ .\-]\d{3,4}(?!\d|\.\d)"
    r"|(?:\([1-9]\d\d\) ?|[1-9]\d\d[ .\-])(?:\d{6,7}|\d{2,3}(?:[ .\-]\d\d){2})(?!\d|\.\d)"
    r"|[1-9]\d[ .\-]\d{3}(?:[ .\-]\d\d){2}(?!\d|\.\d))"
)
SOCIAL_SECURITY = r"(?<![\d\-])\d{3}-\d{2}-\d{4}(?![\d\-])"
IBAN = r"(?<![\p{L}\d])[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?(?![\p{L}\d])"
_HEX = "[0-9A-Fa-f]{1,4}"
IPV6 = rf"(?<![\p{{L}}\d:.])(?:(?:{_HEX}:){{7}}{_HEX}|{_HEX}(?::{_HEX}){{0,5}}::(?:{_HEX}(?::{_HEX}){{0,5}})?+)(?![\p{{L}}\d:])"
# Looking ahead first spares most places the costly look behind.
PASSPORT = r"(?=[A-Z\d])(?<=[: ])(?<=(?i:passport|reisepass|passeport|pasaporte)(?i: no\.?| nr\.?| number){0,1}[: ]{1,2})[A-Z]{0,2}\d{6,9}(?![\p{L}\d])"
# Keys that say what they are by their first letters, and what stands between the lines around a private key.
KEY_PREFIX = r"(?:AKIA|ASIA|ghp_|gho_|glpat-|xox[bp]-|sk-|AIza)"
ACCESS_KEY = rf"(?<![\p{{L}}\d]){KEY_PREFIX}[A-Za-z\d_\-]{{16,}}+"
BEARER_TOKEN = r"(?<= )(?<=(?i:bearer) )[^\s\"']{8,}+"
PRIVATE_KEY = r"(?<=-)(?<=PRIVATE KEY-----)[A-Za-z\d+/=\s]{16,}+(?=-----END)"
# A secret runs to its closing quote, or else to white space or any quote.
SECRET = (
    r"(?<=[=:\s\"'])(?<=(?i:token|secret|password|passwd|api_key|apikey|access_key)[\"']?\s{0,2}[=:]\s{0,2}[\"']?)"
    r"(?:(?<=\")[^\"\r\n]{8,}+(?=\")|(?<=')[^'\r\n]{8,}+(?=')|[^\s\"']{8,}+)"
)
ENTITY = "|".join(
    [PRIVATE_KEY, SECRET, BEARER_TOKEN, ACCESS_KEY, EMAIL, IPV4, IPV6, IBAN, PASSPORT, DIALLED, CARD, SOCIAL_SECURITY, PHONE]
)

# Titles in English, German, French, Spanish and Russian.
FEMALE_TITLES = "Mrs Ms Miss Frau Madame Mme Mlle Señora Sra Госпожа".split()
MALE_TITLES = "Mr Herr Monsieur Señor Sr Господин".split()
OTHER_TITLES = "Dr Prof".split()

# Given names that tell a person from a capitalised word, and that stand in for other given names.
FEMALE_NAMES = (
    "Agnes Alice Amelia Anna Barbara Beatrice Camille Carmen Caroline Catherine Charlotte Claire Clara Dorothy Elena "
    "Elizabeth Emily Emma Eva Frieda Hannah Helen Ingrid Irene Isabel Jessica Johanna Julia Karen Laura Linda Lucia "
    "Margaret Maria Marie Martha Mary Monika Nicole Olivia Patricia Paula Petra Sabine Sandra Sarah Sophie Susan Teresa Ursula"
).split()
MALE_NAMES = (
    "Albert Alexander Andreas Antonio Arthur Benjamin Carlos Charles Christian Daniel David Diego Edward Emil Eric "
    "Felix Francisco Frederick George Gustav Hans Henry Hugo Jacques James Javier Jean John Jorge Joseph Juan Jürgen "
    "Karl Klaus Louis Luis Manuel Martin Matthew Michael Miguel Nicholas Oliver Otto Paul Pedro Peter Philip Pierre "
    "Robert Samuel Stefan Steven Thomas Victor Werner William Wolfgang"
).split()
CYRILLIC_FEMALE_NAMES = "Анна Вера Галина Дарья Елена Ирина Ксения Мария Нина Ольга Полина Светлана Тамара Юлия".split()
CYRILLIC_MALE_NAMES = "Алексей Борис Виктор Глеб Дмитрий Иван Кирилл Михаил Николай Олег Павел Роман Сергей Фёдор".split()
# Surnames are put together: a stem with each ending; Cyrillic ones add an "а" for women.
SURNAMES = [
    stem + end
    for end in "ford ton well mann berg ner".split()
    for stem in (
        "Ash Bar Brad Brom Carl Clay Crans Dal Dern Elm Falk Fin Gar Gren Hal Hart Hein Hol Kel Kess Kirn Lam Lind Lock "
        "Mal Mar Mil Nor Oster Pem Pres Rad Ros Sand Sel Stan Stein Thorn Ul Wal Wes Wil"
    ).split()
]
CYRILLIC_SURNAMES = [
    stem + end
    for end in ("ов", "ин")
    for stem in "Бел Вор Гус Дрозд Ермил Жар Зор Кал Лап Мор Нос Орл Пан Руд Сав Тих Уш Фил Хар Чиж".split()
]
# Names that begin sentences as ordinary words; there they stay.
SENTENCE_WORDS = "Best Bill Case Chance Day Early Grace Hope Joy King Little Long Major Mark May Page Rich Rose Short Will Wise Young".split()

_NAME = r"\p{Lu}(?:\p{L}|['’](?=\p{L})){1,40}+"
_TITLE = "(?:" + "|".join(t for x in [*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES] for t in (x, x.upper())) + r")\.?[ \u00A0]"
_GIVEN = "(?:" + "|".join([*FEMALE_NAMES, *MALE_NAMES, *CYRILLIC_FEMALE_NAMES, *CYRILLIC_MALE_NAMES]) + ")"
PERSON = rf"(?<!\p{{L}})(?=\p{{Lu}})(?:{_TITLE}|(?={_GIVEN} {_NAME})){_NAME}(?:[ \-]{_NAME}){{0,2}}"

# Characters that stand in for each other; small and capital letters in equal order.
LETTERS = [
    "aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ",
]
DIGITS = "0123456789"
PIECE = 512  # characters exchanged in one go, as each depends on all before it
ALPHABETS = [DIGITS, *LETTERS, *map(str.upper, LETTERS)]
HEXADECIMAL = [DIGITS + "abcdef", DIGITS + "ABCDEF"]


def _shift(done: Column, key: str | Column) -> Column:
    """A number that follows from the key and the letters and digits exchanged so far, however written."""
    plain = F.regexp_replace(F.lower(done), r"[^\p{L}\p{N}]", "")
    return F.conv(F.substring(F.sha2(F.concat(key if isinstance(key, Column) else F.lit(key), plain), 256), 1, 8), 16, 10).cast("long")


def exchange(value: Column, key: str, alphabets: list[str] = ALPHABETS) -> Column:
    """``value`` with each character exchanged for another one of its alphabet; others stay."""

    def one(piece: Column, number: Column) -> Column:
        own_key = F.concat(F.lit(key), F.when(number > 0, number.cast("string")).otherwise(""))

        def step(done: Column, char: Column) -> Column:
            alphabet = F.coalesce(*[F.when(F.contains(F.lit(a), char), F.lit(a)) for a in alphabets])
            move = _shift(done, own_key) % (F.length(alphabet) - 1) + 1
            place = (F.position(char, alphabet) - 1 + move) % F.length(alphabet) + 1
            return F.concat(done, F.coalesce(F.substring(alphabet, place.cast("int"), F.lit(1)), char))

        return F.aggregate(F.regexp_extract_all(piece, F.lit("(?s)."), F.lit(0)), F.lit(""), step)

    pieces = F.regexp_extract_all(value, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.array_join(F.transform(pieces, one), "")


def _exchange_within(value: Column, key: str, belongs, alphabets: list[str] = ALPHABETS) -> Column:
    """``value`` exchanged as often as it takes to get back to the kind of values that ``belongs`` tells.

    So no surrogate of one kind equals one of another. Nearly always one exchange is enough.
    """
    again = lambda x, _: F.when(belongs(x), x).otherwise(exchange(x, key, alphabets))
    return F.aggregate(F.sequence(F.lit(1), F.lit(16)), exchange(value, key, alphabets), again)


def _iban_rest(account: Column) -> Column:
    """An account number modulo 97, its first four characters moved to the end and letters read as 10 to 35."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        value = F.position(char, F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step)


def _exchange_iban(value: Column, key: str) -> Column:
    """Country and format stay; the check digits are those of the new account."""
    country, rest = F.substring(value, 1, 2), exchange(F.substring(value, 5, 40), key)
    check = 98 - _iban_rest(F.concat(country, F.lit("00"), rest))
    return F.concat(country, F.lpad(check.cast("string"), 2, "0"), rest)


def _exchange_ipv4(value: Column, key: str) -> Column:
    def step(done: Column, octet: Column) -> Column:
        return F.concat(done, F.lit("."), ((octet.cast("long") + _shift(done, key) % 255 + 1) % 256).cast("string"))

    return F.substring(F.aggregate(F.split(value, r"\."), F.lit(""), step), 2, 15)


def _luhn(digits: Column) -> Column:
    """Sum of a card number's digits, each second one from the right doubled, modulo 10."""
    numbers = F.regexp_extract_all(F.reverse(digits), F.lit(r"\d"), F.lit(0))
    weighted = F.transform(numbers, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2))
    return F.aggregate(weighted, F.lit(0), lambda total, d: total + F.floor(d / 10).cast("int") + d % 10) % 10


def _exchange_card(value: Column, key: str) -> Column:
    body = exchange(F.substring(value, F.lit(1), F.length(value) - 1), key)
    return F.concat(body, ((10 - _luhn(F.concat(body, F.lit("0")))) % 10).cast("string"))


def _split_at(value: Column, pattern: str) -> tuple[Column, Column]:
    """``value`` before and from the place where ``pattern``, which reaches its end, begins."""
    end = F.regexp_extract(value, pattern, 0)
    return F.substring(value, F.lit(1), F.length(value) - F.length(end)), end


def surrogate(entity: Column, key: str = KEY) -> Column:
    """What stands in for one found entity; long digit runs that are no card number stay as they are."""
    is_a = lambda pattern: entity.rlike(f"^(?:{pattern})$")
    address, domain_end = _split_at(entity, r"\.(?:xn--[^.]*|[^.\d]*)$")
    country, number = F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ .\-(]))?", 0), F.regexp_replace(
        entity, r"^\+\d{1,3}(?=[ .\-(])", ""
    )
    prefix = F.regexp_extract(entity, f"^{KEY_PREFIX}", 0)
    # kinds of values that keep to themselves: document numbers, hexadecimal ones in small or capital letters, and the rest
    numbered, lower, upper = r"^[A-Z]{0,2}\d{6,9}$", r"^[0-9a-f]+$", r"^(?=.*[A-F])[0-9A-F]+$"
    return (
        F.when(is_a(EMAIL), F.concat(exchange(address, key), domain_end))
        .when(is_a(IPV4), _exchange_ipv4(entity, key))
        .when(is_a(IPV6), exchange(entity, key, HEXADECIMAL[:1]))
        .when(is_a(IBAN), F.when(_iban_rest(entity) == 1, _exchange_iban(entity, key)).otherwise(entity))
        .when(is_a(DIALLED), F.concat(country, exchange(number, key)))
        .when(is_a(CARD), F.when(_luhn(entity) == 0, _exchange_card(entity, key)).otherwise(entity))
        .when(is_a(f"{SOCIAL_SECURITY}|{PHONE}"), F.concat(country, exchange(number, key)))
        .when(prefix != "", F.concat(prefix, exchange(F.regexp_replace(entity, f"^{KEY_PREFIX}", ""), key)))
        .when(entity.rlike(numbered), exchange(entity, key))
        .when(entity.rlike(lower), _exchange_within(entity, key, lambda x: ~x.rlike(numbered), HEXADECIMAL[:1]))
        .when(entity.rlike(upper), _exchange_within(entity, key, lambda x: x.rlike(upper) & ~x.rlike(numbered), HEXADECIMAL[1:]))
        .otherwise(_exchange_within(entity, key, lambda x: ~x.rlike("|".join([numbered, lower, upper]))))
    )


def _listed(names: list[str]) -> Column:
    return F.split(F.lit(" ".join(names)), " ")


def _people(text: Column) -> Column:
    """``name`` (lower case) and ``kind`` of every part of each person's name: f or m for a given name, s for a surname."""

    def parts(phrase: Column) -> Column:
        names = F.split(F.regexp_replace(phrase, f"^{_TITLE}", ""), r"[ \-]")
        titled = lambda titles: phrase.rlike("^(?:" + "|".join(x for t in titles for x in (t, t.upper())) + r")\.?[ \u00A0]")
        female = F.lower(names[0]).isin([n.lower() for n in FEMALE_NAMES + CYRILLIC_FEMALE_NAMES])
        gender = F.when(titled(FEMALE_TITLES) | (~titled(MALE_TITLES) & female), "f").otherwise("m")
        kind = lambda i: F.when(i == F.size(names) - 1, "s").otherwise(gender)
        return F.transform(names, lambda n, i: F.struct(F.lower(n).alias("name"), kind(i).alias("kind")))

    return F.flatten(F.transform(F.regexp_extract_all(text, F.lit(PERSON), F.lit(0)), parts))


def name_surrogates(people: Column, key: str = KEY) -> Column:
    """``old`` (lower case) and ``new`` for each different name in ``people``; no two share a new one."""
    names = F.array_distinct(F.transform(people, lambda p: p["name"]))

    def choose(done: Column, name: Column) -> Column:
        kind = F.filter(people, lambda p: p["name"] == name)[0]["kind"]
        cyrillic = name.rlike(r"^\p{IsCyrillic}")
        pool = (
            F.when(cyrillic & (kind == "f"), _listed(CYRILLIC_FEMALE_NAMES))
            .when(cyrillic & (kind == "m"), _listed(CYRILLIC_MALE_NAMES))
            .when(cyrillic & name.rlike("[ая]$"), _listed([n + "а" for n in CYRILLIC_SURNAMES]))
            .when(cyrillic, _listed(CYRILLIC_SURNAMES))
            .when(~name.rlike(r"^\p{IsLatin}"), F.array().cast("array<string>"))
            .when(kind == "f", _listed(FEMALE_NAMES))
            .when(kind == "m", _listed(MALE_NAMES))
            .otherwise(_listed(SURNAMES))
        )
        start = _shift(name, key) % F.greatest(F.size(pool), F.lit(1)) + 1
        turned = F.concat(F.slice(pool, start, F.size(pool)), F.slice(pool, F.lit(1), start - 1))
        free = F.filter(turned, lambda n: ~F.array_contains(names, F.lower(n)) & ~F.exists(done, lambda d: d["new"] == n))
        # other scripts, and documents with more people than the lists have names
        new = F.coalesce(F.get(free, F.lit(0)), F.initcap(exchange(name, key)))
        return F.concat(done, F.array(F.struct(name.alias("old"), new.alias("new"))))

    return F.aggregate(names, F.array().cast("array<struct<old: string, new: string>>"), choose)


def find_entities(docs: DataFrame, text: str = "text", key: str = KEY) -> DataFrame:
    """``docs`` with ``__names``, the surrogates of people's names, ``__pattern``, what to look for, and ``__found``, all matches in order."""
    named = docs.withColumn("__people", _people(F.col(text)))
    named = named.withColumn("__names", F.when(F.size("__people") > 0, name_surrogates(F.col("__people"), key))).drop("__people")
    written = F.flatten(F.transform("__names", lambda n: F.array(F.initcap(n["old"]), F.upper(n["old"]))))
    # names are only letters and apostrophes, so they need no quoting; "McLean" is found by ignoring case after the first letter
    spelled = lambda names: F.array_join(F.transform(names, lambda n: F.concat(F.substring(n, 1, 1), F.lit("(?iu:"), F.substring(n, 2, 40), F.lit(")"))), "|")
    common = F.array(*map(F.lit, [*SENTENCE_WORDS, *map(str.upper, SENTENCE_WORDS)]))
    inside = r"(?<=[\p{L},;] |(?:Mr|Mrs|Ms|Dr|Prof|Sr|Sra|Mme|Mlle)\. )(?:"
    pattern = F.concat(
        F.lit(ENTITY + r"|(?<!\p{L})(?:"), spelled(F.array_except(written, common)), F.lit(r"|(?!))(?!\p{L})|" + inside),
        spelled(F.array_intersect(written, common)), F.lit(r"|(?!))(?!\p{L})"),
    )
    return named.withColumn("__pattern", F.coalesce(pattern, F.lit(ENTITY))).withColumn(
        "__found", F.regexp_extract_all(text, F.col("__pattern"), F.lit(0))
    )


def replace_personal_data(docs: DataFrame, text: str = "text", key: str = KEY) -> DataFrame:
    """``docs`` with surrogates in the column ``text`` and their number in ``n_replaced``.

    All other columns stay; one named ``n_replaced`` is overwritten. A NULL
    text stays NULL with nothing replaced; repeated rows are treated alike, and an
    empty table gives an empty result.
    """

    def new(entity: Column) -> Column:
        name = F.get(F.filter("__names", lambda n: n["old"] == F.lower(entity)), F.lit(0))["new"]
        cased = F.when(F.upper(entity) == entity, F.upper(name)).otherwise(name)
        return F.coalesce(cased, surrogate(entity, key))

    found = find_entities(docs, text, key).withColumn("__new", F.transform("__found", new))
    between = F.split(text, F.col("__pattern"), -1)
    pieces = F.zip_with(between, F.col("__new"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("__found", "__new", lambda a, b: a != b), lambda x: x))
    return (
        found.withColumn("n_replaced", F.coalesce(F.greatest(changed, F.lit(0)), F.lit(0)).cast("long"))
        .withColumn(text, F.when(F.col("n_replaced") > 0, F.array_join(pieces, "")).otherwise(F.col(text)))
        .drop("__names", "__pattern", "__found", "__new")
    )


def hide_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with surrogates in ``text`` and ``n_chars`` to match; the columns stay the same."""
    # packed, no column of the documents can clash with a new one
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    replaced = replace_personal_data(packed)
    return replaced.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def colliding_surrogates(docs: DataFrame, text: str = "text", key: str = KEY) -> DataFrame:
    """``surrogate, originals`` for each surrogate, names aside, that stands for more than one original; no rows if all is well."""
    entities = docs.select(F.explode(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).alias("entity")).distinct()
    pairs = entities.select("entity", surrogate(F.col("entity"), key).alias("surrogate")).filter("entity != surrogate")
    return pairs.groupBy("surrogate").agg(F.count(F.lit(1)).alias("originals")).filter("originals > 1")


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates for personal data, and how many there are."""
    return replace_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
