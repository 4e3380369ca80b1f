"""Allowing or blocking web pages by their addresses.

Explicit rules come first. Other addresses are judged by their words: hosts
often join words into one name ("freebetsonline"), so each name is split into
the words that are likeliest together (Viterbi over single-word frequencies,
counted on the pages themselves), and a naive Bayes classifier weighs the words
of host and path. It starts from short word lists and then learns from all
addresses which other words keep company with the unwanted ones. One word that
is harmless elsewhere ("free", "farm", "diet") never blocks an address: it takes
a telling one, or several that speak against it.

Words are counted exactly, in tables that stay distributed: each name meets only
the counts of strings inside it, each address only the weights of its own words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.storage import written
from .texts import map_texts, read_table

# Host and path beginning, and what to do with it.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Words of sites that a text corpus does without: those that tell by themselves, and those that do so in company.
TELLING_WORDS = (
    "betting bingo casino casinos escort escorts gambling jackpot keygen lottery nude payday poker porn porno slots torrent "
    "torrents viagra warez xxx"
).split()
SUSPECT_WORDS = (
    "adult ads adserver bet bets bonus buy cheap click clicks coupon crack deal deals diet farm free loan loans pharmacy pill "
    "pills promo replica sex sexy spam track tracker win winner"
).split()
# And ordinary ones.
ORDINARY_WORDS = (
    "about academy archive article articles bank blog book books city club community daily docs education forum garden "
    "guide health help history home house journal kids law learn library magazine mail museum music nature news online "
    "open people photo project research review school science society sport story street study support team travel "
    "university weather wiki world www"
).split()

LONGEST_WORD = 24


def _ascii_lower(value: Column) -> Column:
    return F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for NULL or without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return _ascii_lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: dict[str, str] = RULES) -> Column:
    """The longest rule whose host is ``host`` or a parent domain and whose path begins ``path``; else NULL."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{domain}") & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class Segmenter:
    """Splits joined names into words by the frequencies of single words; ``total`` is the sum of all counts."""

    def __init__(self, total: int):
        listed = TELLING_WORDS + SUSPECT_WORDS + ORDINARY_WORDS
        self.listed = dict.fromkeys(listed, 1 + total / 20_000)
        self.unknown = math.log(total + sum(self.listed.values()) + 10)

    def split(self, name: str, counts: dict[str, int]) -> list[str]:
        """The likeliest words of ``name``; ``counts`` has the known strings inside it."""

        def cost(word: str) -> float:
            known = counts.get(word, 0) + self.listed.get(word, 0)
            # an unseen word costs more with each letter, so that known words win wherever they fit
            return self.unknown - math.log(known) if known and len(word) > 1 else self.unknown + 2.5 * len(word)

        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - LONGEST_WORD), end)
            best.append(min((best[i][0] + cost(name[i:end]), i) for i in starts))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


def word_counts(pages: DataFrame, html: str = "html") -> DataFrame:
    """``word, n``: how often each word stands in the text of all pages."""
    spoken = F.regexp_extract_all(F.lower(F.regexp_replace(html, r"<[^>]*+>", " ")), F.lit(r"\p{L}{2,24}+"), F.lit(0))
    return pages.select(F.explode(spoken).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """``name, words``: each distinct ``name`` split into words by the table ``counts`` of :func:`word_counts`."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    name, length = F.col("name"), F.length("name")
    inside = F.transform(
        F.sequence(F.lit(1), length),
        lambda i: F.transform(
            F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), length - i + 1)), lambda n: F.substring(name, i, n)
        ),
    )
    strings = names.select("name", F.explode(F.array_distinct(F.flatten(inside))).alias("word"))
    known = strings.join(counts, "word").select("name", F.concat_ws(" ", "word", "n").alias("known"))
    # names and words are letters only, so a blank parts them
    listed = known.union(names.select("name", F.lit(None).cast("string"))).groupBy("name").agg(F.collect_list("known").alias("known"))

    def start():
        segmenter = Segmenter(total)

        def split(line: str) -> list[str]:
            name, *known = line.split(" ")
            return segmenter.split(name, dict(zip(known[::2], map(int, known[1::2]))))

        return lambda lines: [[split(line) for line in lines]]

    lines = listed.withColumn("line", F.concat_ws(" ", "name", "known"))
    return map_texts(lines, ["name"], "line", start, "words array<string>")


def unwanted_addresses(words: DataFrame) -> DataFrame:
    """``host, path`` of the addresses whose words speak for blocking, from ``host, path, pages, words``.

    Addresses with a telling word or two suspect ones stand for blocked ones, the
    others for allowed ones, each as often as it has ``pages``. A word weighs the
    logarithm of its likelihood ratio. An address without a telling word needs two
    different words that speak against it.
    """
    telling = F.arrays_overlap("words", F.array(*map(F.lit, TELLING_WORDS)))
    suspect = F.size(F.array_intersect("words", F.array(*map(F.lit, SUSPECT_WORDS)))) > 1
    split = words.withColumn("telling", telling).withColumn("bad", F.when(telling | suspect, F.col("pages")).otherwise(0))
    split = split.withColumn("good", F.col("pages") - F.col("bad"))
    sums = split.agg(*[F.coalesce(F.sum(F.col(c) * F.size("words")), F.lit(0)) for c in ("bad", "good")]).first()
    bad, good = sums[0] + 5 * len(TELLING_WORDS) + len(SUSPECT_WORDS), sums[1] + 5 * len(ORDINARY_WORDS)
    share = bad / (bad + good)
    balance = math.log(share / (1 - share))

    listed = [(w, 5, 0) for w in TELLING_WORDS] + [(w, 1, 0) for w in SUSPECT_WORDS] + [(w, 0, 5) for w in ORDINARY_WORDS]
    each = split.select("host", "path", "telling", F.explode("words").alias("word"), "bad", "good")
    counted = each.select("word", "bad", "good").union(words.sparkSession.createDataFrame(listed, "word string, bad long, good long"))
    weight = F.log((F.sum("bad") + share) / (F.sum("good") + 1 - share)) - balance
    weights = counted.groupBy("word").agg(weight.alias("weight"))
    against = F.collect_set(F.when(F.col("weight") > 0, F.col("word")))
    scored = each.join(weights, "word").groupBy("host", "path", "telling").agg(F.sum("weight").alias("score"), against.alias("against"))
    enough = F.col("telling") | (F.size("against") > 1)
    # rounded, because the order of adding changes the last digits
    return scored.filter(enough & (F.round(F.col("score") + balance, 9) > 0)).select("host", "path")


def filter_urls(
    pages: DataFrame, keep: list[str], rules: dict[str, str] = RULES, url: str = "url", html: str = "html"
) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of each page's address.

    Where no rule fits, ``rule`` is NULL and the classifier decides; addresses
    without words, NULL ones among them, are allowed. Repeated rows are judged alike.
    """
    host, path = host_and_path(F.col(url))
    addresses = pages.select(*keep, host.alias("host"), path.alias("path"))
    names = F.regexp_extract_all(F.lower(F.concat_ws(" ", "host", "path")), F.lit(r"\p{L}+"), F.lit(0))
    distinct = addresses.groupBy("host", "path").agg(F.count(F.lit(1)).alias("pages"))
    named = distinct.select("host", "path", "pages", F.explode(names).alias("name"))
    words = split_names(named.select("name").distinct(), written(word_counts(pages, html), "page-words"))
    of_address = named.join(words, "name").groupBy("host", "path", "pages").agg(F.flatten(F.collect_list("words")).alias("words"))

    unwanted = unwanted_addresses(written(of_address, "address-words")).withColumn("judged", F.lit("block"))
    judged = addresses.join(unwanted, ["host", "path"], "left").select(*keep, "host", "path", "judged")
    ruled = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.create_map(*[F.lit(x) for item in rules.items() for x in item])
    verdict = F.coalesce(F.try_element_at(by_rule, F.col("rule")), "judged", F.lit("allow"))
    return ruled.withColumn("verdict", verdict).drop("judged")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return filter_urls(read_table(spark, folder, "pages"), ["page_id"])
