"""Finding personal data, and the words that would still reveal it once it is removed.

E-mail addresses, IP addresses, card and phone numbers are found by their form. A word
in the same text as such an entity discloses it when, over the whole corpus, the word's presence tells
most of what there is to know about the entity's. Disclosure is the pointwise mutual
information of word and entity as a share of the entity's own information; words from
``DISCLOSURE`` on are marked for removal as well, wherever they stand in the text.
Most entities stand in one text only. What discloses them is learned from their class:
all addresses of one mail domain or network, all numbers of one area or card issuer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.common import checkpointed, text_or_empty
from rentlens.llm.exact_dedup import content_hash

#: Patterns with the same matches as the plain ones beside them, but read in linear time.
PATTERNS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([ -]?[0-9])+ with 12 to 19 digits
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A whole word, with ``%s`` for its letters, or an e-mail address, whose parts are no words.
WORD = PATTERNS["email"].replace("%", "%%") + r"|(?<![\p{L}\p{N}])(?:%s)(?![\p{L}\p{N}])"
#: Different texts in which word and entity must meet.
SUPPORT = 3
#: Letters of a word: three or more, or any number in scripts with short names.
LETTERS = r"[\p{L}&&[^\p{IsLatin}]]++|\p{L}{3,}+"
DISCLOSURE = 0.8
SPAN = "struct<start: int, rank: int, kind: string, end: int, value: string>"


def located(text: Column, pattern: str | Column) -> Column:
    """Matches of ``pattern`` in ``text``: an array of ``start``, ``end`` (code points) and ``value``."""
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"), gaps.alias("gap"))
    empty = F.array().cast("array<struct<start: int, end: int, value: string>>")

    def add(found: Column, pair: Column) -> Column:
        start = found["at"] + pair["gap"]
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        match = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(
            pair["value"].isNull(), found["spans"]).otherwise(F.array_append(found["spans"], match)).alias("spans"))

    return F.when(F.rlike(text, F.lit(pattern)), F.aggregate(
        pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda f: f["spans"])).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value``, every second one doubled from the right, add up to tens."""
    figures = F.transform(F.split(F.reverse(digits(value)), ""), lambda d: F.try_to_number(d, F.lit("9")).cast("int"))
    weighed = F.transform(figures, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


CHECKS = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: F.forall(F.split(v, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3)
                             & (F.coalesce(F.substring(F.concat(F.lit("000"), p), -3, 3).cast("int"), F.lit(0)) <= 255)),
    "card": passes_luhn,
    "phone": lambda v: F.length(digits(v)).between(9, 15),
}


def entities(text: Column) -> Column:
    """Personal data in ``text`` by form, in order of start and kind."""
    def of_kind(rank: int, kind: str) -> Column:
        good = F.filter(located(text, PATTERNS[kind]), lambda s: CHECKS[kind](s["value"]))
        return F.transform(good, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end"),
            s["value"].alias("value")))

    return F.sort_array(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def words(text: Column) -> Column:
    """The different words in ``text``, as they are written, less the shortest in Latin letters."""
    found = F.regexp_extract_all(text, F.lit(WORD % LETTERS), F.lit(0))
    return F.array_distinct(F.filter(found, lambda w: ~w.contains("@")))


def entity_class(span: Column) -> Column:
    """Mail domain, network, area code or card issuer; never equal to a whole entity."""
    value, kind = span["value"], span["kind"]
    return (F.when(kind == "email", F.concat(F.lit("@"), F.lower(F.substring_index(value, "@", -1))))
            .when(kind == "ip", F.concat(F.substring_index(value, ".", 2), F.lit(".")))
            .when(kind == "phone", F.concat(F.lit("+"), F.substring(digits(value), 1, 5)))
            .otherwise(F.substring(digits(value), 1, 6)))


def occurrences(text: Column, terms: Column) -> Column:
    """Where words of ``text`` stand whose lower case is in ``terms``: an array of ``SPAN``."""
    written = F.array_join(F.filter(words(text), lambda w: F.array_contains(terms, F.lower(w))), "|")
    before, after = (F.lit(part) for part in (WORD % "\0").split("\0"))
    matches = F.filter(located(text, F.concat(before, written, after)), lambda m: ~m["value"].contains("@"))
    return F.transform(matches, lambda m: F.struct(
        m["start"].alias("start"), F.lit(len(PATTERNS)).alias("rank"), F.lit("term").alias("kind"), m["end"].alias("end"),
        F.lower(m["value"]).alias("value")))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``entities`` and ``terms`` (words that disclose one of them) of every document.

    Both are arrays of ``SPAN`` in order of start. A null text counts as empty. Every
    row of ``docs`` gives a row, ids that repeat or are null included.
    """
    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    found = checkpointed(rows.select("id", "text", entities(F.col("text")).alias("entities")).select(
        F.monotonically_increasing_id().alias("row"), "id", "entities",
        F.array_distinct(F.flatten(F.transform("entities", lambda s: F.array(s["value"], entity_class(s))))).alias("values"),
        F.when(F.size("entities") > 0, F.col("text")).alias("text")))
    disclosing = disclosing_words(rows, found.filter(F.size("values") > 0).select("text", "values"))
    terms = (found.select("row", F.explode("values").alias("entity")).join(disclosing, "entity")
             .groupBy("row").agg(F.collect_set("term").alias("terms")))
    return found.join(terms, "row", "left").select("id", "entities", F.when(
        F.col("terms").isNotNull(), occurrences(F.col("text"), F.col("terms"))).otherwise(
        F.array().cast(f"array<{SPAN}>")).alias("terms"))


def disclosing_words(rows: DataFrame, holding: DataFrame) -> DataFrame:
    """``entity`` and ``term`` of every word (in lower case) that discloses an entity or a class.

    ``rows`` has every ``text``, and ``holding`` those with entities and their ``values``,
    which are entities and their classes. All counts are of different texts, so copies
    neither hide a word nor expose one. The entity's share of a word's texts is smoothed
    by one text with its share of all texts. Chance must explain less than one such word
    in ``n``, or a large class would seem disclosed by words that met it a few times. Even a
    word in all texts of an entity discloses it only if it is rare enough elsewhere, so
    pairs with commoner words are never made.
    """
    def discloses(both: Column) -> Column:
        usual = F.col("n_entity") / F.col("n")
        share = (both + usual) / (F.col("n_term") + 1)
        return (F.log2(share / usual) >= -DISCLOSURE * F.log2(usual)) & (-both * F.log2(usual) >= F.log2("n"))

    def terms(text: str) -> Column:
        return F.explode(F.array_distinct(F.transform(words(F.col(text)), F.lower))).alias("term")

    texts = holding.select(content_hash(F.col("text")).alias("key"), "text", "values").distinct()
    size = rows.agg(F.count_distinct(content_hash(F.col("text"))).alias("n"))
    spread = (rows.select("text").distinct().select(terms("text")).groupBy("term").agg(F.count(F.lit(1)).alias("n_term"))
              .filter(F.col("n_term") >= SUPPORT))
    holders = texts.select("key", F.explode("values").alias("entity"))
    known = (holders.groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity")).join(F.broadcast(size))
             .filter((F.col("n_entity") >= SUPPORT) & (F.col("n_entity") < F.col("n"))))
    holders = checkpointed(holders.join(known, "entity"))
    beside = texts.join(holders, "key", "left_semi").select("key", terms("text")).join(spread, "term")
    together = (holders.join(beside, "key").filter(discloses(F.least("n_term", "n_entity")))
                .groupBy("entity", "term", "n", "n_entity", "n_term").agg(F.count(F.lit(1)).alias("both")))
    return together.filter((F.col("both") >= SUPPORT) & discloses(F.col("both"))).select("entity", "term")


def generalised(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` (in order of start) replaced by its kind in brackets."""
    done = F.aggregate(spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), lambda f, s: F.when(
        s["start"] >= f["at"], F.struct(F.concat(
            f["out"], F.substring(text, f["at"] + 1, s["start"] - f["at"]), F.lit("["), s["kind"], F.lit("]")).alias("out"),
            s["end"].alias("at"))).otherwise(f))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))
