"""Word-cloud corpora, word frequencies, collocations and TF-IDF over listing texts.

Texts stay as rows of tokens: nothing is concatenated into one corpus string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.session import cut_lineage

# Common English stop words used by word clouds by default (lower case).
STOP_WORDS = [
    "a", "about", "above", "after", "again", "against", "all", "also", "am", "an", "and", "any", "are",
    "aren't", "as", "at", "be", "because", "been", "before", "being", "below", "between", "both", "but", "by",
    "can", "can't", "cannot", "com", "could", "couldn't", "did", "didn't", "do", "does", "doesn't", "doing",
    "don't", "down", "during", "each", "else", "ever", "few", "for", "from", "further", "get", "had", "hadn't",
    "has", "hasn't", "have", "haven't", "having", "he", "he'd", "he'll", "he's", "hence", "her", "here",
    "here's", "hers", "herself", "him", "himself", "his", "how", "how's", "however", "http", "i", "i'd", "i'll",
    "i'm", "i've", "if", "in", "into", "is", "isn't", "it", "it's", "its", "itself", "just", "k", "let's",
    "like", "me", "more", "most", "mustn't", "my", "myself", "no", "nor", "not", "of", "off", "on", "once",
    "only", "or", "other", "otherwise", "ought", "our", "ours", "ourselves", "out", "over", "own", "r", "same",
    "shall", "shan't", "she", "she'd", "she'll", "she's", "should", "shouldn't", "since", "so", "some", "such",
    "than", "that", "that's", "the", "their", "theirs", "them", "themselves", "then", "there", "there's",
    "therefore", "these", "they", "they'd", "they'll", "they're", "they've", "this", "those", "through", "to",
    "too", "under", "until", "up", "very", "was", "wasn't", "we", "we'd", "we'll", "we're", "we've", "were",
    "weren't", "what", "what's", "when", "when's", "where", "where's", "which", "while", "who", "who's", "whom",
    "why", "why's", "with", "won't", "would", "wouldn't", "www", "you", "you'd", "you'll", "you're", "you've",
    "your", "yours", "yourself", "yourselves",
]
# Function words left out of a cloud that also shows phrases.
CLOUD_STOP_WORDS = ["a", "an", "and", "from", "in", "is", "of", "on", "the", "this", "to", "with"]
# A word character is any Unicode letter or number, or '_' (marks and other joiners are not).
WORD_CHAR = r"[\p{L}\p{N}_]"
WORD = WORD_CHAR + r"[\p{L}\p{N}_']*"


def filter_corpus(df: DataFrame, exclude: str = "bedroom, garden") -> DataFrame:
    """Texts with whitespace-delimited tokens equal (case-insensitively) to an excluded word removed."""
    excluded = [w.strip().lower() for w in exclude.split(",") if w.strip()]
    ex = F.array(*[F.lit(w) for w in excluded]) if excluded else F.array().cast("array<string>")
    tokens = F.split(F.col("text"), r"(?U)\s+")
    kept = F.filter(tokens, lambda t: (t != "") & ~F.array_contains(ex, F.lower(t)))
    return df.select("id", F.array_join(kept, " ").alias("text"))


def tokens(df: DataFrame, by: str, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """(by, doc id, position, token): word tokens with a trailing 's dropped; digit-only and
    stop-word tokens are removed."""
    rows = df.select(by, "id", F.posexplode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("pos", "token"))
    rows = rows.withColumn("token", F.regexp_replace("token", "'[sS]$", ""))
    stop = F.array(*[F.lit(w) for w in stop_words])
    return rows.filter((F.col("token") != "") & ~F.col("token").rlike(r"^(?U)\d+$")
                       & ~F.array_contains(stop, F.lower("token")))


def merged_forms(counts: DataFrame, by: str, token: str = "token", cnt: str = "cnt") -> DataFrame:
    """Which word each lower-case form counts towards: (by, form, key, word, count).

    Case variants share a form, shown as their most frequent spelling. A form ending
    in 's' but not 'ss' folds into the one without the 's' when that occurs in the same group.
    """
    forms = counts.groupBy(by, F.lower(token).alias("form")).agg(
        F.sum(cnt).alias("count"),
        F.min_by(F.col(token), F.struct(-F.col(cnt), F.col(token))).alias("word"))
    singular = F.when(F.col("form").endswith("s") & ~F.col("form").endswith("ss"),
                      F.expr("substring(form, 1, length(form) - 1)"))
    known = forms.select(by, F.col("form").alias("_single"), F.col("word").alias("_word"))
    joined = forms.withColumn("_single", singular).join(known, [by, "_single"], "left")
    return joined.select(by, "form", F.when(F.col("_word").isNotNull(), F.col("_single")).otherwise(F.col("form"))
                         .alias("key"), F.coalesce("_word", "word").alias("word"), "count")


def merge_forms(counts: DataFrame, by: str, token: str = "token", cnt: str = "cnt") -> DataFrame:
    """Counts of merged words: (by, key, word, count)."""
    return merged_forms(counts, by, token, cnt).groupBy(by, "key", "word").agg(F.sum("count").alias("count"))


def word_frequencies(df: DataFrame, by: str, top: int = 200, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Top words per group with weight = count / the group's top count."""
    toks = tokens(df, by, stop_words)
    counts = toks.groupBy(by, "token").agg(F.count(F.lit(1)).alias("cnt"))
    merged = merge_forms(counts, by)
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col("word"))
    ranked = merged.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= top)
    ranked = ranked.withColumn("_top", F.max("count").over(Window.partitionBy(by)))
    return ranked.select(by, "word", F.col("count").cast("bigint"), (F.col("count") / F.col("_top")).alias("weight"))


def _ll(k, n, x):
    return F.ln(F.greatest(x, F.lit(1e-10))) * k + F.ln(F.greatest(1 - x, F.lit(1e-10))) * (n - k)


def _words_and_phrases(df: DataFrame, by: str, stop_words: list[str]) -> tuple[DataFrame, DataFrame]:
    """Merged word counts (by, key, word, count), and every adjacent pair of them with its
    count and log-likelihood ratio (by, k1, k2, phrase, count, score).

    Neighbours are paired inside each text's own row, so only pair counts are shuffled.
    """
    token = F.transform(F.regexp_extract_all("text", F.lit(WORD), 0), lambda t: F.regexp_replace(t, "'[sS]$", ""))
    rows = df.select(by, F.filter(token, lambda t: (t != "") & ~t.rlike(r"^(?U)\d+$")).alias("_t"))
    stop = F.array(*[F.lit(w) for w in stop_words]).cast("array<string>")
    single = rows.select(by, F.explode("_t").alias("token")).filter(~F.array_contains(stop, F.lower("token")))
    # Read by the word counts and by both sides of the pairs.
    forms = cut_lineage(merged_forms(single.groupBy(by, "token").agg(F.count(F.lit(1)).alias("cnt")), by))
    words = forms.groupBy(by, "key", "word").agg(F.sum("count").alias("count"))
    following = F.zip_with("_t", F.slice("_t", F.lit(2), F.greatest(F.size("_t"), F.lit(1))),
                           lambda a, b: F.struct(F.lower(a).alias("f1"), F.lower(b).alias("f2")))
    pairs = (rows.select(by, F.explode(following).alias("p")).select(by, "p.*")
             .filter(F.col("f2").isNotNull() & ~F.array_contains(stop, F.col("f1")) & ~F.array_contains(stop, F.col("f2")))
             .groupBy(by, "f1", "f2").agg(F.count(F.lit(1)).alias("_k")))
    for i in ("1", "2"):
        pairs = pairs.join(forms.select(by, F.col("form").alias("f" + i), F.col("key").alias("k" + i)), [by, "f" + i])
    pairs = pairs.groupBy(by, "k1", "k2").agg(F.sum("_k").alias("count"))
    for i in ("1", "2"):
        pairs = pairs.join(words.select(by, F.col("key").alias("k" + i), F.col("word").alias("w" + i),
                                        F.col("count").alias("c" + i)), [by, "k" + i])
    pairs = pairs.join(F.broadcast(words.groupBy(by).agg(F.sum("count").alias("n"))), by)
    k, c1, c2, n = F.col("count"), F.col("c1"), F.col("c2"), F.col("n")
    rest = F.try_divide(c2 - k, n - c1)
    score = 2 * (_ll(k, c1, k / c1) + _ll(c2 - k, n - c1, rest) - _ll(k, c1, c2 / n) - _ll(c2 - k, n - c1, c2 / n))
    score = F.when((c1 == n) | (c2 == n), F.lit(0.0)).otherwise(score)
    return words, pairs.select(by, "k1", "k2", F.concat_ws(" ", "w1", "w2").alias("phrase"), "count",
                               score.alias("score"))


def collocations(df: DataFrame, by: str, threshold: float = 30.0, stop_words: list[str] = STOP_WORDS) -> DataFrame:
    """Adjacent word pairs whose Dunning log-likelihood ratio exceeds ``threshold``.

    Pairs are taken within each text over merged words, neither of them a stop word.
    Returns (by, phrase, count, score).
    """
    _, phrases = _words_and_phrases(df, by, stop_words)
    return phrases.filter(F.col("score") > threshold).select(by, "phrase", F.col("count").cast("bigint"), "score")


def word_cloud(df: DataFrame, by: str, top: int = 200, threshold: float = 30.0,
               stop_words: list[str] = CLOUD_STOP_WORDS) -> DataFrame:
    """The ``top`` words and phrases per group with weight = count / the group's top count.

    A phrase scoring above ``threshold`` is a term of its own, and its occurrences no
    longer count for its two words.
    """
    words, phrases = _words_and_phrases(df, by, stop_words)
    phrases = cut_lineage(phrases.filter(F.col("score") > threshold))  # a term, and a deduction
    used = phrases.select(by, F.explode(F.array("k1", "k2")).alias("key"), (-F.col("count")).alias("count"))
    left = (words.select(by, "key", "word", "count").unionByName(used.withColumn("word", F.lit(None).cast("string")))
            .groupBy(by, "key").agg(F.max("word").alias("term"), F.sum("count").alias("count")))
    terms = left.select(by, "term", "count").unionByName(phrases.select(by, F.col("phrase").alias("term"), "count"))
    order = Window.partitionBy(by).orderBy(F.col("count").desc(), "term")
    ranked = terms.filter(F.col("count") > 0).withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= top)
    weight = F.col("count") / F.max("count").over(Window.partitionBy(by))
    return ranked.select(by, "term", F.col("count").cast("bigint"), weight.alias("weight"))


def tfidf(df: DataFrame, text: str = "text") -> DataFrame:
    """Smoothed TF-IDF, L2-normalised per document: tf x (ln((1+n)/(1+df)) + 1)."""
    docs = df.filter(F.col(text).isNotNull())
    n = docs.agg(F.count(F.lit(1)).alias("_n"))
    terms = docs.select("id", F.explode(F.regexp_extract_all(F.lower(text), F.lit(WORD_CHAR + "{2,}"), 0)).alias("term"))
    tf = terms.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))
    dfreq = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = (tf.join(dfreq, "term").crossJoin(F.broadcast(n))
         .withColumn("weight", F.col("tf") * (F.ln((1 + F.col("_n")) / (1 + F.col("df"))) + 1)))
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id")))
    return w.withColumn("weight", F.col("weight") / norm).filter(F.col("weight") > 0).select("id", "term", "weight")
