"""Secret scan: known forms of credentials, and strings too random to be names.

Patterns find assignments, access keys and long hexadecimal strings. Two
Markov models of character pairs, one of random strings and one of ordinary
identifiers, judge every other long string: when the first explains it far
better, by the log-likelihood ratio, it is reported as well. All of it runs
as column expressions inside Spark.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabspark.llm.words import read_corpus, texts, unused_name, with_text

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Kinds of spans in order, with their patterns.
KINDS = {
    "assign": ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{12,}",
    "hex": "[0-9a-f]{32,}",
    "random": "[A-Za-z0-9+/_-]{20,}",
}

#: Between signs, plain names have words of one case, perhaps numbered; without signs, capitals start their words.
SIGNS, NAME_PART, CAPITAL_PART = "[+/_-]+", "^(?:(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})[0-9]{0,4}|[0-9]{1,4})$", "^[A-Za-z][a-z]{2,14}$"

#: A string is reported when it is this many times likelier to be random than an identifier.
LEAST_ODDS = 1e6

#: Stands before and after a match while a text is cut at its matches.
MARK, MARK_IN_TEXT = "\x01", "\x02"

#: Size of the table of character pairs (ASCII codes).
CODES = 128

SPAN = "array<struct<start:int,kind:int,end:int,value:string>>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all values up to there combined.

    Every step combines stretches twice as long as the step before, so even
    an array of many thousand values takes few steps.
    """
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int")), lambda i: F.pow(F.lit(2), i).cast("int"))

    def widen(sums: Column, step: Column) -> Column:
        return F.transform(sums, lambda v, i: F.when(i >= step, combine(v, F.get(sums, i - step))).otherwise(v))

    return F.aggregate(steps, values, widen)


def matches(text: Column, kind: str) -> Column:
    """Spans of all matches of a kind from left to right, in code points with the end excluded."""
    # replace() searches the text's bytes, translate() would look up every letter.
    marked = F.regexp_replace(F.replace(text, F.lit(MARK), F.lit(MARK_IN_TEXT)), KINDS[kind], f"{MARK}$0{MARK}")
    number = F.lit(list(KINDS).index(kind)).alias("kind")

    def spans(parts: Column) -> Column:
        ends = running(F.transform(parts, F.length), lambda a, b: a + b)
        every = F.zip_with(parts, ends, lambda part, end: F.struct((end - F.length(part)).alias("start"), number, end.alias("end"), part.alias("value")))
        return F.filter(every, lambda span, i: i % 2 == 1)

    # Most texts have no match of a kind, and one part.
    found = bound(F.split(marked, MARK), lambda parts: F.when(F.size(parts) > 1, spans(parts)))
    return F.coalesce(found, F.array()).cast(SPAN)


def apart_from(spans: Column, known: Column) -> Column:
    """The ``spans`` (of the last kind) that overlap none of the ``known`` ones."""
    last = len(KINDS) - 1

    def free(every: Column) -> Column:
        reached = running(F.transform(every, lambda s: F.when(s["kind"] < last, s["end"]).otherwise(0)), F.greatest)
        backwards = F.transform(F.reverse(every), lambda s: F.when(s["kind"] < last, s["start"]).otherwise((1 << 31) - 1))
        following = F.reverse(running(backwards, F.least))
        limits = F.arrays_zip(every.alias("span"), reached.alias("reached"), following.alias("following"))
        good = F.filter(limits, lambda x: (x["span"]["kind"] == last) & (x["reached"] <= x["span"]["start"]) & (x["following"] >= x["span"]["end"]))
        return F.transform(good, lambda x: x["span"])

    return bound(F.array_sort(F.concat(spans, known)), free)


def plain_name(value: Column) -> Column:
    """Whether a long string is plainly a name: words joined by signs or capitals, or signs alone."""
    parts = F.filter(F.split(value, SIGNS), lambda part: part != "")
    joined = bound(parts, lambda p: (F.size(p) != 1) & F.forall(p, lambda part: part.rlike(NAME_PART)))
    return joined | bound(F.split(value, "(?=[A-Z])"), lambda p: (F.size(p) > 1) & F.forall(p, lambda part: part.rlike(CAPITAL_PART)))


def secret_value(span: Column) -> Column:
    """The part of a match that is the secret itself."""
    return F.when(span["kind"] == 0, F.regexp_extract(span["value"], ASSIGNMENT, 2)).otherwise(span["value"])


def add_known_spans(docs: DataFrame) -> DataFrame:
    """Add ``known``, the spans of known forms, and ``long_strings``, all other long strings outside them."""
    found = docs.withColumns({f"_{kind}": matches(F.coalesce("text", F.lit("")), kind) for kind in KINDS})
    assigned = F.filter("_assign", lambda s: F.length(secret_value(s)) >= 8)
    found = found.withColumn("known", F.array_sort(F.concat(assigned, "_access", "_hex")))
    apart = F.when(F.size("known") == 0, F.col("_random")).otherwise(apart_from(F.col("_random"), F.col("known")))
    return found.withColumn("long_strings", apart).drop(*[f"_{kind}" for kind in KINDS])


def pair_codes(value: Column) -> Column:
    """Table places of a string's adjacent character pairs."""
    codes = F.transform(F.split(value, ""), F.ascii)
    pairs = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.length(value), F.lit(1))), lambda a, b: a * CODES + b)
    return F.filter(pairs, lambda p: p.between(0, CODES * CODES - 1))


def train_pair_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, from ``value`` labelled ``secret`` or not.

    Each model is the chance of a character after another. A string counts
    once, however many documents hold it. Of every pair's
    count one is taken off, so a string that is alone of its kind does not
    vouch for itself, and the chance of the second character anywhere fills
    in. Without samples a model is uniform. The result is a table of fixed
    size.
    """
    counts = samples.distinct().select("secret", F.explode(pair_codes(F.col("value"))).alias("pair")).groupBy("secret", "pair").count()
    seen = {(secret, pair): n for secret, pair, n in counts.where("secret is not null").collect()}
    letters = [c for c in range(CODES) if chr(c).isalnum() or chr(c) in "+/_-"]
    chances = []
    for secret in (True, False):
        table = [[seen.get((secret, a * CODES + b), 0) for b in letters] for a in letters]
        anywhere = [sum(column) + 0.5 for column in zip(*table)]
        anywhere = [n / sum(anywhere) for n in anywhere]
        repeated = [[max(n - 1, 0) for n in row] for row in table]
        chances.append([[(n + 20 * share) / (sum(row) + 20) for n, share in zip(row, anywhere)] for row in repeated])
    ratios = [0.0] * (CODES * CODES)
    for a, random_row, ordinary_row in zip(letters, *chances):
        for b, random, ordinary in zip(letters, random_row, ordinary_row):
            ratios[a * CODES + b] = round(math.log(random / ordinary), 4)
    return ratios


def labelled_strings(scanned: DataFrame) -> DataFrame:
    """Labelled samples from a scanned corpus: values in known forms are secrets, plain names are not.

    All other long strings are left out, as they are still to be judged.
    """
    secrets = F.transform("known", lambda s: F.struct(secret_value(s).alias("value"), F.lit(True).alias("secret")))
    others = F.transform(F.filter("long_strings", lambda s: plain_name(s["value"])), lambda s: F.struct(s["value"].alias("value"), F.lit(False).alias("secret")))
    return scanned.select(F.explode(F.concat(secrets, others)).alias("sample")).select("sample.*")


def add_secret_spans(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """Add ``known`` (spans of known forms) and ``secrets`` (those and random strings), sorted by start, then kind."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    scanned = add_known_spans(docs)

    def random(span: Column) -> Column:
        ratio = F.aggregate(pair_codes(span["value"]), F.lit(0.0), lambda total, pair: total + F.get(table, pair))
        return ratio > math.log(LEAST_ODDS)

    return scanned.withColumn("secrets", F.array_sort(F.concat("known", F.filter("long_strings", random)))).drop("long_strings")


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``known`` and ``secrets``; the models learn from known forms and plain names in the same documents.

    Null and empty texts have no spans. Columns of ``docs`` with these names, or ``long_strings``, are replaced.
    """
    return add_secret_spans(docs, train_pair_models(labelled_strings(add_known_spans(docs))))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known forms, their digest, and all spans."""
    found = find_secrets(texts(read_corpus(spark, data_dir)))
    counts = {f"n_{kind}": F.size(F.filter("known", lambda s: s["kind"] == i)).cast("long") for i, kind in enumerate(list(KINDS)[:3])}
    return found.select(
        "doc_id",
        *[count.alias(name) for name, count in counts.items()],
        F.sha2(span_text(F.col("known")).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by ``[secret]``; all documents stay, with their columns."""
    whole = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("document"), "text")
    found = find_secrets(whole)

    def without(spans: Column, letters: Column, reached: Column) -> Column:
        def piece(span: Column, i: Column) -> Column:
            before = F.coalesce(F.get(reached, i - 1), F.lit(0))
            # A span that overlaps those before it belongs to the same replacement.
            gap = F.slice(letters, before + 1, F.greatest(span["start"] - before, F.lit(0)))
            return F.when(span["start"] >= before, F.concat(F.array_join(gap, ""), F.lit("[secret]"))).otherwise("")

        rest = F.slice(letters, F.element_at(reached, -1) + 1, F.size(letters))
        return F.concat(F.array_join(F.transform(spans, piece), ""), F.array_join(rest, ""))

    clean = bound(F.col("secrets"), lambda spans: bound(
        F.split("text", ""), lambda letters: bound(
            running(F.transform(spans, lambda s: s["end"]), F.greatest), lambda reached: without(spans, letters, reached)
        )
    ))
    cleaned = found.select("document.*", F.when(F.size("secrets") > 0, clean).alias((name := unused_name(docs, "clean_text"))))
    return cleaned.select(with_text(docs, F.col(name), F.col(name).isNotNull()))
