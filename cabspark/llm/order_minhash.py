"""Document fingerprints by Order MinHash, sensitive to edit distance.

A text's overlapping runs of words are numbered by occurrence, so a repeated
run counts as often as it stands there. Each numbered run is hashed into one
of 32 bins; the two least hashes of a bin are put back in text order and
hashed together. Two texts agree in a bin only when they share both runs in
the same order, so the share of equal bins falls with every edit, and with
moved text too, which plain MinHash does not see. Stretches without white
space, as in scripts that write none or in packed code, are cut into overlapping
pieces instead of words. The work is done by array expressions inside Spark, in
time that grows with the text's length.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabspark.llm.words import read_corpus, texts

#: Words in a run.
RUN = 3

#: Longer stretches without white space are no words, but cut into pieces of PIECE characters.
LONGEST_WORD = 40
PIECE = 5

#: Ranges of ids with about the same number of documents, from which finer ones are cut.
ID_QUANTILES = 64

#: Hashes below a bound are enough to fill all 32 bins nearly always: this many per bin on average.
PER_BIN = 12

#: A packed hash holds its bin in 5 bits, then 58 bits of hash and place.
LOW = 58

#: Bits for a run's place. The same for all texts, so that equal runs hash alike in texts of any length.
PLACE = 28


def add_order_minhash(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of column ``text``: up to 32 numbers, one per bin in use.

    Null, empty and very short texts are one run. Equal texts have equal
    fingerprints; how much white space lies between words makes no difference.
    """
    c = {step: f"{name}_{step}" for step in ("parts", "words", "runs", "sorted", "again", "starts", "packed", "least", "chosen")}
    col = {step: F.col(column) for step, column in c.items()}

    def left(value: Column, by: int) -> Column:
        return F.shiftleft(value, by)

    def right(value: Column, by: int) -> Column:
        return F.shiftrightunsigned(value, by)

    def bin_of(value: Column) -> Column:
        return right(value, LOW)

    def place(value: Column) -> Column:
        """Where a run stands in the text: the last bits of a sorted or packed number."""
        return value.bitwiseAND(F.lit((1 << PLACE) - 1).cast("long"))

    def repeats(value: Column, i: Column) -> Column:
        return (i > 0) & (right(value, PLACE) == right(F.get(col["sorted"], i - 1), PLACE))

    def pack(value: Column, occurrence: Column) -> Column:
        mixed = F.xxhash64(right(value, PLACE), occurrence)
        return left(mixed.bitwiseAND(F.lit(31).cast("long")), LOW) + left(right(mixed, PLACE + 6), PLACE) + place(value)

    # Every step that is used more than once is a column of its own, so that Spark works it out once.
    rows = rows.withColumn(c["parts"], F.split(F.coalesce(text, F.lit("")), r"\s+"))
    hashes = F.transform(c["parts"], lambda w: F.xxhash64(w))
    unspaced = F.exists(c["parts"], lambda w: F.length(w) > LONGEST_WORD)
    rows = rows.withColumn(c["words"], F.when(unspaced, F.flatten(F.transform(c["parts"], _pieces))).otherwise(hashes))
    count = F.size(c["words"]) - (RUN - 1)
    runs = F.transform(
        F.slice(c["words"], 1, F.greatest(count, F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(col["words"], i + k) for k in range(1, RUN)]),
    )
    rows = rows.withColumn(c["runs"], F.when(count > 0, runs).otherwise(F.array(F.xxhash64(text))))
    rows = rows.withColumn(c["sorted"], F.sort_array(F.transform(c["runs"], lambda h, i: left(h, PLACE) + i)))
    rows = rows.withColumn(c["again"], F.filter(c["sorted"], repeats))
    # Second and later occurrences: number each from where its run starts among them.
    again = col["again"]
    starts = F.filter(
        F.sequence(F.lit(0), F.size(again) - 1),
        lambda i: (i == 0) | (right(F.get(again, i), PLACE) != right(F.get(again, i - 1), PLACE)),
    )
    rows = rows.withColumn(c["starts"], F.when(F.size(again) > 0, starts).otherwise(F.array().cast("array<int>")))
    numbered = F.flatten(F.transform(
        c["starts"],
        lambda s, j: F.transform(
            F.slice(again, s + 1, F.coalesce(F.get(col["starts"], j + 1), F.size(again)) - s), lambda v, o: pack(v, o + 1)
        ),
    ))
    firsts = F.transform(F.filter(c["sorted"], lambda v, i: ~repeats(v, i)), lambda v: pack(v, F.lit(0)))
    rows = rows.withColumn(c["packed"], F.concat(firsts, numbered))
    # Only small hashes can be among the least of their bin; sort those, or all if a bin lacks two.
    bound = (F.least(F.lit(1.0), F.lit(32.0 * PER_BIN) / F.size(c["packed"])) * float(1 << LOW)).cast("long")
    small = F.filter(c["packed"], lambda v: v.bitwiseAND(F.lit((1 << LOW) - 1)) < bound)
    rows = rows.withColumn(c["least"], F.sort_array(small))
    rows = rows.withColumn(c["chosen"], _two_per_bin(c["least"], bin_of))
    whole = (F.size(c["chosen"]) < 64) & (F.size(c["least"]) < F.size(c["packed"]))
    rows = rows.withColumn(c["least"], F.when(whole, F.sort_array(c["packed"])).otherwise(col["least"]))
    rows = rows.withColumn(c["chosen"], F.when(whole, _two_per_bin(c["least"], bin_of)).otherwise(col["chosen"]))
    chosen = col["chosen"]

    def sign(value: Column, i: Column) -> Column:
        other, following = F.get(chosen, i - 1), F.get(chosen, i + 1)
        runs = [F.get(col["runs"], p.cast("int")) for p in (F.least(place(value), place(other)), F.greatest(place(value), place(other)))]
        alone = F.coalesce(bin_of(following) != bin_of(value), F.lit(True))
        return (
            F.when((i > 0) & (bin_of(other) == bin_of(value)), F.hash(bin_of(value), *runs))
            .when(alone, F.hash(bin_of(value), F.get(col["runs"], place(value).cast("int"))))
        )

    return rows.withColumn(name, F.filter(F.transform(chosen, sign), lambda v: v.isNotNull())).drop(*c.values())


def _pieces(word: Column) -> Column:
    """The hash of a word, or those of all pieces of a long stretch."""
    # A lambda's argument is worked out once, however often it is used.
    cut = F.transform(F.array(F.split(word, "")), lambda letters: F.transform(
        letters, lambda letter, i: F.xxhash64(letter, *[F.get(letters, i + k) for k in range(1, PIECE)])
    ))
    return F.when(F.length(word) > LONGEST_WORD, F.flatten(cut)).otherwise(F.array(F.xxhash64(word)))


def _two_per_bin(least: str, bin_of) -> Column:
    """The first two numbers of each bin in a sorted column."""
    return F.filter(least, lambda v, i: (i < 2) | (bin_of(F.get(F.col(least), i - 2)) != bin_of(v)))


def likeness(a: str, b: str) -> Column:
    """Share of bins in which two fingerprints agree, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.greatest(F.size(F.array_distinct(a)), F.size(F.array_distinct(b)))


def with_next_document(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Place every document in the same group as the next one by descending ``doc_id``.

    Returns the rows with ``group`` and ``guest``, and the window in which a
    row's successor follows it. Ids are cut into ranges, about as many as a
    range has documents, and each range gets a copy of the next range's first
    document as a guest; the last range gets the very first. So texts are
    shuffled once and no range grows large, also where ids lie in clusters:
    quantiles cut them first, then each quantile is cut evenly.
    """
    shares = [i / ID_QUANTILES for i in range(ID_QUANTILES + 1)]
    edges, lowest, count = docs.agg(F.percentile_approx("doc_id", shares, 100 * ID_QUANTILES), F.min("doc_id"), F.count("*")).first()
    edges = sorted({lowest or 0, *(edges or [])})
    parts = max(1, math.isqrt(count) // len(edges))
    starts = F.array(*[F.lit(edge).cast("long") for edge in edges])
    widths = F.array(*[F.lit((high - low) // parts + 1).cast("long") for low, high in zip(edges, [*edges[1:], edges[-1]])])
    doc_id = F.coalesce("doc_id", F.lit(edges[0]))
    quantile = F.size(F.filter(starts, lambda start: start <= doc_id))
    within = F.floor((doc_id - F.get(starts, quantile - 1)) / F.get(widths, quantile - 1))
    group = (quantile * F.lit(parts + 1).cast("long") + within).cast("long")
    placed = docs.withColumn("group", group)
    # One row per range: of the order of the square root of the number of documents.
    tops = placed.groupBy("group").agg(F.max("doc_id").alias("doc_id"))
    above = F.lead("group").over(Window.orderBy("group"))
    hosts = tops.select("doc_id", F.coalesce(above, F.min("group").over(Window.partitionBy())).alias("group"))
    guests = docs.join(F.broadcast(hosts), "doc_id")
    rows = placed.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return rows, Window.partitionBy("group").orderBy("guest", F.desc("doc_id"), "text")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and compare them.

    The edited copy has its last third replaced by the start of the next
    document. ``near_edited`` should stay well above ``near_next``, the
    likeness to that unrelated document.
    """
    rows, order = with_next_document(texts(read_corpus(spark, data_dir)))
    rows = rows.withColumn("next_text", F.coalesce(F.lead("text").over(order), F.lit(""))).withColumn("n_chars", F.length("text"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars") - cut), F.substring("next_text", F.lit(1), cut))
    rows = rows.withColumn("edited", edited).drop("next_text")
    rows = add_order_minhash(add_order_minhash(rows, "text", "own"), "edited", "changed")
    rows = rows.withColumn("edited_sha256", F.sha2(F.col("edited").cast("binary"), 256)).drop("edited")
    rows = rows.withColumn("following", F.lead("own").over(order)).where("not guest")
    return rows.select(
        "doc_id",
        F.col("n_chars").cast("long").alias("n_chars"),
        "edited_sha256",
        _hex("own").alias("fingerprint"),
        _hex("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"),
        likeness("own", "following").alias("near_next"),
    )


def _hex(numbers: str) -> Column:
    return F.array_join(F.transform(numbers, lambda n: F.lpad(F.hex(n.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")
