"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Every two neighbouring words of a line are a piece, as is a line's only word, and each piece is hashed
to a wide vector of bits. So an added or missing word changes only the pieces beside it. The fingerprint is the sum of these vectors, each component modulo 2^60. So the order of paragraphs
doesn't matter, a paragraph is added or taken out by adding or subtracting its own fingerprint, and
texts that share most of their paragraphs have similar vectors. Only built-in SQL functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.numbering import numbered
from eventide.session import run_dir, stored

# Group 1 has two words of one line, or its only one. Of these the first is passed, and the second too if it ends the line.
PIECE = r"(?=([^ \t-\r]+(?:[ \t]+[^ \t-\r]+)?))[^ \t-\r]++(?:[ \t]+[^ \t-\r]++(?![ \t]+[^ \t-\r]))?"
COMPONENTS = 30
COUNTER_BITS = 30  # no text that Spark can hold has 2^30 pieces
COUNTERS = sum(1 << at for at in range(0, 60, COUNTER_BITS))  # a component holds two counters
WHOLE = (1 << 60) - 1
START = 32


def fingerprints(docs: DataFrame, keys: list[str], texts: list[str]) -> DataFrame:
    """``keys``, and for each column of ``texts`` its fingerprint, an array of longs below 2^60.

    The first component is the number of pieces; the others count the set bits of their hashes.
    Rows with the same keys are parts of one document and add up, so a document may come whole or
    as a row for each paragraph. Null and empty texts, and white space, have zeros.
    """
    rows = docs.select(*keys, F.explode(F.array(*[F.struct(F.lit(i).alias("of"), F.col(t).alias("text"))
                                                  for i, t in enumerate(texts)])).alias("part"))
    pieces = rows.select(*keys, "part.of", F.explode_outer(F.regexp_extract_all("part.text", F.lit(PIECE), F.lit(1))).alias("piece"))
    hashed = pieces.select(*keys, "of", F.when(F.col("piece").isNotNull(), F.xxhash64("piece")).alias("hash"))

    def total(of: int, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("of") == of, value)), F.lit(0)).bitwiseAND(F.lit(WHOLE))

    return hashed.groupBy(*keys).agg(*[
        F.array(total(i, F.col("hash").isNotNull().cast("long")),
                *[total(i, F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(COUNTERS))) for bit in range(COMPONENTS)]).alias(t)
        for i, t in enumerate(texts)])


def add(a: Column, b: Column) -> Column:
    """Fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(WHOLE)))


def subtract(a: Column, b: Column) -> Column:
    """Fingerprint that is left when the paragraphs of ``b`` are taken out of ``a``."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(WHOLE)))


def likeness(a: Column, b: Column) -> Column:
    """About the share of common pieces, 0 to 1; 1 for equal fingerprints.

    It is the cosine of the counters when a set bit counts as +1 and a clear one as -1, which has an
    error of about 0.13.
    """
    def centred(v: Column) -> Column:
        counter = lambda x, at: (2 * F.shiftright(x, at).bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)) - v[0]).cast("double")
        return F.flatten(F.transform(F.slice(v, 2, COMPONENTS), lambda x: F.array(
            *[counter(x, at) for at in range(0, 60, COUNTER_BITS)])))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, p: total + p)

    def compare(pair: Column) -> Column:
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide(
            dot(pair.x, pair.y), F.sqrt(dot(pair.x, pair.x) * dot(pair.y, pair.y)))))

    # one array step keeps the counters from being unpacked again for each use
    cosine = F.transform(F.array(F.struct(centred(a).alias("x"), centred(b).alias("y"))), compare)[0]
    return F.when(a == b, 1.0).otherwise(F.coalesce(cosine, F.lit(0.0)))


def as_text(vector: Column) -> Column:
    """Fifteen hexadecimal digits for each component."""
    return F.lower(F.array_join(F.transform(vector, lambda x: F.lpad(F.hex(x), 15, "0")), ""))


def in_order(docs: DataFrame, folder: str) -> DataFrame:
    """Each different row of ``docs`` once, as small facts, with the row that follows it.

    Rows go by descending doc_id, those without one last; rows with one doc_id go by their first characters
    and then by a hash. The first row follows the last. ``copies`` says how often the row stands in ``docs``.
    """
    facts = docs.groupBy("id", "key").agg(F.count(F.lit(1)).alias("copies"), F.max("doc_id").alias("doc_id"),
                                          F.max(F.length("text")).alias("n_chars"), F.min(F.substring("text", 1, START)).alias("start"))
    rows = stored(numbered(facts, [], [F.desc_nulls_last("doc_id"), "start", "key"], f"{folder}/sorted", "place", "places")
                  .drop("start"), f"{folder}/order")
    before = F.pmod(F.col("place") - 1, F.col("places")).alias("place")
    return rows.join(rows.select(before, F.col("id").alias("next_id"), F.col("key").alias("next_key")), "place").drop("place", "places")


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit that replaces a text's last third by the next text's beginning.

    Null texts are empty. Repeated rows all stay: each is followed by its next copy, the last by the next document.
    Texts are shuffled once; a document gets only the beginning of the next one, and its small fingerprint.
    """
    folder = run_dir(docs.sparkSession, "fingerprints")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text, F.col("doc_id").isNull()).alias("key"),
                       text.alias("text"))
    order = in_order(docs, folder)
    texts = docs.groupBy("id", "key").agg(F.first("text").alias("text"))
    third = F.floor(F.col("n_chars") / 3).cast("int")

    wanted = order.select(F.col("next_id").alias("id"), F.col("next_key").alias("key"), F.col("id").alias("to_id"),
                          F.col("key").alias("to_key"), third.alias("third"))
    sent = texts.join(wanted, ["id", "key"]).select(F.col("to_id").alias("id"), F.col("to_key").alias("key"),
                                                    F.substring("text", F.lit(1), F.col("third")).alias("beginning"))
    both = texts.join(order.select("id", "key", "copies", third.alias("third")), ["id", "key"]).join(sent, ["id", "key"])
    own = F.struct(F.lit(True).alias("copy"), F.substring("text", F.lit(1), F.col("third")).alias("beginning"))
    ends = F.array(F.struct(F.lit(False).alias("copy"), "beginning"))
    both = both.withColumn("end", F.explode(F.when(F.col("copies") > 1, F.array_append(ends, own)).otherwise(ends)))
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - F.col("third")), F.col("end.beginning"))
    pairs = both.select("id", "key", "end.copy", "text", edited.alias("edited")).withColumn("edited_sha256", F.sha2("edited", 256))
    found = stored(fingerprints(pairs, ["id", "key", "copy", "edited_sha256"], ["text", "edited"])
                   .join(order, ["id", "key"]), f"{folder}/found")

    after = found.where(~F.col("copy")).select(F.col("id").alias("next_id"), F.col("key").alias("next_key"), F.col("text").alias("next"))
    near_next = F.when(F.col("copy"), 1.0).otherwise(likeness(F.col("text"), F.col("next")))
    times = F.when(F.col("copy"), F.col("copies") - 1).otherwise(1).cast("int")
    return (found.join(after, ["next_id", "next_key"]).withColumn("time", F.explode(F.array_repeat(F.lit(0), times)))
            .select("doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", as_text(F.col("text")).alias("fingerprint"),
                    as_text(F.col("edited")).alias("edited_fingerprint"), likeness(F.col("text"), F.col("edited")).alias("near_edited"),
                    near_next.alias("near_next")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and of its edited text, and how alike they are."""
    return edit_report(spark.read.parquet(f"{data_dir}/documents.parquet"))
