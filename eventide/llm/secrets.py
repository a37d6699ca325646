"""Credentials in documents, with parts that count only together.

Assigned passwords and tokens, cloud access keys and long hexadecimal strings are reported
wherever they stand. A login name, a random-looking string or a network address says little alone:
it is reported only when its counterpart stands within SCOPE characters, a secret for a name or an
address, and a name, access key or address for a secret. An interval join inside each document
finds the counterparts. Everything is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.columns import spare

SCOPE = 300
ASSIGN_GROUP = 2
# kind: pattern, least length (of the value for "assign", of the match otherwise), is it a secret
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    "access": (r"AKIA[A-Z0-9]+", 20, False),
    "hex": (r"[0-9a-f]{24,}", 24, True),
    "login": (r"""(?i:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", 0, False),
    "random": (r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}", 0, True),
    "address": (r"""[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?\b""", 0, False),
}
BASE = ("assign", "access", "hex")
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string>>"


def _text_key() -> Column:
    return F.xxhash64(F.coalesce("text", F.lit("")))


def parts(docs: DataFrame) -> DataFrame:
    """Every part of every kind, with its place in code points: doc_id, text_key, kind, start, end."""
    # A document with nothing but logins and addresses has no secret to link them to.
    secret = "|".join(KINDS[k][0] for k in ("assign", "hex", "random"))
    held = (docs.where(F.col("text").rlike(f"{KINDS['access'][0]}|{secret}"))
            .select("doc_id", "text", _text_key().alias("text_key")).dropDuplicates(["doc_id", "text_key"]))
    found = F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.arrays_zip(
            F.transform(F.split("text", pattern, -1), F.length).alias("gap"),
            F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), F.length).alias("size"),
            F.transform(F.regexp_extract_all("text", F.lit(pattern), F.lit(ASSIGN_GROUP if kind == "assign" else 0)),
                        F.length).alias("value")).alias("runs"))
        for kind, (pattern, _, _) in KINDS.items()])
    least = F.create_map(*[F.lit(x) for k, (_, n, _) in KINDS.items() for x in (k, n)])
    # The text between matches and the matches alternate, so running sums of both give the places.
    return (held.select("doc_id", "text_key", F.explode(found).alias("of"))
            .select("doc_id", "text_key", "of.kind", F.posexplode("of.runs").alias("n", "run"))
            .selectExpr("doc_id", "text_key", "kind", "run.size", "run.value",
                        "sum(run.gap + coalesce(run.size, 0)) over (partition by doc_id, text_key, kind order by n) as end")
            .where(F.col("value") >= least[F.col("kind")])
            .select("doc_id", "text_key", "kind", (F.col("end") - F.col("size")).alias("start"), "end"))


def link(found: DataFrame) -> DataFrame:
    """The parts of base kinds, and the others that have a counterpart within SCOPE characters."""
    secret = F.col("kind").isin([k for k, (_, _, s) in KINDS.items() if s])
    cell = lambda at: F.floor(at / SCOPE)
    reach = found.where(~F.col("kind").isin(*BASE)).select(
        "*", secret.alias("secret"), F.explode(F.sequence(cell(F.col("start") - SCOPE), cell(F.col("end") + SCOPE))).alias("cell"))
    other = found.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), F.col("start").alias("s"),
                         F.col("end").alias("e"), (~secret).alias("not_secret"),
                         F.explode(F.sequence(cell(F.col("start")), cell(F.col("end")))).alias("c"))
    near = ((F.col("text_key") == F.col("t")) & F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("cell") == F.col("c"))
            & (F.col("secret") == F.col("not_secret")) & (F.col("s") <= F.col("end") + SCOPE)
            & (F.col("e") >= F.col("start") - SCOPE))
    linked = reach.join(other, near, "left_semi").select(found.columns).distinct()
    return found.where(F.col("kind").isin(*BASE)).unionByName(linked)


def with_spans(docs: DataFrame, out: str = "spans") -> DataFrame:
    """``docs`` with ``out``: its credential spans by start, then kind; empty for null texts.

    Repeated rows, and rows without doc_id, each get the spans of their own text.
    """
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    doc, key, found = (spare(docs, name) for name in ("_doc", "_key", "_spans"))
    spans = (link(parts(docs)).groupBy(F.col("doc_id").alias(doc), F.col("text_key").alias(key))
             .agg(F.sort_array(F.collect_list(F.struct("start", rank[F.col("kind")].alias("rank"), "end", "kind"))).alias(found)))
    kept = [F.col(f"`{c}`") for c in docs.columns if c != out]
    return (docs.join(spans, F.col("doc_id").eqNullSafe(F.col(doc)) & (_text_key() == F.col(key)), "left")
            .select(*kept, F.coalesce(found, F.array().cast(SPANS)).alias(out)))


def drop_secrets(docs: DataFrame) -> DataFrame:
    """The documents without any credential; null texts have none, and repeated rows all stay or all go."""
    found = spare(docs, "_found")
    return with_spans(docs, found).where(F.size(found) == 0).select([f"`{c}`" for c in docs.columns])


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many parts of each base kind it holds, and the places of all credentials."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("spans", lambda s: s.kind.isin(*BASE))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return with_spans(docs).select("doc_id", *map(count, BASE), F.sha2(listed(base), 256).alias("base_sha256"),
                                   listed(F.col("spans")).alias("spans"))
