"""Find secrets in all versions of all files, in DataFrame operations only.

A ledger remembers which contents were scanned by which version of which rule.
Contents are known by their SHA-256, so a text that many paths or versions share
is scanned once, and a later run scans only new contents, or all of them by new rules.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from paxdemand.llm.shared import exists, join_groups, shared_folder, staged


@dataclass(frozen=True)
class Rule:
    """Finds the matches of a Java regular expression, from left to right, whose ``group`` has ``least`` characters.

    Raise ``version`` with every change, so that earlier contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", "AKIA[A-Z0-9]{12,}"),
    Rule("hex", "[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("web_token", r"\beyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]*"),
    Rule("code_host", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("chat_host", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)

ENTRY = "blob string, rules array<string>, spans array<struct<start:bigint,rule:string,end:bigint>>"


def matches(text: Column, rule: Rule) -> Column:
    """A rule's matches in order: characters before each since the last, its own, and whether it is long enough.

    Splitting at the pattern gives what lies between the matches.
    """
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split(text, rule.pattern, -1), F.length)
    whole = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length)
    counted = F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length)
    found = F.transform(
        F.arrays_zip(F.slice(between, 1, F.size(whole)).alias("gap"), whole.alias("size"), counted.alias("counted")),
        lambda m, i: F.struct(
            F.lit(rule.name).alias("rule"), i.alias("n"), m["gap"].alias("gap"), m["size"].alias("size"),
            (m["counted"] >= rule.least).alias("counts"),
        ),
    )
    nothing = F.array().cast("array<struct<rule:string,n:int,gap:int,size:int,counts:boolean>>")
    return F.when(text.rlike(rule.pattern), found).otherwise(nothing)


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger entries for ``blobs``: ``blob``, ``text`` and ``missing``, the names of the rules to apply.

    ``spans`` has the ``start`` and ``end`` of each finding, in characters from 0.
    """
    hits = F.concat(*(F.when(F.array_contains("missing", r.name), matches(F.col("text"), r)).otherwise(F.array()) for r in rules))
    scanned = staged(blobs.select("blob", F.col("missing").alias("rules"), hits.alias("hits")), "secret-matches")
    before = W.partitionBy("blob", "rule").orderBy("n").rowsBetween(W.unboundedPreceding, 0)
    placed = scanned.select("blob", F.inline("hits")).withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before))
    spans = placed.where("counts").groupBy("blob").agg(
        F.sort_array(F.collect_list(F.struct((F.col("end") - F.col("size")).alias("start"), "rule", "end"))).alias("spans")
    )
    nothing = F.array().cast("array<struct<start:bigint,rule:string,end:bigint>>")
    return scanned.select("blob", "rules").join(spans, "blob", "left").select("blob", "rules", F.coalesce("spans", nothing).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings in every version of every file; scans only what the ``ledger`` hasn't seen.

    ``versions`` has ``path``, ``version`` and ``text``; other columns are ignored.
    ``ledger`` is a folder that all executors share. A missing one is made; new
    entries are added to it. Returns ``path``, ``version``, ``blob`` (SHA-256 of
    the text) and ``spans`` (``start``, ``rule`` and ``end``) for every row,
    repeated rows and null paths too. Null texts count as empty. An empty table
    gives an empty result.

    A run that fails adds nothing. Two runs at once may scan the same text twice,
    which changes no result.
    """
    spark = versions.sparkSession
    body = F.coalesce("text", F.lit(""))
    keys = staged(versions.select("path", "version", F.sha2(body, 256).alias("blob")), "version-keys")
    texts = versions.select(F.sha2(body, 256).alias("blob"), body.alias("text")).groupBy("blob").agg(F.any_value("text").alias("text"))
    wanted = F.lit([r.name for r in rules])
    if exists(spark, ledger):
        entries = spark.read.schema(ENTRY).parquet(ledger)
        seen = entries.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
        unseen = texts.join(seen, "blob", "left").withColumn("missing", F.array_except(wanted, F.coalesce("seen", F.array())))
    else:
        unseen = texts.withColumn("missing", wanted)
    scan(unseen.where(F.size("missing") > 0), rules).write.mode("append").parquet(ledger)

    entries = spark.read.schema(ENTRY).parquet(ledger)
    sizes = keys.groupBy("blob").agg(F.count("*").alias("n"))
    current = F.filter(F.array_distinct(F.flatten(F.collect_list("spans"))), lambda s: F.array_contains(wanted, s["rule"]))
    findings = staged(entries.join(sizes, "blob").groupBy("blob", "n").agg(F.sort_array(current).alias("spans")), "blob-findings")
    return join_groups(keys, findings, "blob", "n").select("path", "version", "blob", "spans")


def listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    """``kind:start:end`` of the rules' findings by start, then in the rules' order, joined by commas."""
    names = F.lit([r.name for r in rules])
    own = F.transform(
        F.filter(spans, lambda s: F.array_contains(names, s["rule"])),
        lambda s: F.struct(s["start"].alias("start"), F.array_position(names, s["rule"]).alias("at"), s["rule"].alias("rule"), s["end"].alias("end")),
    )
    return F.array_join(F.transform(F.array_sort(own), lambda s: F.concat_ws(":", F.substring_index(s["rule"], ":", 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every row of ``documents``, scanned with a new ledger."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ledger = f"{shared_folder(spark).rstrip('/')}/secret-ledger-{uuid.uuid4().hex}"
    found = scan_versions(docs.select(F.col("doc_id").alias("path"), F.lit(1).alias("version"), "text"), ledger)
    basic = RULES[:3]
    names = F.transform("spans", lambda s: s["rule"])
    counts = [(F.size(names) - F.size(F.array_remove(names, r.name))).cast("long").alias(f"n_{r.kind}") for r in basic]
    return found.select(
        F.col("path").alias("doc_id"), *counts, F.sha2(listed(F.col("spans"), basic), 256).alias("base_sha256"), listed(F.col("spans"), RULES).alias("spans")
    )
