"""Secrets in text, scanned once per content and rule version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.session import reliable_checkpoint

SPANS = "array<struct<start:int,kind:string,end:int>>"
LEDGER_COLUMNS = ("blob", "rule_version", "spans")


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a Java regular expression and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int
    least: int


# Change RULE_VERSION with the rules: contents scanned under another version are scanned again.
RULE_VERSION = "2"
RULES = (
    SecretRule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 1, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _spans(text: Column, rule: SecretRule) -> Column:
    """Matches of one rule, leftmost and not overlapping, as (start, kind, end) in characters.

    Cutting the text at its matches gives what lies between them; the running length
    of pieces and matches is where each match starts.
    """
    pieces = F.split(text, rule.pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    sizes = F.transform(F.arrays_zip(pieces.alias("piece"), hits.alias("hit"), checked.alias("part")),
                        lambda x: F.struct(F.length(x["piece"]).alias("gap"), F.length(x["hit"]).alias("size"),
                                           F.length(x["part"]).alias("part")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def step(state: Column, x: Column) -> Column:
        at = state["at"] + x["gap"]
        span = F.struct(at.alias("start"), F.lit(rule.kind).alias("kind"), (at + x["size"]).alias("end"))
        return F.struct((at + F.coalesce(x["size"], F.lit(0))).alias("at"),
                        F.when(x["part"] >= rule.least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).cast(SPANS).alias("spans"))

    found = F.aggregate(sizes, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def scan_new(versions: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
             rules: tuple[SecretRule, ...] = RULES, rule_version: str = RULE_VERSION) -> DataFrame:
    """Ledger rows for every content that the ledger lacks under this rule version.

    Columns: ``blob`` (SHA-256 of the text; a null text counts as empty), ``rule_version``
    and ``spans``, ordered by start and then by the order of the rules.  Equal contents
    meet once per task before they are shuffled, so a text with very many copies is
    moved and scanned once.  Append the result to the ledger and pass that next time.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if ledger is not None:
        seen = ledger.where(F.col("rule_version") == rule_version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    ranks = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)])
    ordered = F.array_sort(F.concat(*[_spans(F.col("text"), r) for r in rules]),
                           lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                           .otherwise(ranks[a["kind"]] - ranks[b["kind"]]))
    return blobs.select("blob", F.lit(rule_version).alias("rule_version"), ordered.alias("spans"))


def find_secrets(versions: DataFrame, text_col: str = "text", ledger: DataFrame | None = None,
                 rules: tuple[SecretRule, ...] = RULES, rule_version: str = RULE_VERSION
                 ) -> tuple[DataFrame, DataFrame]:
    """Every row of ``versions`` with its ``blob`` and ``spans``, and the grown ledger.

    ``versions`` holds a row for each path and historical version of a file; the
    result keeps its columns (own columns named ``blob`` or ``spans`` are replaced), its
    repeated rows and its rows with nulls.  Only contents that the ledger does not
    hold are scanned; findings reach all rows with that content by its hash.
    """
    grown = reliable_checkpoint(scan_new(versions, text_col, ledger, rules, rule_version))
    if ledger is not None:
        grown = ledger.select(*LEDGER_COLUMNS).unionByName(grown)
    found = grown.where((F.col("rule_version") == rule_version) & (F.size("spans") > 0)).select("blob", "spans")
    rows = versions.drop("spans").withColumn("blob", F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    return rows.join(found, "blob", "left").withColumn("spans", F.coalesce("spans", F.array().cast(SPANS))), grown


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mask``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.when(span["start"] < state["at"],
                      F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
                      ).otherwise(F.struct(span["end"].alias("at"), F.concat(state["out"], gap, F.lit(mask)).alias("out")))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))))


def label(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
