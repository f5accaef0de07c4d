"""Incremental secret scanning, backed by a ledger of completed scans.

Each file version is stored as a blob ID, the SHA-256 of its content. The ledger records which rule
versions each blob has been scanned with, and their findings. A run scans only the (blob, rule
version) pairs missing from the ledger, then joins the findings back to every path. Unchanged and
copied files therefore only need hashing, and changing a rule reruns only that rule.

The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from friperie.functions.expressions import ColumnOrName
from friperie.llm.batches import Columns, map_batches
from friperie.llm.frames import quote_columns, sifted, spare_name
from friperie.operators.joins import join_lookup
from friperie.sources.scratch import materialize
from friperie.sources.stored import AppendTable

# Texts are filtered to pending blobs before the shuffle: by broadcasting the blob hashes up to this
# many pending blobs, and with a Bloom filter above that.
MAX_BROADCAST_BLOBS = 100_000

_LEDGER_SCHEMA = """
    blob binary, scanned array<string>, found array<struct<version:string,start:int,end:int>>"""


class Rule(NamedTuple):
    """A rule that detects one `kind` of secret as leftmost, non-overlapping regex matches.

    The pattern must be valid in both Python and RE2, so it cannot use lookaround. Character classes
    and case folding are ASCII-only. A match is dropped if its capture `group` has fewer than
    `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return (
            f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:12]}"
        )

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return each match's start and exclusive end, as zero-based code point offsets."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats of some common credentials.
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[\w-]{35}"),
    # Match and then drop bare JWT headers, so that a long run of them is scanned only once.
    Rule("jwt", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]{8,})?", group=1),
    Rule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    Rule("url_password", r"://[\w.%+-]+:[\w.%+!$&*=~-]{3,}@"),
)


class SecretLedger:
    """A scan ledger stored in the directory `path`. An interrupted scan leaves it unchanged."""

    def __init__(self, spark: SparkSession, path: str, rules: Sequence[Rule] = RULES):
        self.entries = AppendTable(spark, path)
        self.rules = {rule.version: rule for rule in rules}
        if not self.rules:
            raise ValueError("a scan needs at least one rule")

    def scan(self, file_versions: DataFrame, text: str = "text") -> DataFrame:
        """Update the ledger, and replace each row's text with its `blob` hash and `findings`.

        Each row is one version of one file. Other columns, such as path and revision, pass through
        unless they are named `blob` or `findings`. Findings hold the `kind`, `start` and `end` of
        every match of the current rules in the full text, sorted by start offset and then by rule
        order.

        Null text is treated as the empty blob and has no findings. Duplicate rows each get their
        blob's findings. Empty input returns an empty result.
        """
        content = coalesce(text, lit(""))
        blob_col = spare_name("blob")
        hashed = file_versions.withColumn(blob_col, unhex(sha2(content, 256)))
        paths = materialize(
            hashed.drop(text, "blob", "findings").withColumnRenamed(blob_col, "blob"),
            "paths",
        )
        pending = materialize(self._pending(paths.select("blob").distinct()), "pending")
        pending_count = pending.count()
        if pending_count or not self.entries.exists():
            texts = hashed.select(col(blob_col).alias("blob"), content.alias("text"))
            if pending_count <= MAX_BROADCAST_BLOBS:
                texts = texts.join(
                    broadcast(pending.select("blob")), "blob", "left_semi"
                )
            elif self.entries.exists():
                texts = sifted(texts, pending, xxhash64("blob"))
            blobs = texts.dropDuplicates(["blob"]).join(pending, "blob")
            self.entries.append(_scan_blobs(blobs, self.rules))
        findings = coalesce("findings", array()).alias("findings")
        joined = join_lookup(paths, self._findings(), ["blob"])
        return joined.select(
            *quote_columns(paths.columns[:-1]),
            lower(F.hex("blob")).alias("blob"),
            findings,
        )

    def _pending(self, blobs: DataFrame) -> DataFrame:
        """Return the blobs that need scanning, with their missing rule versions in `due`."""
        rule_versions = lit(list(self.rules))
        if not self.entries.exists():
            return blobs.withColumn("due", rule_versions)
        by_blob = self.entries.read().groupBy("blob")
        scanned = by_blob.agg(flatten(collect_list("scanned")).alias("done"))
        missing = array_except(rule_versions, coalesce("done", array())).alias("due")
        return (
            blobs.join(scanned, "blob", "left")
            .select("blob", missing)
            .filter("size(due) > 0")
        )

    def _findings(self) -> DataFrame:
        """Return the `findings` of the current rules for each blob that has any."""
        versions = list(self.rules)
        kinds = [rule.kind for rule in self.rules.values()]
        spans = self.entries.read().select("blob", inline("found"))
        spans = spans.withColumn(
            "rank", array_position(lit(versions), col("version")) - 1
        )
        sorted_spans = sort_array(collect_set(struct("start", "rank", "end")))

        def to_finding(span: Column) -> Column:
            kind = lit(kinds)[span["rank"]].alias("kind")
            return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

        return (
            spans.filter("rank >= 0")
            .groupBy("blob")
            .agg(transform(sorted_spans, to_finding).alias("findings"))
        )


def format_spans(findings: ColumnOrName) -> Column:
    """Format findings as comma-separated `kind:start:end` entries."""
    spans = transform(
        findings, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(spans, ",")


def _scan_blobs(blobs: DataFrame, rules: dict[str, Rule]) -> DataFrame:
    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            findings, texts, pending = (
                [[] for _ in range(len(batch))],
                batch["text"],
                batch["due"],
            )
            for version, rule in rules.items():
                rows = pending.value_parent_indices().filter(
                    pc.equal(pending.flatten(), version)
                )
                to_scan = texts if len(rows) == len(texts) else texts.take(rows)
                # RE2 filters out most texts in one linear pass; Python then finds the offsets.
                for row in rows.filter(
                    pc.match_substring_regex(to_scan, rule.pattern)
                ).to_pylist():
                    findings[row] += [
                        (version, *span) for span in rule.spans(texts[row].as_py())
                    ]
            yield {"blob": batch["blob"], "scanned": pending, "found": findings}

    return map_batches(blobs, _LEDGER_SCHEMA, scan_batches)
