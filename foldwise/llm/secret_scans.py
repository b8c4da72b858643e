"""Incremental secret scanning of versioned texts, using only built-in Spark functions.

Each version is a blob addressed by the SHA-256 of its content. A ledger records which rule versions each blob has
been scanned with and the match offsets, but never the secrets themselves. A run scans only the (blob, rule version)
pairs missing from the ledger, then joins the findings back to every occurrence of the blob.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.expressions import find_matches
from foldwise.llm.joins import salted_lookup
from foldwise.operators.bloom import apply_bloom_filter
from foldwise.runtime import reliable_checkpoint
from foldwise.sources.store import VersionedTable

FINDINGS_SCHEMA = "array<struct<start: int, end: int, secret_start: int, kind: string, rule_version: long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost non-overlapping matches of a Java regex.

    Capture group ``secret_group`` holds the secret and must end where the match ends. Matches whose secret is
    shorter than ``min_length`` are dropped, but still consume the matched text.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """A hash of the rule's fields, so that any edit triggers a rescan of all blobs."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )

    def findings(self, text: Column) -> Column:
        """Return this rule's findings in ``text`` as a ``FINDINGS_SCHEMA`` column."""

        def to_finding(match: Column) -> Column:
            secret = match.value
            if self.secret_group:
                secret = F.regexp_extract(secret, self.pattern, self.secret_group)
            return F.struct(
                match.start,
                match.end,
                match.end - F.length(secret),
                F.lit(self.kind),
                F.lit(self.version),
            )

        candidates = F.transform(find_matches(text, self.pattern), to_finding).cast(
            FINDINGS_SCHEMA
        )
        return F.filter(
            candidates, lambda match: match.end - match.secret_start >= self.min_length
        )


# Generic secret patterns, followed by the publicly documented formats of common keys and tokens.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s:/@]++:([^\s/@]++@)", 1, 4),
)


def _blob_id() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob_id")


@dataclass(frozen=True)
class BlobScanStore:
    """A scan ledger backed by a ``table`` of ``blob_id``, ``rule_versions`` and ``findings``.

    Each run atomically appends one table version. ``place`` lists the key columns that identify a version of a
    text, such as a path and a commit.
    """

    table: VersionedTable
    rules: Sequence[SecretRule] = RULES
    place: Sequence[str] = ("doc_id",)

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return each input row's ``place`` columns, ``blob_id`` and ``findings``.

        Findings are sorted by start offset, then by rule order. Offsets are zero-based code points, end exclusive;
        ``start`` to ``end`` spans the match and ``secret_start`` is where the secret begins. Only findings of the
        current rules are returned. Null text is treated as the empty blob, and nulls are valid values in ``place``.
        """
        occurrences = reliable_checkpoint(
            versions.select(F.struct(*self.place).alias("place"), _blob_id())
        )
        self.table.add(self._new_entries(versions, self._due(occurrences)))
        joined = salted_lookup(
            occurrences, self._findings(), "blob_id", spread_by="place"
        )
        findings = F.coalesce("findings", F.array().cast(FINDINGS_SCHEMA))
        return joined.select(
            "place.*",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            findings.alias("findings"),
        )

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self.rules]).cast("array<long>")

    def _due(self, occurrences: DataFrame) -> DataFrame:
        """Return blobs with pending rule versions, each with one location hash (``spot``) for looking up its text."""
        blobs = occurrences.groupBy("blob_id").agg(
            F.min(F.xxhash64("place")).alias("spot")
        )
        if not self.table.exists():
            return blobs.withColumn("rule_versions", self._rule_versions())
        scanned = (
            self.table.read()
            .groupBy("blob_id")
            .agg(F.flatten(F.collect_list("rule_versions")).alias("done"))
        )
        pending = F.array_except(
            self._rule_versions(), F.coalesce("done", F.array())
        ).alias("rule_versions")
        return (
            blobs.join(scanned, "blob_id", "left")
            .select("blob_id", "spot", pending)
            .where("size(rule_versions) > 0")
        )

    def _new_entries(self, versions: DataFrame, pending: DataFrame) -> DataFrame:
        texts = versions.select(
            _blob_id(), F.xxhash64(F.struct(*self.place)).alias("spot"), "text"
        )
        if self.table.exists():
            # Few blobs are pending after the first run, so filter out the other texts before the shuffle.
            pending = reliable_checkpoint(pending)
            texts = apply_bloom_filter(texts, pending, ["spot"])
        text = F.col("text")
        empty_findings = F.array().cast(FINDINGS_SCHEMA)
        findings_by_rule = (
            F.when(
                F.array_contains("rule_versions", rule.version)
                & text.rlike(rule.pattern),
                rule.findings(text),
            )
            for rule in self.rules
        )
        findings = F.concat(
            *(expr.otherwise(empty_findings) for expr in findings_by_rule)
        ).alias("findings")
        return (
            texts.join(pending, ["blob_id", "spot"])
            .select("blob_id", "rule_versions", findings)
            .distinct()
        )

    def _findings(self) -> DataFrame:
        """Return the current rules' findings for each blob that has findings in the ledger."""

        def rule_position(finding: Column) -> Column:
            return F.array_position(self._rule_versions(), finding.rule_version)

        current = F.filter(
            F.flatten(F.collect_list("findings")),
            lambda finding: rule_position(finding) > 0,
        )
        with_sort_keys = F.transform(
            current, lambda x: F.struct(x.start, rule_position(x), x.alias("finding"))
        )
        entries = self.table.read().where("size(findings) > 0")
        return entries.groupBy("blob_id").agg(
            F.sort_array(with_sort_keys).finding.alias("findings")
        )
