"""Allow or block URLs by host and path rules, using only Spark SQL.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. These
are equi-joined to the rules on the first four bytes of their SHA-256, and each match is verified
against the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    flatten,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
)

from cohortml.llm.expressions import lower_ascii
from cohortml.operators.joins import lookup

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

DIGEST_PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_OVERHEAD_BYTES = 128


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best-matching ``rule`` and its ``verdict`` based on ``url``.

    The host starts after the first ``://``, with A-Z lowercased, and the path ends before ``?`` or
    ``#``. A rule (see ``RULE_SCHEMA``) matches its host and all subdomains when its path is a
    prefix of the URL's path. The longest match takes precedence; ties go to ``block``, then to the
    lexicographically last rule. If no rule matches, ``rule`` is null and the verdict is ``default``.

    All rows are preserved, including duplicates and rows with a null ``page_id``. A null URL, or
    one without ``://``, gets an empty host and path. Existing columns with the output names are
    overwritten. A null rule path is treated as empty. A rule with a missing host, an unknown
    verdict or a relative path raises ``ValueError``.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    rules = _normalize_rules(rules)
    host_depths, path_lengths, rules_bytes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
        coalesce(F.sum(octet_length("rule") + _RULE_OVERHEAD_BYTES), lit(0)),
    ).first()

    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages.drop("rule", "verdict").withColumns(
        {
            "host": lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    # Include page_id in the join key to avoid skew when many pages share the same URL.
    page_key = struct("page_id", "host", "path")
    expression = explode(
        _build_lookup_expressions(sorted(host_depths), sorted(path_lengths))
    ).alias("expression")
    expressions_df = parsed_df.select(page_key.alias("page"), expression)
    expressions_df = _with_hash_prefix(expressions_df, "expression").drop("expression")

    rule_entry = struct(F.length("rule").alias("length"), "verdict", "rule", "digest")
    lookup_df = (
        _with_hash_prefix(rules, "rule")
        .groupBy("prefix")
        .agg(collect_set(rule_entry).alias("entries"))
    )
    verified_matches = F.filter(
        "entries", lambda entry: entry["digest"] == col("digest")
    )
    best_matches_df = (
        lookup(expressions_df, lookup_df, "prefix", table_bytes=rules_bytes)
        .groupBy("page")
        .agg(F.max(array_max(verified_matches)).alias("winner"))
        .hint("shuffle_hash")
    )
    joined_df = parsed_df.alias("rows").join(
        best_matches_df.alias("won"), page_key == col("won.page"), "left"
    )
    verdict = coalesce("won.winner.verdict", lit(default)).alias("verdict")
    return joined_df.select("rows.*", "won.winner.rule", verdict)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Normalize and validate the rules, and add the concatenated host and path as ``rule``."""
    host = lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rules = rules.select("verdict", host.alias("host"), path.alias("path"))
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & col("host").rlike(r"\A[^/?#]+\z")
        & col("path").rlike(r"\A(/|\z)")
    )
    if invalid_rule := rules.filter(~is_valid.eqNullSafe(True)).first():
        raise ValueError(f"Unusable rule: {invalid_rule}")
    return rules.withColumn("rule", concat("host", "path"))


def _build_lookup_expressions(
    host_depths: list[int], path_lengths: list[int]
) -> Column:
    """Combine host suffixes of ``host_depths`` labels with path prefixes of ``path_lengths``."""

    def distinct_parts(sizes: list[int], extract_part) -> Column:
        return array_distinct(array(*map(extract_part, sizes)).cast("array<string>"))

    suffixes = distinct_parts(
        host_depths, lambda depth: substring_index("host", ".", -depth)
    )
    prefixes = distinct_parts(path_lengths, lambda length: substring("path", 1, length))
    return flatten(
        transform(
            suffixes, lambda host: transform(prefixes, lambda path: concat(host, path))
        )
    )


def _with_hash_prefix(rows: DataFrame, column: str) -> DataFrame:
    rows = rows.withColumn("digest", sha2(column, 256))
    prefix = conv(substring("digest", 1, 2 * DIGEST_PREFIX_BYTES), 16, 10)
    return rows.withColumn("prefix", prefix.cast("long"))
