"""Allow or block pages by host and path, without joining them to the rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from hourmill.llm.bloom_cascade import BloomCascade
from hourmill.llm.frames import materialise_and_count, long_array, settle

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_pass: int = 4_000_000,
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` and ``verdict`` to pages with a ``url``.

    ``rules`` has ``host``, ``path`` (empty or starting with a slash) and ``verdict`` (``allow`` or
    ``block``). A rule matches its host and all subdomains if its path is a prefix of the page's.
    The longest rule takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    Every URL is expanded into candidate rule keys. Over those keys, one Bloom filter cascade
    identifies exactly which are rules, and a second which rules block, so classification is a
    projection. Cascades are literals in the query plan; to limit their size, more than
    ``rules_per_pass`` rules are applied in multiple passes.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Duplicate
    pages each get a verdict. Rules without a host or a valid verdict are ignored, a null path is
    treated as empty, and a rule listed with both verdicts blocks.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    classified = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
            "rule": lit(None).cast("string"),
            "verdict": lit(default),
        }
    )
    rule_keys, n_rules = materialise_and_count(settle, _build_rule_keys(rules))
    n_passes = math.ceil(n_rules / rules_per_pass)
    for pass_index in range(n_passes):
        pass_keys = rule_keys.filter(pmod(xxhash64("key"), lit(n_passes)) == pass_index)
        classified = _apply_rules(
            settle(classified) if pass_index else classified, pass_keys
        )
    return classified


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return one row per distinct rule, with its shape: host label count and path length."""
    host = _ascii_lower(col("host"))
    path = coalesce(col("path"), lit(""))
    return (
        rules.filter((host != "") & col("verdict").isin("allow", "block"))
        .groupBy(
            concat(host, path).alias("key"),
            size(split(host, r"\.")).alias("n_labels"),
            length(path).alias("path_length"),
        )
        .agg(F.max(col("verdict") == "block").alias("blocks"))
    )


def _apply_rules(classified: DataFrame, rule_keys: DataFrame) -> DataFrame:
    """Update ``rule`` and ``verdict`` where a matching rule outranks the current one."""
    shapes = rule_keys.select("n_labels", "path_length").distinct().collect()
    candidate_keys = zip_with(
        long_array(shape.n_labels for shape in shapes),
        long_array(shape.path_length for shape in shapes),
        lambda n_labels, path_length: concat(
            call_function(
                "substring_index", col("host"), lit("."), -n_labels.cast("int")
            ),
            left(col("path"), path_length.cast("int")),
        ),
    )
    rule_filter = BloomCascade.of(
        rule_keys, classified.select(explode(candidate_keys).alias("key"))
    )
    block_filter = BloomCascade.of(rule_keys.filter("blocks"), rule_keys)
    matches = transform(
        F.filter(candidate_keys, lambda key: rule_filter.contains(key)),
        lambda key: _rule_priority_struct(
            key, when(block_filter.contains(key), "block").otherwise("allow")
        ),
    )
    best_match = array_max(
        array_append(matches, _rule_priority_struct(col("rule"), col("verdict")))
    )
    return classified.withColumn("rule", best_match).withColumns(
        {"rule": col("rule").rule, "verdict": col("rule").verdict}
    )


def _rule_priority_struct(rule: Column, verdict: Column) -> Column:
    return struct(
        length(rule).alias("length"),
        length(substring_index(rule, "/", 1)).alias("host_length"),
        rule.alias("rule"),
        verdict.alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
