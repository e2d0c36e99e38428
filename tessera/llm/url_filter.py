"""URL filter: rules first, then a classifier on the characters of host and path.

The classifier is a logistic regression on hashed character n-grams, trained from a small
labelled table of URLs. A rule names a host with all its subdomains and the start of a path;
the longest fitting rule decides a URL, and the classifier decides the rest.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.grams import BITS, feature_vectors
from tessera.llm.ordinal import OrdinalModel, fit_ordinal
from tessera.llm.quality import text_score

# Labelled URLs taken at most for fitting.
FIT_URLS = 20_000
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first '://' and the path, query or fragment, with A-Z lower-cased."""
    host = F.regexp_extract(url, PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to the query or fragment; empty without '://'."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def _characters(host: Column, path: Column) -> Column:
    """Host and path as one text, with a mark at each end so that n-grams know where they stand."""
    return F.concat(F.lit("<"), host, F.lit(">"), path, F.lit("$"))


def fit_urls(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> OrdinalModel:
    """Fits the classifier on rows of a URL and whether it is to be blocked; unlabelled rows are left out."""
    rows = (labelled.select(_characters(url_host(F.col(url)), url_path(F.col(url))).alias("text"),
                            F.col(blocked).cast("int").alias("blocked"))
            .dropna().orderBy(F.xxhash64("text"), "text", "blocked").limit(FIT_URLS).toArrow())
    vectors = [v for chunk in rows.column("text").chunks for v in feature_vectors(chunk)]
    return fit_ordinal([s for s, _ in vectors], [v for _, v in vectors], rows.column("blocked").to_pylist(), 1 << BITS)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ('host/path' -> verdict) that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, model: OrdinalModel, rules: dict[str, str], cutoff: float = 0.5,
               url: str = "url") -> DataFrame:
    """Adds ``host``, ``path``, ``rule``, ``block_probability`` and ``verdict`` ('allow' or 'block').

    Columns of these names are replaced. A null URL, or one without '://', has an empty host and
    path, fits no rule and is judged by the classifier like any other. A model that saw only one
    kind of label gives that verdict; one that saw none allows."""
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    judged = judged.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    if model.thresholds:
        score = text_score(model, _characters(F.col("host"), F.col("path")))
        judged = judged.withColumn("block_probability", 1 / (1 + F.exp(F.lit(model.thresholds[0]) - score)))
    else:
        judged = judged.withColumn("block_probability", F.lit(float(1 in model.grades)))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    by_model = F.when(F.col("block_probability") >= cutoff, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce(by_rule, by_model))
